"""Dimensional-modelling operators: lookup joins, latest record per key, per-key maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def left_lookup_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Left outer equi-join of ``left`` to ``right`` on pairs (left column, right column).

    Unmatched left rows stay once with NULL right columns; a key shared by several right
    rows multiplies the left row; NULL keys match nothing. No broadcast is forced: the
    right side (a catalogue) grows with the data, so Spark picks the strategy from
    measured sizes at run time, and adaptive execution splits a left partition that a
    hot key (a popular title) makes too large.
    """
    cond = None
    for lcol, rcol in on:
        term = left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left")


def greatest_first(*columns: Column | str, nulls_greatest: bool = True) -> Column:
    """An orderable struct over ``columns`` in which a NULL ranks above every value.

    Spark orders a NULL struct field below any value; prefixing each field with its
    NULL flag turns that around, so ``max`` of the struct picks NULL as greatest.
    """
    fields = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_greatest:
            fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Top-1 per key: for each non-NULL key, the ``values`` of the row that is greatest by
    ``order_by`` and then by ``values`` themselves (NULL greatest in both), so ties on the
    order columns resolve the same way on every run.

    Written as a ``max`` over an ordering struct rather than a window: the aggregate is
    combined map-side before the shuffle, so a key that holds a third of all rows is
    reduced to one row per partition instead of being sorted whole in one task.
    """
    pick = F.max(greatest_first(*order_by, *values))
    key_filter = None
    for k in keys:
        term = F.col(k).isNotNull()
        key_filter = term if key_filter is None else key_filter & term
    picked = df.where(key_filter).groupBy(*keys).agg(pick.alias("_latest"))
    offset = len(order_by)
    return picked.select(*keys, *[F.col(f"_latest.v{offset + j}").alias(v) for j, v in enumerate(values)])


def group_max(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """One row per key (NULL keys form one group) with each column's own maximum.

    ``columns`` maps output name to input column. Each maximum is taken separately, so a
    row may combine values of different input records. Text compares byte-wise.
    """
    return df.groupBy(*keys).agg(*[F.max(src).alias(name) for name, src in columns.items()])


def distinct_instants(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL kept as one value)."""
    return df.select(column).distinct()


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    Rows and the bytes of their values (as text) are measured in one aggregate; only
    when both are under the limits is the broadcast hint added. Otherwise Spark keeps
    its own choice (a shuffle join, or a broadcast from measured sizes at run time).
    """
    value_bytes = [F.octet_length(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))) for c in df.columns]
    measured = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(sum(value_bytes[1:], value_bytes[0])), F.lit(0)).alias("bytes"),
    ).first()
    small = measured["rows"] <= max_rows and measured["bytes"] <= max_bytes
    return F.broadcast(df) if small else df


def broadcast_dimension_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "left",
    max_rows: int = 2_000_000,
    max_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Join a fact to a dimension meant to be replicated to every task, so the fact is
    not shuffled, but only when the dimension is proven small (see
    ``broadcast_if_small``); otherwise the join is left to Spark."""
    side = broadcast_if_small(dimension, max_rows, max_bytes)
    cond = None
    for fcol, dcol in on:
        term = fact[fcol] == side[dcol]
        cond = term if cond is None else cond & term
    return fact.join(side, cond, how)


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values of ``key`` held by more than ``share`` of the rows of ``df`` (NULL never).

    Counted with a map-side combined aggregate against the total row count (a scalar
    subquery), so the plan stays lazy. At most ``1 / share`` values can qualify, which is
    the proven bound that makes the result safe to broadcast.
    """
    if not 0.0 < share < 1.0:
        raise ValueError("share must be within (0, 1)")
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > total * F.lit(share)).select(F.col(key).alias("_hot_key"))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_share: float = 0.001,
    salts: int | None = None,
) -> DataFrame:
    """Left outer equi-join on one key that stays balanced when a key value holds a large
    share of the left rows.

    Left rows of a hot key (see ``hot_keys``) are spread over ``salts`` buckets (as many
    as there are shuffle partitions, by default) by a hash of their row position, so even
    identical copies of one row are split; the right rows of hot keys, few by nature of a
    lookup table, are copied once per bucket. NULL keys, which match nothing, are spread
    alike; other keys use bucket 0 and join as usual. The result equals the plain left join.
    """
    salts = salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(left, left_key, hot_share).withColumn("_is_hot", F.lit(True)))
    flagged_left = left.join(hot, left[left_key] == hot["_hot_key"], "left")
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts))
    salted_left = flagged_left.withColumn("_salt", F.when(F.col("_is_hot") | left[left_key].isNull(), spread).otherwise(F.lit(0).cast("long")))
    salted_left = salted_left.drop("_hot_key", "_is_hot")
    flagged_right = right.join(hot, right[right_key] == hot["_hot_key"], "left")
    copies = F.when(F.col("_is_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_right = flagged_right.withColumn("_rsalt", F.explode(copies)).drop("_hot_key", "_is_hot")
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt"] == salted_right["_rsalt"])
    return salted_left.join(salted_right, cond, "left").drop("_salt", "_rsalt")


def row_number_desc(df: DataFrame, key: str, order_by: str, tiebreak: Sequence[str] = (), span: int = 86_400_000) -> DataFrame:
    """Number each key's rows from the greatest ``order_by`` down (NULL first, then
    ``tiebreak`` columns descending, NULL first), as ``row_number``; NULL keys excluded.

    A plain window would sort each key's rows in one task, so a key holding a third
    of all rows would be one task. Instead rows are numbered within each ``span`` of the
    numeric ``order_by`` (a day of epoch milliseconds by default), and the rows of the
    key's later spans are added. A row's span follows from the row alone, so both steps
    agree on it however they are partitioned.
    """
    order_cols = [F.col(order_by).desc_nulls_first(), *[F.col(c).desc_nulls_first() for c in tiebreak]]
    rows = df.where(F.col(key).isNotNull()).withColumn("_span", F.floor(F.col(order_by) / span))
    numbered = rows.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_span").orderBy(*order_cols)))
    later = Window.partitionBy("_key").orderBy(F.col("_at").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(F.col(key).alias("_key"), F.col("_span").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_key", "_at", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"))
    )
    same = (numbered[key] == offsets["_key"]) & numbered["_span"].eqNullSafe(offsets["_at"])
    joined = numbered.join(offsets, same)
    return joined.select(*[numbered[c] for c in df.columns], (F.col("_offset") + F.col("_local")).cast("int").alias("row_number"))
