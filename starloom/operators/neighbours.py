"""Nearest rows in an order: the row before, and the closest of another table's values.

A window over a busy key sorts all its rows in one task. Here keys are cut into slices of
the ordering number. Windows run inside slices, and what a slice needs from earlier ones
comes from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str, span: float, descending: bool = False
) -> DataFrame:
    """``rows`` with ``name``: the last non-NULL ``value`` among the rows of the same key that stand before.

    The first of the ``order_by`` columns is a number, never NULL; slices are ``span`` wide
    in it. Rows equal in all ``order_by`` columns stand in any order. With ``descending``,
    "before" means greater, which gives the next row instead of the previous one.
    """
    direction = F.desc if descending else F.asc
    cut = rows.withColumn("_slice", F.floor(F.col(order_by[0]) / F.lit(span)))
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy(*keys, "_slice").orderBy(*[direction(c) for c in order_by]).rowsBetween(*earlier)
    near = cut.withColumn("_near", F.last(value, ignorenulls=True).over(within))

    place = F.when(F.col(value).isNotNull(), F.struct(*order_by))
    ends = cut.groupBy(*keys, "_slice").agg((F.min_by if descending else F.max_by)(value, place).alias("_end"))
    across = Window.partitionBy(*keys).orderBy(direction("_slice")).rowsBetween(*earlier)
    carried = ends.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_slice").alias("_at"), F.last("_end", ignorenulls=True).over(across).alias("_far"))
    same = reduce(lambda a, b: a & b, [near[k].eqNullSafe(carried[f"_{k}"]) for k in keys], near["_slice"] == carried["_at"])
    joined = near.join(carried, same)
    return joined.select(*[near[c] for c in rows.columns if c != name], F.coalesce("_near", "_far").alias(name))


def nearest_value(wanted: DataFrame, offered: DataFrame, keys: Sequence[str], number: str, choice: str, span: float) -> DataFrame:
    """For each distinct key and ``number`` of ``wanted``, the ``choice`` whose number is closest.

    Both tables have the keys and ``number``; ``choice`` (any orderable type) belongs to
    ``offered``. Equal distances go to the least choice. A NULL number is equally far from
    everything, and a NULL number offered is farther than any other. NULL keys match
    nothing. Keys without an offer are left out. Returns keys, ``number`` and ``choice``.

    No pair of rows is formed: both sides meet in one sorted sequence, where the closest
    offers are the neighbours below and above.
    """
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    offers = offered.where(keyed).groupBy(*keys, number).agg(F.min(choice).alias(choice))
    asked = wanted.where(keyed).select(*keys, number).distinct()

    valued = offers.where(F.col(number).isNotNull()).select(*keys, number, F.struct(number, choice).alias("_offer"))
    sequence = valued.unionByName(asked.where(F.col(number).isNotNull()), allowMissingColumns=True)
    # An offer of exactly the wanted number must stand before it in either direction.
    sequence = sequence.withColumn("_up", F.col("_offer").isNull()).withColumn("_down", F.col("_offer").isNotNull())
    sequence = last_before(sequence, keys, [number, "_up"], "_offer", "_below", span)
    sequence = last_before(sequence, keys, [number, "_down"], "_offer", "_above", span, descending=True)
    distance = lambda side: F.struct(F.abs(F.col(f"{side}.{number}") - F.col(number)).alias("d"), F.col(f"{side}.{choice}").alias("c"))
    closest = F.least(*[F.when(F.col(side).isNotNull(), distance(side)) for side in ("_below", "_above")])
    close = sequence.where("_offer IS NULL").select(*keys, number, closest["c"].alias("_close"))

    # Where the wanted number, or every one offered, is NULL, distance decides nothing.
    any_offer = offers.groupBy(*keys).agg(F.min(choice).alias(choice))
    rest = asked.where(F.col(number).isNull()).withColumn("_close", F.lit(None).cast(offers.schema[choice].dataType))
    return close.unionByName(rest).join(any_offer, list(keys)).select(*keys, number, F.coalesce("_close", choice).alias(choice))
