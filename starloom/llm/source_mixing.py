"""A token budget spread over a tree of sources, in Spark expressions only.

Weights say how a node's budget divides among its children. A child with too few tokens
gets all it has, over a number of epochs, and its siblings share what it leaves; only what
no sibling can use goes to the parent's siblings. Each leaf then takes whole epochs, and
the beginning of one more epoch in an order drawn from the seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.session import new_run_dir

PART = 10_000  # rows of a source that are put in order together, on average


def word_count(text: Column) -> Column:
    """Words between white space; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def divide(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """``nodes`` with ``share`` of their parent's ``budget``, in proportion to ``weight`` and up to ``capacity``.

    Nodes fill in order of capacity per weight: one is full if the level that fills it
    also leaves enough of the budget for those before it.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    usable = nodes.withColumn("_full_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
    earlier = family.orderBy(F.col("_full_at").asc_nulls_last(), "capacity").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.when(F.col("_full_at").isNotNull(), F.col("weight")).otherwise(0.0)
    left = F.sum(weight).over(family) - F.coalesce(F.sum(weight).over(earlier), F.lit(0.0))
    filled = F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    marked = usable.withColumn("_full", F.coalesce(filled + F.col("_full_at") * left <= F.col("budget"), F.lit(False)))
    rest = F.col("budget") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(weight)).over(family)
    level = F.when(open_weight > 0, rest / open_weight).otherwise(0.0)
    share = F.when(F.col("_full"), F.col("capacity")).otherwise(F.least(F.col("capacity"), level * weight))
    return marked.withColumn("share", share).drop("_full_at", "_full")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and epoch it is taken in: ``id_column``, the levels, n_tokens and epoch (from 0).

    ``levels`` names the tree's levels from the root down and gives each row's node there;
    NULL is the node ``unknown``. ``weights`` holds the weight of a node by its path; others
    weigh 1, and a weight of 0 leaves a node out. ``budget`` in tokens (words between white
    space) defaults to that of all rows. A leaf overshoots its share by less than one
    document. Documents without words are taken with the epoch they fall in. Repeated rows
    and NULL ids are rows like others; other columns are ignored.

    Ids, nodes and token counts are stored in the shared folder. A leaf of any size is
    ordered in parts: sums per part tell which are in, and only the part where the share
    ends is sorted.
    """
    spark = docs.sparkSession
    names = list(levels)
    drawn = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 40))
    node = [F.coalesce(column.cast("string"), F.lit("unknown")).alias(name) for name, column in levels.items()]
    counted = docs.select(F.col(id_column).alias("_id"), *node, word_count(docs[text_column]).alias("n_tokens"), drawn.alias("_order"))
    folder = new_run_dir(spark, "source-mix")
    counted.write.parquet(folder)
    rows = spark.read.schema(counted.schema).parquet(folder)

    # The tree from the leaves up, then the budget from the root down.
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_rows"))
    total, n_rows = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    def weight(path: list[str]) -> Column:
        given = [F.when(F.struct(*path) == F.struct(*map(F.lit, key)), F.lit(float(w))) for key, w in weights.items() if len(key) == len(path)]
        return F.coalesce(*given, F.lit(1.0))

    # What lies under a weight of 0 can't take up any budget, so its parents can't either.
    usable = F.least(F.lit(1.0), *[F.signum(weight(names[:depth])) for depth in range(1, len(names) + 1)])
    plan = leaves.withColumn("share", F.lit(float(total if budget is None else budget))).withColumn("_room", F.col("tokens") * usable * float(max_epochs))
    for depth, _ in enumerate(names, 1):
        path = names[:depth]
        nodes = plan.groupBy(*path).agg(F.sum("_room").alias("capacity"), F.max("share").alias("budget"))
        nodes = divide(nodes.withColumn("weight", weight(path)), path[:-1])
        plan = plan.drop("share").join(nodes.select(*path, "share"), path)
    taken = plan.select(
        *names,
        F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens"))).otherwise(0).alias("_epochs"),
        F.when(F.col("tokens") > 0, F.col("share") % F.col("tokens")).otherwise(0.0).alias("_rest"),
    )

    # Sums per part of each leaf: whole parts are in or out, one is on the border.
    width = (1 << 40) // max(n_rows // PART, 1) + 1
    rows = rows.withColumn("_part", F.floor(F.col("_order") / width))
    of_leaf = Window.partitionBy(*names).orderBy("_part")
    parts = (
        rows.groupBy(*names, "_part")
        .agg(F.sum("n_tokens").alias("_tokens"))
        .withColumn("_end", F.sum("_tokens").over(of_leaf))
        .join(taken, names)
        .withColumn("_start", F.col("_end") - F.col("_tokens"))
    )
    placed = rows.join(parts.select(*names, "_part", "_start", "_end", "_epochs", "_rest"), [*names, "_part"])
    on_border = (F.col("_start") < F.col("_rest")) & (F.col("_end") > F.col("_rest"))
    sorted_part = Window.partitionBy(*names, "_part").orderBy("_order", "_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    border = placed.where(on_border).withColumn("_before", F.col("_start") + F.coalesce(F.sum("n_tokens").over(sorted_part), F.lit(0)))
    whole = placed.where(~on_border).withColumn("_before", F.col("_start"))
    times = F.col("_epochs") + (F.col("_before") < F.col("_rest")).cast("long")
    chosen = whole.unionByName(border).withColumn("_times", times).where("_times > 0")
    epochs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1)).alias("epoch")
    return chosen.select(F.col("_id").alias(id_column), *names, "n_tokens", epochs)
