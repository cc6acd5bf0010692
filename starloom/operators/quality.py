"""Key checks. Each check is a function from a table to its violating rows; the suite
runner turns many checks into one small report without fetching violations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value held by more than one row, with its ``count``.
    NULL counts as one value, so two NULL keys are a duplicate."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row per input row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull()).select(column)


def check_foreign_key(
    child: DataFrame,
    keys: Sequence[str],
    parent: DataFrame,
    parent_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Child rows whose key is fully non-NULL and equals no parent key (exact equality).

    The parent is reduced to its distinct keys first, so a dimension that repeats a key
    does not inflate the join, and the anti-join never multiplies child rows.
    """
    parent_keys = list(parent_keys or keys)
    renamed = [f"_pk{i}" for i in range(len(parent_keys))]
    parent_side = parent.select(*[F.col(p).alias(r) for p, r in zip(parent_keys, renamed)]).distinct()
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    cond = reduce(lambda a, b: a & b, [child[k] == parent_side[r] for k, r in zip(keys, renamed)])
    return child.where(not_null).join(parent_side, cond, "left_anti")


def count_rows(df: DataFrame) -> DataFrame:
    """The number of rows of a check result, counted by the executors (one row, ``n``)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


@dataclass(frozen=True)
class Check:
    """A named check on one table. ``violations`` returns the violating rows for a
    check that lists rows, or a one-row count ``n`` when ``counted`` is true."""

    table: str
    name: str
    violations: Callable[[], DataFrame]
    counted: bool = False


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Report ``table_name, check, violations, passed`` for every check, failing none.

    Each check contributes one row; an empty result passes. The counts are computed on
    the executors and combined with ``unionByName``, so only the report reaches the
    driver when it is collected.
    """
    rows = []
    for check in checks:
        counted = check.violations() if check.counted else count_rows(check.violations())
        rows.append(
            counted.select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.name).alias("check"),
                F.col("n").cast("bigint").alias("violations"),
            )
        )
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("passed", F.col("violations") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Raise when a check report has a failed row. Opt-in: reports never fail by themselves."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['check']} ({r['violations']})" for r in failed)
        raise AssertionError(f"quality checks failed: {names}")
