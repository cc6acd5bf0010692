"""Table specs and a warehouse: a catalog database whose tables live under one folder.

Writes are positional (the i-th result column fills the i-th table column), convert
to the table's types on the way in, and enforce the spec's column rules: a NULL in a
NOT NULL column or text longer than a declared length fails the write job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column types a flat table spec may name.
_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def flat_schema(columns: str) -> StructType:
    """A flat, all-nullable schema from 'name type, name type, ...' with simple types.
    Usable before any session exists, unlike ``StructType.fromDDL``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[type_name], True))
    return StructType(fields)

from starloom.session import new_run_dir


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and layout hints.

    ``key`` is the primary key (checked, not enforced); ``not_null`` and ``max_length``
    are enforced on write; ``foreign_keys`` lists (columns, parent table, parent columns);
    ``bucket_key`` / ``sort_keys`` / ``cluster_keys`` describe the stored layout.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    foreign_keys: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()
    bucket_key: str | None = None
    sort_keys: tuple[str, ...] = ()
    cluster_keys: tuple[str, ...] = ()
    replicated: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match ``df`` to ``spec`` by position: cast each column to the table's type, name it
    as the table does, and guard the column rules with ``raise_error``."""
    if len(df.columns) != len(spec.schema.fields):
        raise ValueError(
            f"{spec.name}: {len(df.columns)} columns given, table has {len(spec.schema.fields)}"
        )
    lengths = dict(spec.max_length)
    cols: list[Column] = []
    for src, target in zip(df.columns, spec.schema.fields):
        col = F.col(f"`{src}`").cast(target.dataType)
        if target.name in spec.not_null:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"{spec.name}.{target.name} must not be NULL"))).otherwise(col)
        if target.name in lengths:
            limit = lengths[target.name]
            col = F.when(
                F.length(col) > limit,
                F.raise_error(F.lit(f"{spec.name}.{target.name} is longer than {limit} characters")),
            ).otherwise(col)
        cols.append(col.alias(target.name))
    return df.select(*cols)


@dataclass
class Warehouse:
    """A catalog database holding tables under ``location``.

    All reads and writes go through the catalog, so bucketed tables keep their bucket
    metadata and later scans can skip the shuffle.
    """

    spark: SparkSession
    location: str
    database: str
    specs: dict[str, TableSpec] = field(default_factory=dict)

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> Warehouse:
        """A fresh warehouse for one run of a job, in the cluster's shared folder."""
        location = new_run_dir(spark, job)
        return cls(spark, location, f"{job}_{uuid.uuid4().hex[:10]}")

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create(self, spec: TableSpec) -> None:
        """Create an empty Parquet table for ``spec``; nothing happens if it exists."""
        self.specs[spec.name] = spec
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}) USING parquet")

    def drop(self, name: str) -> None:
        """Drop a table and its rows; nothing happens if it is absent."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def reset(self, specs: list[TableSpec]) -> None:
        """Drop every table of ``specs`` (referencing tables first), then create them empty."""
        for spec in reversed(specs):
            self.drop(spec.name)
        for spec in specs:
            self.create(spec)

    def insert(self, df: DataFrame, name: str, mode: str = "append") -> None:
        """Write ``df`` into table ``name`` by position; ``mode`` is 'append' or 'overwrite'."""
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        spec = self.specs.get(name)
        if spec is None:
            raise KeyError(f"no spec for table {name}; create it first")
        conform(df, spec).write.insertInto(self.qualified(name), overwrite=(mode == "overwrite"))

    def save(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        """Store ``df`` as table ``name`` with its own schema (no spec needed)."""
        df.write.mode(mode).format("parquet").saveAsTable(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_count(self, name: str) -> DataFrame:
        """One row (table_name, row_count) counted by the executors."""
        return self.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
