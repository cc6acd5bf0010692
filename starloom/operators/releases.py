"""Tables that change together: readers see all of a load or nothing of it.

A load writes its rows into folders of its own, which nobody reads yet. Publishing it adds
one row to the release log: for every table, the loads whose rows now belong to it. That
row is one file, so it appears at one moment. A load that breaks off leaves folders that no
release names, and what readers see stays as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "release long, loads map<string, array<string>>"
PART = "_part"
TABLE = "_table"


class Release:
    """The tables as of one release. All of them come from the same one, however long they are read."""

    def __init__(self, store: Releases, number: int, loads: Mapping[str, list[str]]):
        self.store, self.number, self.loads = store, number, dict(loads)

    def table(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The table, or only some parts of it."""
        loads = self.loads.get(name, [])
        return self.store.read(name, loads if parts is None else [load for load in loads if part_of(load) in parts])


class Load:
    """The next release while it is being written, starting from what ``base`` holds."""

    def __init__(self, store: Releases, base: Release):
        self.store, self.base, self.id = store, base, uuid.uuid4().hex[:12]
        self.loads = dict(base.loads)

    def add(self, name: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Write rows that join those the table has; returns the new ones, as stored.

        With ``part``, a further column of ``rows``, the rows of each of its values are kept
        apart, so that they can be replaced on their own.
        """
        written = self._write(name, rows, part)
        self.loads[name] = [*self.loads.get(name, []), *written]
        return self.store.read(name, written)

    def replace(self, name: str, rows: DataFrame, part: str | None = None, only: Collection[str] | None = None) -> DataFrame:
        """Write rows that take the place of all the table has, or of the parts ``only``; returns them, as stored."""
        written = self._write(name, rows, part)
        kept = [] if only is None else [load for load in self.loads.get(name, []) if part_of(load) not in only]
        self.loads[name] = [*kept, *written]
        return self.store.read(name, written)

    def replace_several(self, tables: Mapping[str, Column], rows: DataFrame, part: str) -> None:
        """Write rows once that take the place of all that several tables have.

        Each row goes to the first table whose condition it meets. ``rows`` has the columns
        of all of them, by name, and ``part``.
        """
        fields = {f.name: f.dataType for name in tables for f in self.store.schemas[name].fields}
        typed = [rows[c].cast(data_type).alias(c) for c, data_type in fields.items()]
        table = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in tables.items()])
        first, write = next(iter(tables)), f"{self.id}-{uuid.uuid4().hex[:6]}"
        folder = self.store.folder(first, write)
        divided = rows.select(*typed, table.alias(TABLE), rows[part].alias(PART))
        if self.store.many_parts:
            divided = divided.hint("rebalance", PART)
        divided.write.partitionBy(TABLE, PART).parquet(folder)
        found = self.store.spark.read.schema(f"{TABLE} string, {PART} string").parquet(folder).distinct().collect()
        for name in tables:
            self.loads[name] = [f"../{first}/{write}/{TABLE}={name}/{PART}={r[PART]}" for r in found if r[TABLE] == name]

    def aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Store an intermediate result that several steps of this load read."""
        folder = f"{self.store.location}/_aside/{self.id}/{name}"
        rows.write.parquet(folder)
        return self.store.spark.read.schema(rows.schema).parquet(folder)

    def table(self, name: str) -> DataFrame:
        """The table as this load leaves it."""
        return self.store.read(name, self.loads.get(name, []))

    def publish(self) -> Release:
        """Let readers see this load, in all tables at once."""
        return self.store.publish(self)

    def _write(self, name: str, rows: DataFrame, part: str | None) -> list[str]:
        fields, columns = self.store.schemas[name].fields, [c for c in rows.columns if c != part]
        if len(columns) != len(fields):
            raise ValueError(f"{name}: {len(columns)} columns given, the table has {len(fields)}")
        typed = [rows[c].cast(f.dataType).alias(f.name) for c, f in zip(columns, fields)]
        write = f"{self.id}-{uuid.uuid4().hex[:6]}"
        folder = self.store.folder(name, write)
        if part is None:
            rows.select(*typed).write.parquet(folder)
            return [write]
        divided = rows.select(*typed, rows[part].alias(PART))
        if self.store.many_parts:
            # Rebalancing gives each part few files, and a large one several tasks.
            divided = divided.hint("rebalance", PART)
        divided.write.partitionBy(PART).parquet(folder)
        parts = self.store.spark.read.schema(f"{PART} string").parquet(folder).distinct().collect()
        return [f"{write}/{PART}={r[PART]}" for r in parts]


def part_of(load: str) -> str | None:
    """The part whose rows a folder holds; None where a load wasn't divided."""
    return load.partition(f"/{PART}=")[2] or None


class Releases:
    """Tables under ``location``, each with a fixed schema, that are released together.

    One load runs at a time: one that was begun before another was published is refused.
    Without ``many_parts``, every task writes a file for each part it has rows of, which
    saves shuffling the rows.
    """

    def __init__(self, spark: SparkSession, location: str, schemas: Mapping[str, StructType], many_parts: bool = True):
        self.spark, self.location, self.schemas = spark, location.rstrip("/"), dict(schemas)
        self.many_parts = many_parts

    def folder(self, name: str, load: str) -> str:
        return f"{self.location}/{name}/{load}"

    def read(self, name: str, loads: list[str]) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[self.folder(name, load) for load in loads])

    def current(self) -> Release:
        """What readers see now; before the first release, empty tables."""
        log = self.spark.read.schema(LOG)
        try:
            newest = log.parquet(f"{self.location}/_releases").orderBy(F.desc("release")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            newest = None
        return Release(self, newest["release"], newest["loads"]) if newest else Release(self, 0, {})

    def begin(self) -> Load:
        return Load(self, self.current())

    def publish(self, load: Load) -> Release:
        if self.current().number != load.base.number:
            raise RuntimeError("another load was published since this one began; run it again")
        row = (load.base.number + 1, load.loads)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.location}/_releases")
        return Release(self, *row)
