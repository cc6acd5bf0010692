"""Erasing users from a stored star and the staged log it was built from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.modeling import broadcast_if_small
from starloom.operators.storage import Warehouse
from starloom.plans import etl, star

TABLES = ["staging_events", *etl.STAR_ORDER]


def _ids(requests: DataFrame) -> DataFrame:
    """The requested user ids, once each and as text; copied to every task unless they are very many,
    so that the tables searched for them aren't shuffled."""
    return broadcast_if_small(requests.select(F.col("user_id").cast("string").alias("_id")).distinct())


def tables_naming(wh: Warehouse, requests: DataFrame) -> dict[str, int]:
    """Every table of the warehouse that holds rows of the users in ``requests``, with their number."""
    ids = _ids(requests)
    found = {}
    for table in wh.spark.catalog.listTables(wh.database):
        rows = wh.table(table.name)
        if "user_id" in rows.columns and not table.isTemporary:
            found[table.name] = rows.join(ids, rows["user_id"].cast("string") == ids["_id"], "left_semi").count()
    return {name: n for name, n in found.items() if n}


def erase_users(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the users of ``requests`` (column user_id) from every table; report what each one lost.

    Tables that hold none of them are left as they are. In the others the remaining rows are
    written aside first and then replace the table, so a run that breaks off loses nothing
    and can be repeated. The time dimension is built again from the fact that is left. At
    the end all tables are searched once more; a row found then is an error.

    Returns table_name, row_count and rows_removed for the staged log and the star.
    """
    before = {r["table_name"]: r["row_count"] for r in etl.row_counts(wh, TABLES).collect()}
    requests = requests.select("user_id").distinct().persist()
    try:
        ids = _ids(requests)
        for name in tables_naming(wh, requests):
            rows, aside = wh.table(name), f"{name}_kept_{uuid.uuid4().hex[:8]}"
            wh.save(rows.join(ids, rows["user_id"].cast("string") == ids["_id"], "left_anti"), aside)
            wh.table(aside).write.insertInto(wh.qualified(name), overwrite=True)
            wh.drop(aside)
        # Also after a run that broke off between the fact and this table.
        wh.insert(star.build_time(wh.table("songplays")), "time", "overwrite")
        if left := tables_naming(wh, requests):
            raise RuntimeError(f"rows of erased users remain: {left}")
    finally:
        requests.unpersist()
    after = etl.row_counts(wh, TABLES).collect()
    report = [(r["table_name"], r["row_count"], before[r["table_name"]] - r["row_count"]) for r in after]
    return wh.spark.createDataFrame(report, "table_name string, row_count bigint, rows_removed bigint")
