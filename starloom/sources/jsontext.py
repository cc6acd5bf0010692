"""Raw JSON text to typed staging rows.

A text (one log line, or one whole song file) holds zero or more JSON objects separated
by white space. Each object is one record. A text is *malformed* when it is anything
else (a cut-off object, a bare value, stray characters); it is *bad_value* when a
record's value does not convert to its column's type or breaks a column rule. Bad texts
give no rows and go to a quarantine with their reason.

Splitting a text into records is the one step Spark's JSON expressions cannot do
exactly: they read only the first object of a text and rewrite number text ('35.10'
becomes '35.1'). A small Arrow-batched helper therefore splits each text with the
standard library's decoder, keeping every scalar as its exact source text, and hands
back one flat JSON object of strings per record. Everything after that (explode,
path lookup, type conversion, validation, quarantine) is built-in, code-generated
Spark expressions. A text with one record (nearly all of them) is decided by that
record alone; only the rare texts with several records are grouped to reject the
whole text when one record is bad, so that shuffle stays small.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

def _record_splitter():
    """Build the record splitter as a closure over the standard library only, so it
    travels to Python workers by value and needs nothing installed there."""
    whitespace = re.compile(r"[ \t\n\r]*")

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    # Created on first use where the splitter runs: the decoder itself does not pickle.
    cache = {}

    def decoder():
        if "decoder" not in cache:
            # Numbers are kept as their source text; NaN and Infinity are not JSON.
            cache["decoder"] = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=reject_constant)
        return cache["decoder"]

    def scalar_text(value):
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return json.dumps(value, ensure_ascii=False)

    def split(text):
        if text is None:
            return True, []
        records = []
        pos, end = 0, len(text)
        while True:
            pos = whitespace.match(text, pos).end()
            if pos == end:
                return True, records
            if text[pos] != "{":
                return False, []
            try:
                obj, pos = decoder().raw_decode(text, pos)
                record = json.dumps({k: scalar_text(v) for k, v in obj.items()}, ensure_ascii=False)
                record.encode()
            except (ValueError, RecursionError):
                # Not JSON, half of a surrogate pair (no valid text), or nested too deeply.
                return False, []
            records.append(record)

    return split


split_records = _record_splitter()
split_records.__doc__ = """Split a text into its JSON objects. Returns (well formed, records), each record
re-encoded as a flat JSON object whose values are the source text of each scalar
(nested values as JSON text, JSON null kept as null)."""


def _texts_splitter():
    split = _record_splitter()

    def split_texts(texts: pd.Series) -> pd.DataFrame:
        parts = [split(t) for t in texts]
        return pd.DataFrame({"well_formed": [p[0] for p in parts], "records": [p[1] for p in parts]})

    return split_texts


_SPLIT_TYPE = StructType(
    [StructField("well_formed", BooleanType()), StructField("records", ArrayType(StringType()))]
)
_split_texts = F.pandas_udf(_texts_splitter(), _SPLIT_TYPE)


_PATH_TOKEN = re.compile(r"""\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\[\s*"((?:[^"\\]|\\.)*)"\s*\]|\.([^.\[\]]+)""")


def path_keys(path: str) -> list[str]:
    """The keys of a JSON path such as ``$['firstName']``, ``$.a.b`` or ``$["a"]['b']``."""
    path = path.strip()
    if not path.startswith("$"):
        raise ValueError(f"JSON path must start with '$': {path!r}")
    keys, pos = [], 1
    while pos < len(path):
        m = _PATH_TOKEN.match(path, pos)
        if not m:
            raise ValueError(f"unsupported JSON path: {path!r}")
        keys.append(next(g for g in m.groups() if g is not None))
        pos = m.end()
    if not keys:
        raise ValueError(f"JSON path names no key: {path!r}")
    return keys


def _lookup(record: Column, keys: Sequence[str]) -> Column:
    """The text at ``keys`` in a record parsed as map<string,string>."""
    value = record.getItem(keys[0])
    if len(keys) > 1:
        rest = "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys[1:])
        value = F.get_json_object(value, rest)
    return value


_INTEGER_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _convert(raw: Column, data_type: DataType) -> tuple[Column, Column]:
    """(typed value, value is acceptable) for a record's raw text and a column type.

    Text columns take any scalar as is. In numeric columns a missing key, JSON null
    or an empty string gives NULL; a (possibly quoted) number of the column's type
    converts; anything else, including a fraction in an integer column, is bad (the
    value is then NULL, which ``parse_records`` detects against the raw text).
    """
    if isinstance(data_type, StringType):
        return raw, F.lit(True)
    if isinstance(data_type, (IntegerType, LongType)):
        pattern = _INTEGER_TEXT
    elif isinstance(data_type, DoubleType):
        pattern = _NUMBER_TEXT
    else:
        raise TypeError(f"unsupported staging type {data_type.simpleString()}")
    empty = raw.isNull() | (raw == "")
    typed = F.when(~empty & raw.rlike(pattern), raw.try_cast(data_type))
    return typed, empty | typed.isNotNull()


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's default parallelism when its scan
    yields fewer partitions (a single small file or row group), so the per-text work
    below runs on every core. Inputs already split wider are left as they are."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def parse_records(
    texts: DataFrame,
    text_column: str,
    schema: StructType,
    paths: Sequence[Sequence[str]],
    keep: Sequence[str],
    max_length: dict | None = None,
) -> DataFrame:
    """One row per record of every text (one row, with NULL values, for a text with
    no record), typed by ``schema``, with:

    - ``_well_formed``: the text is a sequence of JSON objects;
    - ``_records``: how many records the text holds;
    - ``_good``: this record's values all convert and obey the column rules;
    - ``_text_id``: a hash of the text. The text itself stays only with the first record,
      and only where it may be quarantined.

    Records are exploded before typing so every conversion is an ordinary,
    code-generated expression.
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} paths for {len(schema.fields)} columns")
    max_length = dict(max_length or {})
    split = spread(texts.select(*keep, text_column)).select(
        *keep, text_column, F.xxhash64(text_column).alias("_text_id"), _split_texts(F.col(text_column)).alias("_split")
    )
    exploded = split.select(
        *keep,
        text_column,
        "_text_id",
        F.col("_split.well_formed").alias("_well_formed"),
        F.size("_split.records").alias("_records"),
        F.posexplode_outer("_split.records").alias("_place", "_record"),
    ).withColumn("_map", F.from_json("_record", "map<string,string>"))
    raws = [(f, _lookup(F.col("_map"), k)) for f, k in zip(schema.fields, paths)]
    # The text goes with its first record only: a text of many records is not copied to each.
    first_text = F.when(F.coalesce("_place", F.lit(0)) == 0, F.col(text_column)).alias(text_column)
    with_raw = exploded.select(*keep, first_text, "_text_id", "_well_formed", "_records", *[r.alias(f"_raw_{f.name}") for f, r in raws])
    typed_cols, good = [], F.col("_records") > 0
    for f in schema.fields:
        raw = F.col(f"_raw_{f.name}")
        value, ok = _convert(raw, f.dataType)
        typed_cols.append(value.alias(f.name))
        if not isinstance(f.dataType, StringType):
            good = good & ok
        if f.name in max_length:
            good = good & (F.coalesce(F.length(raw), F.lit(0)) <= max_length[f.name])
    suspect = ~F.col("_well_formed") | ~F.col("_good") | (F.col("_records") > 1)
    typed = with_raw.select(*keep, text_column, "_text_id", "_well_formed", "_records", *typed_cols, good.alias("_good"))
    return typed.withColumn(text_column, F.when(suspect, F.col(text_column)))


def _bad_multi_texts(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Texts holding several records of which one is bad (a rare, small set)."""
    return (
        records.where(F.col("_well_formed") & (F.col("_records") > 1) & ~F.col("_good"))
        .select(*keep)
        .distinct()
    )


def staged_rows(records: DataFrame, schema: StructType, keep: Sequence[str]) -> DataFrame:
    """Typed rows of good texts: one row per record, schema columns then ``keep``.

    A text with one record is decided by that record alone; only texts with several
    records are checked against their siblings, through a join restricted to them.
    """
    good = records.where(F.col("_well_formed") & F.col("_good"))
    cols = [*[f.name for f in schema.fields], *keep]
    single = good.where(F.col("_records") == 1).select(*cols)
    multi = good.where(F.col("_records") > 1).join(_bad_multi_texts(records, keep), list(keep), "left_anti")
    return single.unionByName(multi.select(*cols))


def rejected_texts(records: DataFrame, text_column: str, keep: Sequence[str]) -> DataFrame:
    """The quarantine: one row per bad text with its reason ('malformed' when the text
    is not a sequence of JSON objects, else 'bad_value'). Only suspect rows (malformed,
    bad, or from a multi-record text) reach the grouping, so its shuffle is small."""
    suspects = records.where(~F.col("_well_formed") | ~F.col("_good") & (F.col("_records") > 0) | (F.col("_records") > 1))
    per_text = suspects.groupBy(*keep, "_text_id").agg(
        F.max(text_column).alias(text_column),
        F.min("_well_formed").alias("_wf"), F.min(F.col("_good") | (F.col("_records") == 0)).alias("_all_good")
    )
    reason = F.when(~F.col("_wf"), F.lit("malformed")).when(~F.col("_all_good"), F.lit("bad_value"))
    return per_text.select(*keep, reason.alias("reason"), text_column).where(F.col("reason").isNotNull())
