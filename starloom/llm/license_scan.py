"""Licence texts in documents, by votes on alignment diagonals.

Every run of two words of a document is joined to the places of the same run in the
templates. A match votes for its diagonal: the place in the document minus the place in
the template. Votes of a document, template and diagonal are summed, neighbouring
diagonals (a word more or less in between) merge into one span. A span is then verified by
the places of the template that it holds, each counted once however often its words are
repeated, and counts if they cover enough of it; a phrase counts only where all of it stands.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import ALPHANUMERIC, find_words, rolling, slices

RUN = 2  # words in a matched run
DRIFT = 3  # words that neighbouring diagonals may lie apart

#: Phrases that name a licence, with their labels. Each must stand in full.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of common licence notices, with their labels. Most of one must stand.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    least_share: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its words, the places of phrases, and the labels found.

    Columns: ``id_column``, n_words, n_base (places of phrases), first_word and last_word
    (their smallest and largest first word, from 0), base_labels, labels (with those of
    notices of which ``least_share`` stands), score (the best share of a template found)
    and spans (template label, first word, words, share). Words are runs of ASCII letters
    and digits and non-ASCII characters, A-Z lower-cased. NULL text is empty; repeated
    rows and NULL ids give a row each; other columns are ignored. Phrases and notices need
    2 to 64 words.

    Runs that no template holds are left out where the words are found, with a table of
    the templates' hashes; the join then sees few rows. All templates are given by the
    caller and sent to every task.
    """
    spark = docs.sparkSession
    templates = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    words = find_words(pa.array([text for text, _, _ in templates], pa.string()), ALPHANUMERIC)
    lengths = np.bincount(words.row, minlength=len(templates))
    if len(templates) == 0 or lengths.min() < RUN or lengths.max() > 64:
        raise ValueError(f"templates must have {RUN} to 64 words")
    runs, at = rolling(words, RUN)
    first_words = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    known = np.unique(runs)
    places = spark.createDataFrame(
        [
            (int(h), int(words.row[i]), int(i - first_words[words.row[i]]), int(lengths[words.row[i]]), *templates[words.row[i]][1:])
            for h, i in zip(runs.view(np.int64), at, strict=True)
        ],
        "run long, template int, place int, template_words int, label string, phrase boolean",
    )
    id_type = docs.schema[id_column].dataType.simpleString()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 16, bool)
        likely[known >> np.uint64(48)] = True
        seen = 0
        task = _task_number() << 40
        for whole in batches:
            for batch in slices(whole):
                words = find_words(batch.column(1), ALPHANUMERIC)
                per_row = np.bincount(words.row, minlength=batch.num_rows)
                before = np.cumsum(per_row) - per_row
                runs, at = rolling(words, RUN)
                hit = np.flatnonzero(likely[runs >> np.uint64(48)])
                hit = hit[np.isin(runs[hit], known)]
                rows = np.concatenate([np.arange(batch.num_rows), words.row[at[hit]]])
                none = np.zeros(batch.num_rows, np.int64)
                yield pa.record_batch(
                    {
                        "row": task + seen + rows,
                        "id": batch.column(0).take(pa.array(rows)),
                        "n_words": np.concatenate([per_row, np.zeros(len(hit), np.int64)]),
                        "run": np.concatenate([none, runs[hit].view(np.int64)]),
                        "word": np.concatenate([none - 1, at[hit] - before[words.row[at[hit]]]]),
                    }
                )
                seen += batch.num_rows

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = map_batches(rows, find_runs, f"row long, id {id_type}, n_words long, run long, word long")

    # One row per document, template and diagonal, with the template's places it holds as bits.
    votes = (
        found.join(F.broadcast(places), (found["run"] == places["run"]) & (found["word"] >= 0), "left")
        .groupBy("row", "template", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(
            F.first("id").alias("id"),
            F.max("n_words").alias("n_words"),
            F.bit_or(F.expr("shiftleft(1L, place)")).alias("held"),
            *[F.first(c).alias(c) for c in ("template_words", "label", "phrase")],
        )
    )
    # A diagonal close to the one before belongs to the same span; phrases allow no gap.
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > DRIFT, F.lit(True))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(ordered))
        .groupBy("row", "template", "span")
        .agg(
            F.first("id").alias("id"),
            F.max("n_words").alias("n_words"),
            F.min("diagonal").alias("first"),
            (F.coalesce(F.bit_count(F.bit_or("held")), F.lit(0)) / (F.first("template_words") - RUN + 1)).alias("share"),
            *[F.first(c).alias(c) for c in ("template_words", "label", "phrase")],
        )
    )
    stands = F.col("phrase") & (F.col("share") == 1)
    counts = F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(least_share)
    joined = lambda wanted: F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.first("id").alias(id_column),
            F.max("n_words").alias("n_words"),
            F.count_if(stands).alias("n_base"),
            F.min(F.when(stands, F.col("first"))).alias("first_word"),
            F.max(F.when(stands, F.col("first"))).alias("last_word"),
            joined(stands).alias("base_labels"),
            joined(counts).alias("labels"),
            F.coalesce(F.max(F.when(counts, F.col("share"))), F.lit(0.0)).alias("score"),
            F.array_sort(
                F.collect_list(F.when(counts, F.struct("first", F.col("template_words").alias("words"), "label", "share")))
            ).alias("spans"),
        )
        .drop("row")
    )


def _task_number() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()
