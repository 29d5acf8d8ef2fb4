"""License notices in documents, found by diagonal voting.

Hashes of all runs of k consecutive words are joined to the places where license
templates have the same run.  Each match votes for a diagonal, the distance
between the two places; a notice with few edits gathers its votes on neighbouring
diagonals.  The words from its first match to its last are then compared with the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.llm.words import NOT_ALPHANUMERIC, Words, rolling, slices, text_buffer, word_bytes
from shardwise.session import read_table

# Exact phrases: each place where the words stand consecutively counts.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Opening words of common notices and the label of each license.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
}
PHRASE_RUN, NOTICE_RUN = 2, 3
# Diagonals this close belong to one notice with words put in or left out.
NEIGHBOURS = 3
LEAST_VOTES = 0.5
# As many words may be edited as neighbouring diagonals allow, and in long notices this share may differ.
LEAST_SIMILARITY = 0.9
# Words that tell licenses apart: a notice has all those of its template, and no other condition.
CONDITIONS = ["nc", "nd", "sa", "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "sharealike", "alike"]
NAMES = ["mit", "apache", "gnu", "general", "mozilla", "cc", "by", "creative", "commons", "attribution", *CONDITIONS]

_TABLE = word_bytes(NOT_ALPHANUMERIC)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# Joins to one row of the template table, so that documents without any match come out too.
_EVERY_DOCUMENT = 0
# One letter for each distinct word of a template, after one for all other words.
_LETTERS = "".join(map(chr, range(0x100, 0xD800)))


def _runs(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of k words within one text."""
    hashes = rolling(words.hashes, k)
    last = words.first[1:][words.text_of()[: len(hashes)]]
    within = np.flatnonzero(np.arange(len(hashes)) + k <= last)
    return hashes[within] ^ np.uint64(k), within


def template_places(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(run, template, label, exact, place, n_words) for every run of every template."""
    rows = [(_EVERY_DOCUMENT, None, None, False, 0, 0)]
    for exact, k, templates in ((True, PHRASE_RUN, phrases), (False, NOTICE_RUN, notices)):
        for text, label in templates.items():
            data = np.frombuffer(text.encode(), np.uint8)
            words = Words.of(data, np.array([0, len(data)]), _TABLE)
            for run, place in zip(*_runs(words, k)):
                rows.append((int(run.astype(np.int64)), text, label, exact, int(place), len(words.starts)))
    return rows


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            data, offsets = text_buffer(rows.column("text"))
            data = _LOWER[data]
            words = Words.of(data, offsets, _TABLE)
            n = np.diff(words.first)
            owner = words.text_of()
            found = [(np.full(len(n), _EVERY_DOCUMENT, np.uint64), np.zeros(len(n), np.int64), np.arange(len(n)))]
            for k in (PHRASE_RUN, NOTICE_RUN):
                hashes, at = _runs(words, k)
                found.append((hashes, at - words.first[owner[at]], owner[at]))
            runs, at, owners = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(owners, kind="stable")
            edges = pa.array(np.append(0, np.cumsum(np.bincount(owners, minlength=len(n)))).astype(np.int32))
            starts = pa.array(words.first.astype(np.int32))
            spans = [words.starts - offsets[owner], words.ends - offsets[owner]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]),
                 *(pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in spans),
                 pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(runs[order].view(np.int64)), pa.array(at[order].astype(np.int32))], names=["run", "at"]))],
                names=["doc_id", "n_words", "lower", "opens", "closes", "runs"],
            )


def _edits(words: Column, template: Column) -> Column:
    """Number of words to put in, leave out or replace between two lists of words."""
    spelled = lambda x: F.array_join(F.transform(x, lambda w: F.substring(F.lit(_LETTERS), F.array_position(template, w).cast("int") + 1, F.lit(1))), "")
    return F.levenshtein(spelled(words), spelled(template))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Places of license phrases and notices: one row per place, and one without a template per document.

    Returns doc_id, n_words, template, label, exact, first_word, similarity.  A
    null or empty text has no words and only the row without a template.  Rows
    that repeat a doc_id are read as one document.  ``similarity`` is the share of
    words that need no edit.
    """
    spark = documents.sparkSession
    places = F.broadcast(spark.createDataFrame(
        template_places(phrases, notices), "run long, template string, label string, exact boolean, place int, size int"
    ))
    schema = "doc_id long, n_words long, lower binary, opens array<int>, closes array<int>, runs array<struct<run: long, at: int>>"
    first = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    # A longer stretch needs more edits than are allowed.
    longest = F.greatest(F.col("size") + NEIGHBOURS, F.ceil(F.col("size") / LEAST_SIMILARITY))
    last = F.least(first + longest, F.col("n_words")).cast("int") - 1
    opens = F.get("opens", first)
    votes = (
        documents.select("doc_id", "text").mapInArrow(_all_runs, schema)
        .select("doc_id", "n_words", "lower", "opens", "closes", F.explode("runs").alias("found"))
        .select("*", "found.run", "found.at").join(places, "run")
        .select("doc_id", "n_words", "template", "label", "exact", "size", "place", (F.col("at") - F.col("place")).alias("diagonal"),
                F.when(F.col("size") > 0, F.substring("lower", opens + 1, F.get("closes", last) - opens)).cast("string").alias("words"))
    )
    key = ["doc_id", "template", "label", "exact", "size"]
    diagonals = votes.groupBy(*key, "diagonal").agg(
        F.countDistinct("place").alias("votes"), F.max("n_words").alias("n_words"), F.max("words").alias("words"),
        F.min("place").alias("first_place"), F.max("place").alias("last_place"),
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > NEIGHBOURS)
    merged = (
        diagonals.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(along))
        .groupBy(*key, "notice").agg(
            F.sum("votes").alias("votes"), F.max("n_words").alias("n_words"),
            F.min(F.struct("first_place", "diagonal", "words")).alias("head"), F.max(F.struct("last_place", "diagonal")).alias("tail"),
        )
        .withColumn("first_word", F.greatest("head.diagonal", F.lit(0)))
        .withColumn("length", F.greatest(F.least(F.col("tail.diagonal") + F.col("size"), F.col("n_words")) - F.col("first_word"), F.lit(0)).cast("int"))
    )
    words = F.slice(F.split(F.trim(F.regexp_replace("head.words", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " "), F.lit(1), F.col("length"))
    template = F.split("template", " ")
    named = lambda x, names: F.array_intersect(x, F.array(*map(F.lit, names)))
    same_license = (F.size(F.array_except(named(template, NAMES), "found")) == 0) & (F.size(F.array_except(named(F.col("found"), CONDITIONS), template)) == 0)
    longer = F.greatest("length", "size")
    runs = F.col("size") - F.when(F.col("exact"), PHRASE_RUN).otherwise(NOTICE_RUN) + 1
    enough = F.when(F.col("exact"), F.col("edits") == 0).otherwise(
        (F.col("edits") <= F.greatest(F.lit(NEIGHBOURS), (1 - LEAST_SIMILARITY) * longer)) & same_license
    )
    return (
        merged.where(F.col("template").isNull() | F.col("exact") | ((F.col("votes") >= LEAST_VOTES * runs) & (F.col("length") <= longest)))
        .withColumn("found", words).withColumn("edits", _edits(F.col("found"), template)).where(F.col("template").isNull() | enough)
        .select("doc_id", "n_words", "template", "label", "exact", "first_word", (1 - F.col("edits") / longer).alias("similarity"))
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the exact phrases."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    exact = F.col("exact") & F.col("template").isNotNull()
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"), joined(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
    )
