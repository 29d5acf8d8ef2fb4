"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  Sorting the distinct
blocks gives each an integer name; adjacent names are then paired and the
distinct pairs named the same way, until one name is left for each text.  Equal
names mean equal texts: names come from comparing contents, not from a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.llm.words import slices, text_buffer
from shardwise.session import read_table

BLOCK_BYTES = 4096
_NO_NEIGHBOUR = -1


def _cut_blocks(block_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                sizes = np.diff(offsets)
                n = np.maximum(1, -(-sizes // block_bytes))
                row = np.repeat(np.arange(len(n)), n)
                at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                starts = offsets[:-1][row] + at * block_bytes
                edges = np.append(starts, offsets[-1]).astype(np.int32)
                blocks = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("digest").take(pa.array(row)),
                     pa.array(at.astype(np.int32)), pa.array(n[row].astype(np.int32)), blocks],
                    names=["doc_id", "digest", "at", "n", "block"],
                )

    return cut


def _named(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Give each distinct row an integer; within a partition integers follow the sort order."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def name_texts(documents: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (doc_id, digest, level, name) per document; equal (level, name) means equal texts.

    ``digest`` is the text's SHA-256, which also tells apart rows that repeat a
    doc_id with another text.  Rows that repeat both count as one document.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = (
        texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .mapInArrow(_cut_blocks(block_bytes), "doc_id long, digest binary, at int, n int, block binary")
    )
    # The dictionary is looked up by digest, so that block contents are shuffled only once.
    key = F.unhex(F.sha2("block", 256)).alias("key")
    dictionary = scratch.table(_named(blocks.select("block").distinct(), ["block"]).select(key, "name"), "blocks")
    if not dictionary.groupBy("key").count().where("count > 1").isEmpty():
        raise RuntimeError("two different blocks share a SHA-256 digest")
    rows = blocks.select("doc_id", "digest", "at", "n", key).join(dictionary, "key").drop("key")

    named, level = None, 0
    while True:
        rows = scratch.table(rows, f"level{level}")
        ready = rows.where("n = 1").select("doc_id", "digest", F.lit(level).alias("level"), "name").distinct()
        named = ready if named is None else named.unionByName(ready)
        rows = rows.where("n > 1")
        if rows.isEmpty():
            return named
        even = F.col("at") % 2 == 0
        pairs = scratch.table(
            rows.groupBy("doc_id", "digest", F.floor(F.col("at") / 2).cast("int").alias("at"), "n").agg(
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(_NO_NEIGHBOUR)).alias("right"),
            ),
            f"pairs{level}",
        )
        names = scratch.table(_named(pairs.select("left", "right").distinct(), ["left", "right"]), f"names{level}")
        rows = pairs.join(names, ["left", "right"]).select(
            "doc_id", "digest", "at", F.ceil(F.col("n") / 2).cast("int").alias("n"), "name"
        )
        level += 1


def find_exact_copies(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept, text_sha256: one row per distinct
    (doc_id, text).  A null text counts as empty, and all empty texts are one
    group.  Where ids are null, ``keep_id`` is the largest id that is not; a row
    without an id is kept only if its whole group has none.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession)
    named = scratch.table(name_texts(documents, scratch, block_bytes), "named")
    groups = scratch.table(
        named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def rows_of(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``documents`` for each (kept_id, text_sha256), all columns unchanged; a null text counts as empty."""
    digest = "text_sha256 of row"
    rows = documents.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col(digest) == F.col("text_sha256"))
    return rows.join(kept.select("kept_id", "text_sha256"), same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of identical texts left, all columns unchanged."""
    kept = find_exact_copies(documents).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    return rows_of(documents, kept)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
