"""A training corpus from raw documents: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir), where
docs is what the step before it kept, and returns a DataFrame.  ``run`` writes
every step's result as Parquet and reads it back for the next, so that a lost
executor costs the work of one step at most.  All steps but the last keep the columns of
``documents``.  How each treats null texts, repeated rows and empty tables is
said where its operator is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwise.llm.decontamination import drop_contaminated
from shardwise.llm.exact_dedup import drop_exact_copies
from shardwise.llm.piece_segmentation import encode_pieces, model_file
from shardwise.llm.simhash_dedup import drop_near_copies
from shardwise.llm.storage import Scratch
from shardwise.llm.toxicity import drop_toxic
from shardwise.session import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep what a model trained on ``labels`` does not find toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the largest doc_id of each group of identical texts."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group linked by SimHash distance."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each remaining document, in its best segmentations."""
    return encode_pieces(docs, model_file())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    scratch = Scratch(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
