"""Streaming ingest, hourly counts and streaming scoring against batch results and reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shardwise.session import table_path
from shardwise.streaming import ingest, scoring
from tests.oracle import assert_same


def _landing(spark, tables_dir, folder, pieces=3):
    """Write the landed rows as ``pieces`` files, every load spread over all of them."""
    rows = spark.read.parquet(table_path(tables_dir, "census_rows"))
    piece = F.pmod(F.col("batch_id") + F.col("line_no"), F.lit(pieces))
    for k in range(pieces):
        rows.where(piece == k).coalesce(1).write.parquet(os.path.join(folder, f"landed-{k}"))
    return os.path.join(folder, "landed-*")


def test_rerun_ingests_nothing_new(spark, odd_dir, scratch_dir):
    landed = _landing(spark, odd_dir, scratch_dir)
    staged = ingest.StagedLoads(os.path.join(scratch_dir, "staged"), table_path(odd_dir, "shard_batches"))
    ingest.run_ingest(spark, landed, staged, max_files_per_trigger=2)
    first = sorted(staged.rows(spark).collect())
    ingest.run_ingest(spark, landed, staged, max_files_per_trigger=2)
    assert sorted(staged.rows(spark).collect()) == first


def test_rows_per_node_hour(spark, odd_dir):
    assert_same(ingest.stream_rows_per_node_hour(spark, odd_dir), ingest.ROWS_PER_NODE_HOUR_SQL, odd_dir)


def test_rows_per_node_hour_over_micro_batches(spark, small_dir, scratch_dir):
    landed = _landing(spark, small_dir, scratch_dir)
    batches = spark.read.parquet(table_path(small_dir, "shard_batches"))
    stream = ingest.landed_stream(spark, landed, max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "counts")
    query = (
        ingest.rows_per_node_hour(stream, batches)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", os.path.join(scratch_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert_same(spark.read.parquet(out), ingest.ROWS_PER_NODE_HOUR_SQL, small_dir)


def test_stream_score_job_has_one_row_per_request(spark, small_dir):
    out = scoring.stream_score_requests(spark, small_dir)
    assert out.columns == scoring.SCORED_COLUMNS
    n = spark.read.parquet(table_path(small_dir, "score_requests")).count()
    assert out.count() == n == out.select("request_id").distinct().count()
