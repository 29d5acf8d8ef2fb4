"""Input tables of the jobs, read from a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwise.columns import BATCH_SCHEMA, LANDED_SCHEMA, OUTCOME_SCHEMA, REQUEST_SCHEMA
from shardwise.session import table_path
from shardwise.sources.tables import read_parquet


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed census lines, every attribute cell read as text."""
    return read_parquet(spark, table_path(tables_dir, "census_rows"), LANDED_SCHEMA)


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load of a shard file."""
    return read_parquet(spark, table_path(tables_dir, "shard_batches"), BATCH_SCHEMA)


def collection_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "collection_nodes"))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled records sent for scoring, every attribute cell read as text."""
    return read_parquet(spark, table_path(tables_dir, "score_requests"), REQUEST_SCHEMA)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomes that people reported after their scoring request."""
    return read_parquet(spark, table_path(tables_dir, "request_outcomes"), OUTCOME_SCHEMA)


def param_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "param_grid"))
