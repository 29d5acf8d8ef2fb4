"""Staging landed shards per collection node, and unifying the staged shards.

The staging table is one Parquet dataset partitioned by ``node_id``; staging
a node rewrites only that node's partition (dynamic partition overwrite), so
staging twice equals staging once and other nodes are never touched.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.sources.tables import read_parquet, write_compacted

log = logging.getLogger(__name__)


class EmptyShardError(LookupError):
    """A node to be staged has no landed rows."""


def union_all(dfs: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Bag union of tables, aligned by column name (missing columns NULL) or by position."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True) if by_name else out.union(df)
    return out


def report(name: str, df: DataFrame) -> int:
    """Log a table's schema and row count; returns the count."""
    n = df.count()
    log.info("%s schema: %s", name, df.schema.simpleString())
    log.info("%s rows: %d", name, n)
    return n


def stage_node(rows: DataFrame, staging_root: str, node: str) -> DataFrame:
    """Stage one node's landed rows under ``<staging_root>/node_id=<node>``; returns the staged rows.

    A node without rows is an error naming it, and nothing is written.
    """
    part = rows.where(F.col("node_id") == node)
    if part.isEmpty():
        raise EmptyShardError(f"node {node!r} has no landed rows to stage")
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("node_id").parquet(
        staging_root
    )
    staged = read_parquet(rows.sparkSession, staging_root, rows.schema).where(F.col("node_id") == node)
    report(f"staged node {node}", staged)
    return staged.select(*rows.columns)


def stage_all(rows: DataFrame, staging_root: str) -> None:
    """Stage every node's rows in one pass, replacing the whole table, so that vanished nodes leave nothing behind."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("node_id").parquet(staging_root)


def unify(spark: SparkSession, staging_root: str, out: str, schema: T.StructType, files: int | None = None) -> DataFrame:
    """Union the staged rows of all nodes by column name into one compacted table at ``out``."""
    staged = read_parquet(spark, staging_root, schema).select(*schema.fieldNames())
    write_compacted(staged, out, files=files)
    unified = spark.read.parquet(out)
    report("unified table", unified)
    return unified
