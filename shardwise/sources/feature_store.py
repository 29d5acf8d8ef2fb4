"""The written feature table, partitioned by collection node.

Partitioning by ``node_id`` lets a per-node reader touch only its node's
files (partition pruning).  Rows are dealt out by node before the write, in
tasks of about equal size: a small task writes several nodes, and a node with
a large share of the rows is written by many tasks.  What one task sorts and
holds is therefore a small part of the table, whatever the nodes' shares.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.session import checkpoint_root, direct_shuffle_tasks
from shardwise.sources.tables import read_parquet


class UnknownNodeError(LookupError):
    """A requested collection node has no rows."""


# Rows that one task of the write sorts and holds, unless that asks for more tasks than rows are dealt out to directly.
ROWS_PER_TASK = 200_000


def dealt_by(rows: DataFrame, column: str) -> DataFrame:
    """The rows in tasks of about ``ROWS_PER_TASK``, one value of ``column`` after another; a frequent value fills several.

    The rows of each value are counted first, and a row's hash says where among those with its value it goes.
    """
    checkpoint_root(rows.sparkSession)
    counts = rows.groupBy(F.col(column).alias("__value")).agg(F.count(F.lit(1)).alias("__rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("__rows")).first()[0] or 0
    size = max(ROWS_PER_TASK, math.ceil(total / direct_shuffle_tasks(rows.sparkSession)))
    tasks = math.ceil(total / size)
    if tasks <= 1:
        return rows.repartition(1)
    # One row per value.
    before = F.sum("__rows").over(Window.orderBy("__value")) - F.col("__rows")
    placed = rows.join(F.broadcast(counts.withColumn("__before", before)), F.col(column).eqNullSafe(F.col("__value")))
    place = F.col("__before") + F.pmod(F.xxhash64(*rows.columns), F.col("__rows"))
    return placed.repartitionById(tasks, F.floor(place / size).cast("int")).select(*rows.columns)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write feature rows (with ``node_id``) as Parquet partitioned by node, replacing the table."""
    dealt_by(features, "node_id").write.mode("overwrite").partitionBy("node_id").parquet(path)


def read_feature_table(
    spark: SparkSession, path: str, node: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Feature rows of one node (only that node's partition is read), or of all nodes.

    A missing table, or a node without rows, is an error that names it.  With a
    schema, node ids that look like numbers stay text.
    """
    df = read_parquet(spark, path, schema)
    if node is None:
        return df
    part = df.where(F.col("node_id") == node)
    if part.isEmpty():
        raise UnknownNodeError(f"no feature rows for node {node!r} in {path}")
    return part
