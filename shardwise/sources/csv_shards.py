"""Ingest of CSV shard files that each have a header of their own.

Collection nodes spell and order the columns of their files as they like, and
leave some out.  Files lie in ``node_id=<node>/batch_id=<load>/`` below one
landing folder.  All are read in one scan as text by position; each file's
header then says which position holds which column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.columns import ATTRIBUTE_CELLS, EXPECTED_HEADER
from shardwise.operators.cleaning import rename_columns
from shardwise.session import sized_broadcast
from shardwise.sources.staging import EmptyShardError, report
from shardwise.sources.tables import read_csv, read_parquet, read_text

LOAD_FIELDS = [T.StructField("node_id", T.StringType()), T.StructField("batch_id", T.LongType())]
STAGED_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ATTRIBUTE_CELLS], LOAD_FIELDS[1], LOAD_FIELDS[0]])


def file_headers(spark: SparkSession, landing: str) -> DataFrame:
    """(file, header) of every CSV file: the column names of its first line, with dots for underscores."""
    # Only the split that starts a file holds its header, and within a task row ids follow the lines.
    lines = read_text(spark, landing, LOAD_FIELDS).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")
    )
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    # Quotes, spaces and a byte order mark aren't part of a name.
    names = F.transform(F.split(F.translate("line", '"\ufeff\r', ""), ","), lambda name: F.translate(F.trim(name), "_", "."))
    return first.select("file", names.alias("header"))


def read_csv_shards(spark: SparkSession, landing: str, node: str | None = None) -> DataFrame:
    """Every CSV line of the landing folder, or of one node in it: node_id, batch_id and the 15 attribute cells.

    Cells stay text, unchanged.  An empty cell and a column that the file lacks are NULL; columns that
    no census file should have are left out.
    """
    headers = file_headers(spark, landing)
    width = headers.agg(F.coalesce(F.max(F.size("header")), F.lit(0))).first()[0]
    cells = [T.StructField(f"cell{i}", T.StringType()) for i in range(width)]
    lines = read_csv(spark, landing, T.StructType([*cells, *LOAD_FIELDS]), line_breaks_in_cells=True, doubled_quotes=True)
    lines = lines if node is None else lines.where(F.col("node_id") == node)
    placed = lines.withColumn("file", F.col("_metadata.file_path")).join(sized_broadcast(headers), "file")
    by_position = F.array(*[F.col(c.name) for c in cells]) if cells else F.array().cast("array<string>")
    columns = {name: F.get(by_position, (F.array_position("header", name) - 1).cast("int")) for name in EXPECTED_HEADER}
    return rename_columns(placed.select("node_id", "batch_id", *[F.nullif(c, F.lit("")).alias(name) for name, c in columns.items()]))


def stage_csv_shards(spark: SparkSession, landing: str, staging_root: str, node: str | None = None) -> DataFrame:
    """Stage the lines of a landing folder, or of one node in it, as Parquet under their node; returns all staged rows.

    Only the nodes that are read have their earlier staged rows replaced.  A missing landing folder
    and a node without lines are errors that name it.
    """
    lines = read_csv_shards(spark, landing, node)
    if node is not None and lines.isEmpty():
        raise EmptyShardError(f"node {node!r} has no CSV lines in {landing}")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("node_id").parquet(staging_root)
    staged = read_parquet(spark, staging_root, STAGED_SCHEMA).select("node_id", "batch_id", *ATTRIBUTE_CELLS)
    report("staged CSV shards", staged)
    return staged
