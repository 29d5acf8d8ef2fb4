"""Readers and writers for CSV and Parquet tables.

Writes are parallel by default (one file per task); compaction into fewer
files is an explicit, sized request.  Partitioned writes use dynamic
partition overwrite, so rewriting one partition leaves the others untouched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Rows per file when a table is compacted without an explicit file count.
ROWS_PER_COMPACTED_FILE = 5_000_000


class MissingInputError(FileNotFoundError):
    """An input table or folder does not exist."""


def _reraise_missing(path: str, exc: Exception) -> None:
    text = str(exc)
    if "PATH_NOT_FOUND" in text or "does not exist" in text.lower():
        raise MissingInputError(f"input not found: {path}") from exc
    raise exc


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or dataset folder; a missing path is an error naming it."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        _reraise_missing(path, exc)
        raise


def read_text(spark: SparkSession, path: str, partitions: Sequence[T.StructField] = ()) -> DataFrame:
    """Lines of text files, with the ``partitions`` columns that the folders name; a missing path is an error naming it."""
    schema = T.StructType([T.StructField("value", T.StringType()), *partitions])
    try:
        return spark.read.schema(schema).text(path)
    except AnalysisException as exc:
        _reraise_missing(path, exc)
        raise


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks_in_cells: bool = False,
    doubled_quotes: bool = False,
) -> DataFrame:
    """Read CSV with a header.  With a schema nothing is inferred; cells are kept as written.

    Quoted cells may hold line breaks only if ``line_breaks_in_cells`` is set,
    because then one task has to read each file whole.  Quotes in a cell are
    escaped by a backslash, or by another quote if ``doubled_quotes`` is set.
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("multiLine", line_breaks_in_cells)
    reader = reader.option("escape", '"') if doubled_quotes else reader
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        _reraise_missing(path, exc)
        raise


def write_compacted(df: DataFrame, path: str, files: int | None = None,
                    rows_per_file: int = ROWS_PER_COMPACTED_FILE) -> int:
    """Rewrite a table into few large Parquet files, sized by row count.

    Returns the number of files asked for.  One file is only produced when
    the table is small enough for one task to write.
    """
    if files is None:
        files = max(1, math.ceil(df.count() / rows_per_file))
    df.repartition(files).write.mode("overwrite").parquet(path)
    return files


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header; cells are written unchanged (no trimming), NULL as empty."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
