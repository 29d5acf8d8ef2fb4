"""The append-only landing table, and its compaction while readers go on.

The table is a set of parts, each a folder of Parquet files that is never
changed.  A list of changes, one small file per change, says which parts are
added and which are replaced.  Readers take the parts that the list names, so
they see a change whole or not at all; a part whose change was never recorded,
because the job stopped, does not count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shardwise.operators.loads import current_loads
from shardwise.session import sized_broadcast

CHANGES_SCHEMA = "added string, replaced array<string>"

# Rows of a compacted file.
ROWS_PER_FILE = 5_000_000


class LandingTable:
    """The landing table below the folder ``root``, whose rows have ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def parts(self) -> list[str]:
        """Names of the parts that make up the table now."""
        try:
            changes = self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.root}/changes").collect()
        except AnalysisException:
            return []
        replaced = {part for change in changes for part in change["replaced"]}
        return sorted(change["added"] for change in changes if change["added"] not in replaced)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows of the table, or of some of its parts."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{part}" for part in parts])

    def write_part(self, rows: DataFrame) -> str:
        """Write rows as a part that doesn't count yet; returns its name."""
        part = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/parts/{part}")
        return part

    def record(self, added: str, replaced: list[str]) -> None:
        """Make a part count in place of others, all at once."""
        change = self.spark.createDataFrame([(added, replaced)], CHANGES_SCHEMA)
        change.coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def append(self, rows: DataFrame) -> None:
        """Add rows to the table."""
        self.record(self.write_part(rows), [])

    def compact(self, batches: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Rewrite the table without superseded rows and repeated lines; returns the parts that were replaced.

        A row goes if its load is in the manifest ``batches`` but isn't its shard file's current load.  Rows of
        loads that the manifest lacks stay, since their entry may still come.  Parts appended meanwhile are
        left alone, and the files of replaced parts stay for readers that still use them.  One compaction
        runs at a time.
        """
        old = self.parts()
        rows = self.read(old)
        files = max(1, -(-rows.count() // rows_per_file))
        self.record(self.write_part(kept_rows(rows, batches).coalesce(files)), old)
        return old


def marked_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed rows with ``known``, whether the manifest has their load, and ``current``, whether it is its file's current one."""
    current = current_loads(batches).select("batch_id", F.lit(True).alias("current"))
    manifest = batches.select("batch_id", F.lit(True).alias("known")).join(current, "batch_id", "left")
    joined = rows.join(sized_broadcast(manifest), "batch_id", "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(False)) for name in ("known", "current")})


def kept_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Each line once, of current loads and of loads that the manifest lacks."""
    kept = marked_rows(rows, batches).where(~F.col("known") | F.col("current"))
    return kept.drop("known", "current").dropDuplicates(["batch_id", "line_no"])
