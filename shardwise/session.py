"""Session helpers: where jobs keep their tables, how dimension tables are read.

Jobs never change the caller's Spark configuration except to give a purely
local session a checkpoint folder when it has none.  On a cluster the shared
folder named by ``spark.checkpoint.dir`` holds checkpoints and every table a
job writes; a job refuses to run there without one rather than falling back to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables larger than this are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; when unset, a local session gets a
    fresh temporary folder, while a cluster session raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and the tables they write"
            )
        root = tempfile.mkdtemp(prefix="shardwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for tables a job derives from the input tables in ``tables_dir``.

    Different input folders get different work folders, so runs over two
    inputs never overwrite each other's tables.
    """
    whole = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    base = spark.conf.get("shardwise.work.dir", None)
    if not base:
        base = f"{checkpoint_root(spark).rstrip('/')}/shardwise"
    else:
        checkpoint_root(spark)
    return "/".join([base.rstrip("/"), f"{name}-{tag}", *parts])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` for a file stream source.

    A table may be one Parquet file or a folder of files; a stream source
    only accepts a folder or a glob, so the table is named by a glob that
    matches exactly its own file or folder.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    The count is one cheap action over a dimension table; above the bound the
    DataFrame is returned unchanged and Spark plans a shuffle join (with AQE
    splitting skewed partitions).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def direct_shuffle_tasks(spark: SparkSession) -> int:
    """The most tasks among which a shuffle deals rows out straight to files.

    Among more tasks, each task that deals out first gathers all of its rows in memory.
    """
    return max(1, int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")))
