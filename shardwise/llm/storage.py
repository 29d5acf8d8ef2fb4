"""Intermediate tables in the shared folder that the session's checkpoint setting names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shardwise.session import checkpoint_root


class Scratch:
    """Tables that one run writes to cut lineage, so that a lost executor costs a reread, not a rerun.

    Rereading a written table also forgets how its rows were partitioned, which lets
    adaptive execution split the skewed partitions of a join on it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/llm/{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def table(self, df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the written rows."""
        path = self.path(name)
        df.write.option("compression", compression).parquet(path)
        read = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(read)] = path
        return read

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables of this run that no later step reads."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
