"""Streaming ingest of landed census loads into the staged table.

Landed rows are read as a file stream and appended to the staged table, once
per micro-batch and without a shuffle (``foreachBatch``).  Nothing written is
ever replaced or deleted.  Which rows count is decided when the table is read,
from the load manifest as it stands then:

* rows of a load that is not the current load of its shard file are left out;
* rows whose load the manifest did not know when they landed lie in a
  quarantine partition, and count as soon as their manifest row arrives;
* copies of a line count once.

A stop at any point therefore loses nothing: Spark replays the micro-batch
that was not committed, and lines it had already written are copies.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import StreamingQueryException

from shardwise.columns import BATCH_SCHEMA, LANDED_SCHEMA
from shardwise.operators import loads
from shardwise.session import sized_broadcast, stream_path, table_path, work_dir

log = logging.getLogger(__name__)

STAGED_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("registered", T.BooleanType())])


class StagedLoads:
    """One streamed staged table: where it lies, how a micro-batch enters it, and which of its rows count.

    ``base`` holds ``table`` (landed rows, partitioned by whether their load was
    ``registered`` in the manifest when they came; ``registered=false`` is the
    quarantine) and ``checkpoint`` (the stream's progress).
    """

    def __init__(self, base: str, batches_path: str):
        self.base = base.rstrip("/")
        self.batches_path = batches_path

    @property
    def table(self) -> str:
        return f"{self.base}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BATCH_SCHEMA).parquet(self.batches_path)

    def append(self, micro: DataFrame, epoch_id: int) -> None:
        """Append one micro-batch; rows of loads missing from the manifest go to the quarantine partition."""
        known = self.manifest(micro.sparkSession).select("batch_id", F.lit(True).alias("known"))
        marked = micro.join(known, "batch_id", "left").withColumn("registered", F.coalesce("known", F.lit(False)))
        marked.select(*STAGED_SCHEMA.fieldNames()).write.mode("append").partitionBy("registered").parquet(self.table)
        log.info("micro-batch %d appended", epoch_id)

    def landed(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STAGED_SCHEMA).parquet(self.table)

    def rows(self, spark: SparkSession) -> DataFrame:
        """One row per line of the current load of every shard file."""
        return loads.current_rows(self.landed(spark), self.manifest(spark))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """One row per landed line whose load the manifest still does not know."""
        held = loads.orphan_rows(self.landed(spark).where(~F.col("registered")), self.manifest(spark))
        return held.dropDuplicates(["batch_id", "line_no"]).drop("registered")


def landed_stream(spark: SparkSession, landed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed census rows read as a stream of files (every attribute cell as text)."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_path)


def run_ingest(
    spark: SparkSession,
    landed_path: str,
    staged: StagedLoads,
    max_files_per_trigger: int | None = None,
    append: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Consume every landed file not yet ingested and stop (``availableNow``); progress is checkpointed."""
    query = (
        landed_stream(spark, landed_path, max_files_per_trigger)
        .writeStream.foreachBatch(append or staged.append)
        .option("checkpointLocation", staged.checkpoint)
        .trigger(availableNow=True)
        .queryName(f"census_ingest_{uuid.uuid4().hex[:8]}")
        .start()
    )
    query.awaitTermination()


def stream_ingest_shard_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed census rows into the staged table and return its current rows.

    The staged table and its checkpoint live under the job folder of
    ``tables_dir``; running the job again resumes from the checkpoint and only
    ingests files that landed since.
    """
    staged = StagedLoads(work_dir(spark, tables_dir, "streamed_loads"), table_path(tables_dir, "shard_batches"))
    run_ingest(spark, stream_path(tables_dir, "census_rows"), staged)
    return staged.rows(spark)


class IngestStopped(RuntimeError):
    """Raised inside a micro-batch to stop the ingest at a chosen point."""


STOP_POINTS = ("before_write", "mid_write", "after_write")


def stopping_append(staged: StagedLoads, stop_epoch: int, stop_point: str) -> Callable[[DataFrame, int], None]:
    """An append that stops the query at ``stop_point`` of micro-batch ``stop_epoch``.

    The stop raises inside ``foreachBatch`` before Spark commits the
    micro-batch, as a lost driver or a killed job would leave it: with none,
    some or all of its rows written.
    """
    if stop_point not in STOP_POINTS:
        raise ValueError(f"stop_point must be one of {STOP_POINTS}")

    def append(micro: DataFrame, epoch_id: int) -> None:
        if epoch_id != stop_epoch:
            staged.append(micro, epoch_id)
            return
        if stop_point == "mid_write":
            staged.append(micro.where(F.col("line_no") % 2 == 0), epoch_id)
        elif stop_point == "after_write":
            staged.append(micro, epoch_id)
        raise IngestStopped(f"stopped {stop_point} of micro-batch {epoch_id}")

    return append


def ingest_with_restart(
    spark: SparkSession,
    landed_path: str,
    staged: StagedLoads,
    stop_epoch: int = 0,
    stop_point: str = "mid_write",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingest until it is stopped, restart it from its checkpoint, and return the staged rows."""
    try:
        run_ingest(spark, landed_path, staged, max_files_per_trigger, stopping_append(staged, stop_epoch, stop_point))
    except StreamingQueryException as exc:
        if "IngestStopped" not in str(exc):
            raise
        log.info("ingest stopped: %s", exc)
    run_ingest(spark, landed_path, staged, max_files_per_trigger)
    return staged.rows(spark)


def restart_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the ingest in the middle of writing its first micro-batch, resume it, and return the staged rows.

    Each call uses a fresh staged folder and checkpoint, so the stop really
    happens; the result equals an uninterrupted ingest.
    """
    base = work_dir(spark, tables_dir, "streamed_loads_restart", uuid.uuid4().hex[:12])
    staged = StagedLoads(base, table_path(tables_dir, "shard_batches"))
    return ingest_with_restart(spark, stream_path(tables_dir, "census_rows"), staged)


# --- hourly landed rows per node -------------------------------------------------


def rows_per_node_hour(landed: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed rows per node and UTC hour of their load's extract, for a stream or a table.

    No watermark is set: a load landing long after its extract still adds to
    its hour.  The aggregation state holds one count per (node, hour), which
    grows with hours of extraction, not with rows.
    """
    timed = landed.select("batch_id", "node_id").join(
        sized_broadcast(batches.select("batch_id", "extracted_at")), "batch_id", "inner"
    )
    return (
        timed.groupBy("node_id", F.window("extracted_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("node_id", F.col("w.start").alias("window_start"), "n_rows")
    )


def stream_rows_per_node_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count landed rows per node and extraction hour over the stream of landed rows.

    The running counts are kept in the query's checkpointed state; every
    micro-batch replaces the result table with the complete counts, so a
    replayed micro-batch writes the same table again.
    """
    base = work_dir(spark, tables_dir, "stream_rows_per_node_hour")
    batches = spark.read.schema(BATCH_SCHEMA).parquet(table_path(tables_dir, "shard_batches"))
    counts = rows_per_node_hour(landed_stream(spark, stream_path(tables_dir, "census_rows")), batches)
    out = f"{base}/table"

    def replace(result: DataFrame, epoch_id: int) -> None:
        result.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


ROWS_PER_NODE_HOUR_SQL = (
    "SELECT r.node_id, date_trunc('hour', b.extracted_at) AS window_start, COUNT(*)::BIGINT AS n_rows "
    "FROM census_rows r JOIN shard_batches b USING (batch_id) GROUP BY 1, 2"
)
