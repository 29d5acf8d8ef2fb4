"""The latest reported income of every scoring request, kept current as requests and reports stream in.

Both tables are read as streams and grouped by request in one stateful query
without a watermark, so a report counts however early or late it comes.  The
state of a request is a count and its latest report, whatever the number of
reports.  Each micro-batch appends the requests that changed; the newest
version of a request is its current one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.columns import OUTCOME_SCHEMA, REQUEST_SCHEMA
from shardwise.plans.inputs import request_outcomes, score_requests
from shardwise.session import stream_path, work_dir

VERSION_SCHEMA = (
    "request_id long, submitted_at timestamp, n_reports long, "
    "latest struct<reported_at: timestamp, outcome_id: long, income: string>, epoch long"
)


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)


def follow_outcomes(
    spark: SparkSession, requests_path: str, outcomes_path: str, base: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in all files that are new since the last call with the same ``base`` folder, and stop."""
    requests = _stream(spark, REQUEST_SCHEMA, requests_path, max_files_per_trigger).select("request_id", "submitted_at")
    reports = _stream(spark, OUTCOME_SCHEMA, outcomes_path, max_files_per_trigger).select(
        "request_id", F.struct("reported_at", "outcome_id", "income").alias("report")
    )
    followed = requests.unionByName(reports, allowMissingColumns=True).groupBy("request_id").agg(
        F.max("submitted_at").alias("submitted_at"), F.count("report").alias("n_reports"), F.max("report").alias("latest")
    )

    def append(changed: DataFrame, epoch: int) -> None:
        # A micro-batch repeated after a stop replaces what it had written.
        changed.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(f"{base}/versions")

    followed.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", f"{base}/checkpoint"
    ).trigger(availableNow=True).start().awaitTermination()


def current_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every request seen so far with its number of reports and the latest one."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{base}/versions")
    newest = versions.groupBy("request_id").agg(F.max_by(F.struct("submitted_at", "n_reports", "latest"), "epoch").alias("now"))
    return newest.where("now.submitted_at is not null").select(
        "request_id", "now.submitted_at", "now.n_reports", "now.latest.outcome_id", "now.latest.reported_at", "now.latest.income"
    )


def stream_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow requests and reported incomes as streams; write the result, and reports of unknown requests to quarantine."""
    run = uuid.uuid4().hex
    base = work_dir(spark, tables_dir, "request_outcomes", run)
    follow_outcomes(spark, stream_path(tables_dir, "score_requests"), stream_path(tables_dir, "request_outcomes"), base)
    unknown = request_outcomes(spark, tables_dir).join(score_requests(spark, tables_dir), "request_id", "left_anti")
    unknown.write.parquet(work_dir(spark, tables_dir, "quarantine", "unknown_requests", run))
    result = current_outcomes(spark, base)
    result.write.parquet(f"{base}/table")
    return spark.read.schema(result.schema).parquet(f"{base}/table")


STREAM_REQUEST_OUTCOMES_SQL = (
    "SELECT r.request_id, r.submitted_at, COUNT(o.outcome_id)::BIGINT AS n_reports, "
    + ", ".join(f"arg_max(o.{c}, (o.reported_at, o.outcome_id)) AS {c}" for c in ("outcome_id", "reported_at", "income"))
    + " FROM score_requests r LEFT JOIN request_outcomes o USING (request_id) GROUP BY r.request_id, r.submitted_at"
)
