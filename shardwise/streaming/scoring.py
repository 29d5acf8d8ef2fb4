"""Streaming scoring of requests with the saved census model.

Requests are read as a file stream; each micro-batch is cleaned exactly as
census rows are for training, scored with the saved pipeline model, and
written to the partition of its micro-batch in the scored table.  A
micro-batch replayed after a stop rewrites the same partition, and the
stream's checkpoint records which files were consumed, so every request is
scored once.  The model is loaded once on the driver; its transform runs in
the executors next to the data.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.columns import REQUEST_SCHEMA
from shardwise.plans.requests import fit_and_save_model, prepared_requests, score_prepared
from shardwise.session import stream_path, work_dir

SCORED_COLUMNS = ["request_id", "submitted_at", "probability", "prediction"]


def request_stream(spark: SparkSession, requests_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scoring requests read as a stream of files, oldest files first."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(requests_path)


def score_stream(
    spark: SparkSession,
    model: PipelineModel,
    requests_path: str,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every request file not yet scored, then return the whole scored table."""
    out = f"{base.rstrip('/')}/table"

    def score(micro: DataFrame, epoch_id: int) -> None:
        scored = score_prepared(model, prepared_requests(micro))
        scored.select(*SCORED_COLUMNS).withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out)

    query = (
        request_stream(spark, requests_path, max_files_per_trigger)
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", f"{base.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select(*SCORED_COLUMNS)


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the all-rows model on the rows landed so far, save it, and score all requests with it as a stream.

    Every run scores into a folder of its own; ``score_stream`` continues one that is kept.
    """
    model = PipelineModel.load(fit_and_save_model(spark, tables_dir))
    base = work_dir(spark, tables_dir, "stream_scored_requests", uuid.uuid4().hex)
    return score_stream(spark, model, stream_path(tables_dir, "score_requests"), base)
