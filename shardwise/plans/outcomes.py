"""How past scores compare with the incomes that people report later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import evaluation
from shardwise.plans.inputs import request_outcomes, score_requests
from shardwise.plans.releases import latest_reports
from shardwise.plans.requests import save_model_and_score_requests


def utc_month(instant: str, session_zone: str) -> Column:
    """First day of an instant's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(instant, session_zone), "month")


def quality_by_month(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy and ROC area per ``month_start`` and, with a NULL month, over all rows.

    Expects one row per request: month_start, probability, prediction and label, which is NULL while unknown.
    """
    per_score = scored.groupBy("month_start", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).where("pos + neg > 0")
    overall = per_score.groupBy("probability").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    curves = per_score.unionByName(overall.withColumn("month_start", F.lit(None).cast("date")))
    areas = evaluation.curve_areas_from_counts(curves, "probability", ["month_start"]).select(
        F.col("month_start").alias("month"), "auc_roc"
    )
    label, chosen = F.col("label"), F.col("prediction") == 1
    counts = scored.rollup("month_start").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("label").alias("n_labelled"), F.count_if(label == 1).alias("n_high"),
        F.count_if((label == 1) & chosen).alias("tp"), F.count_if((label == 0) & chosen).alias("fp"),
        F.count_if((label == 0) & ~chosen).alias("tn"), F.count_if((label == 1) & ~chosen).alias("fn"),
    )
    accuracy = F.coalesce(F.try_divide((F.col("tp") + F.col("tn")).cast("double"), "n_labelled"), F.lit(0.0))
    return counts.join(F.broadcast(areas), F.col("month_start").eqNullSafe(F.col("month")), "left").select(
        "month_start", "n_requests", "n_labelled", "n_high", "tp", "fp", "tn", "fn", accuracy.alias("accuracy"),
        F.coalesce("auc_roc", F.lit(0.0)).alias("auc_roc"),
    )


def live_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the saved model's scores against the latest reported incomes, per month of submission and overall."""
    month = utc_month("submitted_at", spark.conf.get("spark.sql.session.timeZone"))
    requests = score_requests(spark, tables_dir).select("request_id", month.alias("month_start"))
    labels = latest_reports(request_outcomes(spark, tables_dir)).withColumnRenamed("is_high_income", "label")
    scored = save_model_and_score_requests(spark, tables_dir)
    return quality_by_month(requests.join(scored, "request_id").join(labels, "request_id", "left"))
