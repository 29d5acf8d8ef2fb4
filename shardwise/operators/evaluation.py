"""Evaluation of scored tables: confusion counts, class metrics and areas under curves.

A scored table has a 0/1 ``label``, a ``score`` (higher means more likely
class 1) and a 0/1 ``prediction``.  All metrics of one table (or of each
group) come from two aggregations: one for the confusion counts, one for the
curves.  The exact curves group rows by distinct score and take running sums
in falling score order with ``running_totals``, which never gathers the
score table into one task; the binned curve first cuts scores into about a
thousand quantile bins, a table small enough for any single task.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardwise.operators.ordering import running_totals

CONFUSION = ("tp", "fp", "tn", "fn")


def _ratio(a: Column, b: Column) -> Column:
    """a / b as DOUBLE, 0.0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def confusion_counts(p: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """TP, FP, TN and FN (class 1 is positive), per group of ``by``."""
    y, yhat = F.col(label), F.col(prediction)
    return p.groupBy(*by).agg(
        F.count_if((y == 1) & (yhat == 1)).cast("long").alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).cast("long").alias("fp"),
        F.count_if((y == 0) & (yhat == 0)).cast("long").alias("tn"),
        F.count_if((y == 1) & (yhat == 0)).cast("long").alias("fn"),
    )


def positive_class_columns() -> dict[str, Column]:
    """Precision, recall and F1 of class 1 from confusion-count columns (0.0 on a zero denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {"precision_pos": precision, "recall_pos": recall, "f1_pos": _f1(precision, recall)}


def accuracy_column() -> Column:
    """(TP + TN) / n from confusion-count columns; 0.0 when n is 0."""
    tp, fp, tn, fn = (F.col(c) for c in CONFUSION)
    return _ratio(tp + tn, tp + fp + tn + fn)


def weighted_columns() -> dict[str, Column]:
    """Class-share-weighted F1, precision and recall over the two classes."""
    tp, fp, tn, fn = (F.col(c) for c in CONFUSION)
    n = tp + fp + tn + fn
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return {
        "f1_weighted": w1 * _f1(p1, r1) + w0 * _f1(p0, r0),
        "precision_weighted": w1 * p1 + w0 * p0,
        "recall_weighted": w1 * r1 + w0 * r0,
    }


def class_metrics(p: DataFrame, by: Sequence[str] = (), label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Confusion counts with accuracy, weighted and positive-class metrics, per group."""
    conf = confusion_counts(p, by, label, prediction)
    return conf.withColumns({"accuracy": accuracy_column(), **weighted_columns(), **positive_class_columns()})


def curve_areas_from_counts(per_score: DataFrame, score: str, by: Sequence[str] = (),
                            pos: str = "pos", neg: str = "neg") -> DataFrame:
    """ROC and PR areas from rows of (group, distinct score, positives, negatives).

    ROC area is the probability that a positive outscores a negative, ties
    counting one half (0.0 with no positives, 1.0 with no negatives).  The PR
    curve joins the points of each distinct score by straight lines and
    starts at recall 0 with the first point's precision.
    """
    cum = running_totals(
        per_score,
        order_by=[F.col(score).desc()],
        sums={"tp": F.col(pos).cast("long"), "fp": F.col(neg).cast("long")},
        partition_by=list(by),
    )
    tp, fp, p, n = F.col("tp"), F.col("fp"), F.col(pos), F.col(neg)
    prev_tp, prev_fp = tp - p, fp - n
    precision = _ratio(tp, tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, _ratio(prev_tp, prev_tp + prev_fp)).otherwise(precision)
    parts = cum.select(
        *by,
        "tp_total",
        "fp_total",
        (n.cast("double") * (prev_tp.cast("double") + p.cast("double") / 2.0)).alias("roc_part"),
        (p.cast("double") * (precision + prev_precision) / 2.0).alias("pr_part"),
    )
    sums = parts.groupBy(*by).agg(
        F.sum("roc_part").alias("roc"),
        F.sum("pr_part").alias("pr"),
        F.first("tp_total").alias("P"),
        F.first("fp_total").alias("N"),
    )
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    none = F.coalesce(P, F.lit(0.0)) == 0  # an empty table has no positives either
    return sums.select(
        *by,
        F.when(none, 0.0).when(N == 0, 1.0).otherwise(F.col("roc") / (P * N)).alias("auc_roc"),
        F.when(none, 0.0).otherwise(F.col("pr") / P).alias("auc_pr"),
    )


def score_counts(p: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score (combined map-side)."""
    return p.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def curve_areas(p: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC and PR areas per group."""
    return curve_areas_from_counts(score_counts(p, by, label, score), score, by)


def auc_roc_binned(p: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000,
                   relative_error: float = 1e-4) -> DataFrame:
    """ROC area over about ``num_bins`` quantile bins of the score, each bin one curve point."""
    scores = p.select(F.col(score).cast("double").alias("__score"), F.col(label).alias("__label"))
    bins = QuantileDiscretizer(
        numBuckets=num_bins, inputCol="__score", outputCol="__bin", relativeError=relative_error,
        handleInvalid="keep",
    ).fit(scores).transform(scores)
    per_bin = score_counts(bins, (), "__label", "__bin")
    return curve_areas_from_counts(per_bin, "__bin").select("auc_roc")


def evaluation_report(p: DataFrame, run_id: str, label: str = "label", score: str = "score",
                      prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """One row per group with both areas, accuracy, weighted metrics, confusion counts and class-1 metrics.

    Without groups there is always one row, also for an empty table.
    """
    keys = list(by) or ["run_id"]
    metrics = class_metrics(p, by, label, prediction)
    areas = curve_areas(p, by, label, score)
    if not by:
        metrics, areas = (x.withColumn("run_id", F.lit(run_id)) for x in (metrics, areas))
    joined = metrics.join(areas, keys, "inner")
    return joined.select(
        *keys,
        "auc_roc",
        "auc_pr",
        "accuracy",
        "f1_weighted",
        "precision_weighted",
        "recall_weighted",
        *CONFUSION,
        "precision_pos",
        "recall_pos",
        "f1_pos",
        accuracy_column().alias("accuracy_conf"),
    )


# Run id of the run over all rows, next to the per-node runs.
ALL_ROWS_RUN = "Normal Pipeline"

RUN_RECORD_COLUMNS = [
    "node_id", "auc_roc", "accuracy", "f1_weighted", "precision_weighted", "recall_weighted", "duration_seconds",
]


def run_records(scored: DataFrame, all_rows_run: str = ALL_ROWS_RUN) -> DataFrame:
    """Metric records of a scored table: one run per node and one over all rows.

    The runs are evaluated together (two grouped aggregations) and each
    record's duration is the elapsed time of that shared evaluation.
    """
    started = time.monotonic()
    per_node = evaluation_report(scored, "", by=["node_id"])
    overall = evaluation_report(scored, all_rows_run).withColumnRenamed("run_id", "node_id")
    records = per_node.unionByName(overall).select(*RUN_RECORD_COLUMNS[:-1]).checkpoint(eager=True)
    elapsed = time.monotonic() - started
    return records.withColumn("duration_seconds", F.lit(float(elapsed)))


def threshold_sweep(p: DataFrame, thresholds: Sequence[float], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Confusion counts and class-1 metrics at every decision threshold, from one pass over the scores.

    A row is predicted class 1 at threshold t when its score exceeds t, as the
    fitted model does at its own threshold.  Each row is counted once, in the
    bucket of thresholds its score exceeds (at most one bucket per threshold,
    combined map-side); the counts at a threshold are then a running sum over
    that bucket table, whose size is set by the thresholds and not by the data.
    """
    cuts = sorted({float(t) for t in thresholds})
    if not cuts:
        raise ValueError("threshold_sweep needs at least one threshold")
    s = F.col(score).cast("double")
    exceeded = sum((F.when(s > F.lit(t), 1).otherwise(0) for t in cuts), F.lit(0))
    counts = p.select(exceeded.alias("bucket"), F.col(label).alias("__label")).groupBy("bucket").agg(
        F.count_if(F.col("__label") == 1).alias("pos"), F.count_if(F.col("__label") == 0).alias("neg")
    )
    spark = p.sparkSession
    grid = spark.createDataFrame(list(enumerate(cuts)), "bucket int, threshold double")
    # A row in bucket b exceeds thresholds 0..b-1, so at threshold j the predicted positives are buckets above j.
    full = spark.range(len(cuts) + 1).select(F.col("id").cast("int").alias("bucket")).join(
        F.broadcast(counts), "bucket", "left"
    ).select("bucket", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
    # One row per threshold plus one, so a single ordered window over it is cheap.
    down = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    at = full.select(
        (F.col("bucket") - 1).alias("bucket"),
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(whole).alias("tp_total"),
        F.sum("neg").over(whole).alias("fp_total"),
    )
    conf = grid.join(at, "bucket", "inner").select(
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("fp_total") - F.col("fp")).cast("long").alias("tn"),
        (F.col("tp_total") - F.col("tp")).cast("long").alias("fn"),
    )
    return conf.withColumns({**positive_class_columns(), "accuracy": accuracy_column()})


def calibration_bins(p: DataFrame, num_bins: int = 10, label: str = "label", score: str = "score",
                     relative_error: float = 1e-4) -> DataFrame:
    """Observed class-1 rate against mean score in each of about ``num_bins`` score quantile bins.

    Bin edges come from one pass of Spark's quantile sketch; equal edges
    (many tied scores) merge into one bin, so fewer bins can come back.
    Rows with a NULL score form no bin.
    """
    scores = p.select(F.col(score).cast("double").alias("__score"), F.col(label).cast("double").alias("__label"))
    scores = scores.where(F.col("__score").isNotNull())
    binned = QuantileDiscretizer(
        numBuckets=num_bins, inputCol="__score", outputCol="__bin", relativeError=relative_error,
        handleInvalid="skip",
    ).fit(scores).transform(scores)
    return binned.groupBy("__bin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("__score").alias("min_score"),
        F.max("__score").alias("max_score"),
        F.avg("__score").alias("mean_score"),
        F.avg("__label").alias("observed_rate"),
    ).select(
        (F.col("__bin").cast("int") + 1).alias("bin"), "n_rows", "min_score", "max_score", "mean_score",
        "observed_rate", (F.col("observed_rate") - F.col("mean_score")).alias("calibration_gap"),
    )
