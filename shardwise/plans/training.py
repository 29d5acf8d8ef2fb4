"""Model jobs: feature statistics, encoded vectors, training, tuning, per-node runs and scoring.

All jobs derive features from the rows landed so far, split them with the seeded
holdout draw, and fit every statistic on training rows only.  Nothing is taken
over from earlier runs, so results follow the input as it grows.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.operators import evaluation, features, modeling, ordering
from shardwise.operators.features import CENSUS
from shardwise.plans import shards
from shardwise.plans.inputs import param_grid
from shardwise.plans.profiles import written_features
from shardwise.plans.requests import REQUEST_KEY, prepare_request_features
from shardwise.session import work_dir
from shardwise.sources.metrics_store import read_metrics, write_metrics

log = logging.getLogger(__name__)

KEY = ["row_id", "batch_id", "line_no"]
ALL_ROWS_RUN = evaluation.ALL_ROWS_RUN
REPORT_COLUMNS = [
    "auc_roc", "auc_pr", "accuracy", "f1_weighted", "precision_weighted", "recall_weighted", "tp", "fp", "tn", "fn",
]

# Settings of the precise fit that returns the coefficients themselves.
PRECISE_MAX_ITER = 1000
PRECISE_TOL = 1e-12


def feature_rows(spark: SparkSession, tables_dir: str, node: str | None = None) -> DataFrame:
    """Features of the rows landed so far, derived once: a job's many passes read the written table, or one node's part."""
    return written_features(spark, tables_dir, node)


def holdout(df: DataFrame, seed: int = 42) -> DataFrame:
    return ordering.train_test_split(df, KEY, train_share=0.8, seed=seed)


def impute_numeric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower medians of the numeric model inputs over all feature rows."""
    return features.exact_lower_medians(feature_rows(spark, tables_dir), CENSUS.numeric)


def approx_impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate medians of the numeric model inputs (rank error 0.001)."""
    return features.approx_medians(feature_rows(spark, tables_dir), CENSUS.numeric, rank_error=0.001)


def category_index_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of every cleaned category value by falling frequency over all feature rows."""
    return features.category_dictionary(feature_rows(spark, tables_dir), CENSUS.categorical)


def _assembled(feats: DataFrame) -> DataFrame:
    medians = {r["column_name"]: r["median"] for r in features.exact_lower_medians(feats, CENSUS.numeric).collect()}
    filled = features.impute_with(feats, medians)
    encoders = Pipeline(stages=features.encoding_stages(CENSUS, impute=False, scale=False)).fit(filled)
    return encoders.transform(filled)


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's raw vector: median-filled numerics, then one-hot blocks with an unknown slot."""
    return _assembled(feature_rows(spark, tables_dir)).select(*KEY, features.as_array("features_raw").alias("features_raw"))


def _scaled(feats: DataFrame) -> DataFrame:
    assembled = _assembled(feats)
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=False, withStd=True)
    return scaler.fit(assembled).transform(assembled)


def scale_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot divided by its sample standard deviation over all rows, without centring."""
    return _scaled(feature_rows(spark, tables_dir)).select(*KEY, features.as_array("features").alias("features"))


def fit_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept (slot -1) and coefficients of the baseline penalty fitted precisely on all scaled vectors."""
    feats = modeling.with_label(feature_rows(spark, tables_dir))
    # On disk only: the fit keeps the encoded rows in memory itself.
    rows = modeling.dealt_evenly(feats, ["label", *CENSUS.numeric, *CENSUS.categorical]).persist(StorageLevel.DISK_ONLY)
    try:
        penalty = modeling.Penalty(max_iter=PRECISE_MAX_ITER)
        model = modeling.logistic(penalty, tol=PRECISE_TOL).fit(_scaled(rows).select("features", "label"))
    finally:
        rows.unpersist()
    values = [(-1, float(model.intercept))] + [(i, float(v)) for i, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(values, "slot int, coefficient double")


def holdout_model(split: DataFrame) -> PipelineModel:
    """The baseline model fitted on the training rows of ``split``."""
    return modeling.fit_pipeline(split.where("is_train"))


def _record(report: DataFrame, run_id: str, started: float, extra: dict | None = None) -> DataFrame:
    fixed = report.select(*REPORT_COLUMNS).checkpoint(eager=True)
    cols = {"node_id": F.lit(run_id), "duration_seconds": F.lit(float(time.monotonic() - started))}
    cols.update(extra or {})
    return fixed.withColumns(cols)


def train_and_evaluate(spark: SparkSession, tables_dir: str, run_id: str = ALL_ROWS_RUN) -> DataFrame:
    """Hold out 20%, fit the baseline model on the rest, evaluate the holdout and store the record."""
    started = time.monotonic()
    split = holdout(feature_rows(spark, tables_dir))
    model = holdout_model(split)
    scored = modeling.scored_for_evaluation(model, split.where(~F.col("is_train")))
    record = _record(evaluation.evaluation_report(scored, run_id), run_id, started)
    store = work_dir(spark, tables_dir, "model_run_metrics")
    write_metrics(record, store)
    return read_metrics(spark, store).where(F.col("node_id") == run_id).select(
        "node_id", *REPORT_COLUMNS, "duration_seconds"
    )


def predict_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, probability of class 1 and predicted class of every test row, from the baseline model."""
    split = holdout(feature_rows(spark, tables_dir))
    model = holdout_model(split)
    test = modeling.with_label(split.where(~F.col("is_train")))
    return modeling.predict(model, test, keep=[*KEY, "label"])


def node_model_path(spark: SparkSession, tables_dir: str, run_id: str) -> str:
    """Folder of the model that the run ``run_id`` of ``train_per_node`` fitted."""
    # Different ids give different folders: every other character is written as its number.
    name = re.sub(r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", run_id)
    return work_dir(spark, tables_dir, "models", "runs", name)


def train_run(spark: SparkSession, tables_dir: str, node: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """One independent run: the node's rows (or all rows), its own split, model and test metrics.

    Reads the written feature ``table`` if given, of which only the node's part is scanned.  The fitted
    model is saved under ``node_model_path``.  A failure names the run's node.
    """
    run_id = node or ALL_ROWS_RUN
    if table is None:
        rows = feature_rows(spark, tables_dir, node)
    else:
        rows = table if node is None else table.where(F.col("node_id") == node)
    return _train_runs(spark, tables_dir, {run_id: rows}, "node_run_metrics", lambda r: node_model_path(spark, tables_dir, r))


# A run's record, apart from its id, if it has no test rows.
NO_TEST_ROWS = {name: 0 if name in evaluation.CONFUSION else 0.0 for name in REPORT_COLUMNS}


def _train_runs(spark: SparkSession, tables_dir: str, runs: Mapping[str, DataFrame], store: str,
                model_path: Callable[[str], str] | None = None, parallelism: int | None = None) -> DataFrame:
    """Split each run's rows, fit its own baseline model, and store and return one record per run id.

    Small runs fill few cores each, so as many are fitted at a time as the cluster has cores.  Their test
    rows are scored by their own models and then evaluated together, in one grouped pass.  A run's duration
    is that of its own fit and of the shared evaluation.
    """
    scores = work_dir(spark, tables_dir, "run_scores", uuid.uuid4().hex)

    def fit(item: tuple[int, str]) -> tuple:
        number, run_id = item
        started = time.monotonic()
        try:
            split = holdout(runs[run_id])
            counts = split.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")).first()
            model = holdout_model(split)
            if model_path:
                model.write().overwrite().save(model_path(run_id))
            scored = modeling.scored_for_evaluation(model, split.where(~F.col("is_train")))
            scored.write.parquet(f"{scores}/run={number}")
        except Exception as exc:
            raise RuntimeError(f"training run {run_id!r} failed: {exc}") from exc
        return number, run_id, int(counts["n_train"]), int(counts["n_test"]), time.monotonic() - started

    with ThreadPoolExecutor(max_workers=max(1, parallelism or spark.sparkContext.defaultParallelism)) as pool:
        fitted = list(pool.map(fit, enumerate(runs)))
    started = time.monotonic()
    scored = spark.read.schema("label double, score double, prediction double, run int").parquet(scores)
    report = evaluation.evaluation_report(scored, "", by=["run"]).select("run", *REPORT_COLUMNS).checkpoint(eager=True)
    shared = time.monotonic() - started
    done = spark.createDataFrame(fitted, "run int, node_id string, n_train long, n_test long, duration_seconds double")
    records = done.join(report, "run", "left").fillna(NO_TEST_ROWS).select(
        "node_id", *REPORT_COLUMNS, (F.col("duration_seconds") + shared).alias("duration_seconds"), "n_train", "n_test"
    )
    write_metrics(records, work_dir(spark, tables_dir, store))
    return records


def train_per_node(spark: SparkSession, tables_dir: str, parallelism: int | None = None) -> DataFrame:
    """An independent baseline model and test metrics for every node, plus one over all rows."""
    return _train_nodes(spark, tables_dir, feature_rows(spark, tables_dir), parallelism)


def _train_nodes(spark: SparkSession, tables_dir: str, feats: DataFrame, parallelism: int | None = None) -> DataFrame:
    """The runs of ``train_per_node`` over a written feature table."""
    nodes = [r["node_id"] for r in feats.select("node_id").distinct().orderBy("node_id").collect()]
    # The longest run starts first.
    runs = {ALL_ROWS_RUN: feats} | {node: feats.where(F.col("node_id") == node) for node in nodes}
    _train_runs(spark, tables_dir, runs, "node_run_metrics", lambda r: node_model_path(spark, tables_dir, r), parallelism)
    store = read_metrics(spark, work_dir(spark, tables_dir, "node_run_metrics"))
    return store.where(F.col("node_id").isin(list(runs))).select(
        "node_id", "n_train", "n_test", "auc_roc", "accuracy", "f1_weighted", "precision_weighted",
        "recall_weighted", "duration_seconds",
    )


def train_per_feature_shard(spark: SparkSession, tables_dir: str, parallelism: int | None = None) -> DataFrame:
    """An independent baseline model and test metrics for each written 40/30/30 feature shard, plus one over all rows."""
    shards.shard_features(spark, tables_dir)
    runs = {name: shards.written_feature_shard(spark, tables_dir, name) for name in shards.SHARD_NAMES}
    runs[ALL_ROWS_RUN] = feature_rows(spark, tables_dir)
    _train_runs(spark, tables_dir, runs, "feature_shard_run_metrics", parallelism=parallelism)
    store = work_dir(spark, tables_dir, "feature_shard_run_metrics")
    return read_metrics(spark, store).where(F.col("node_id").isin(list(runs))).select(
        "node_id", (F.col("n_train") + F.col("n_test")).alias("n_rows"), "n_train", "n_test", "auc_roc", "accuracy",
        "f1_weighted", "precision_weighted", "recall_weighted", "duration_seconds",
    )


def tuning_grid(spark: SparkSession, tables_dir: str) -> list[tuple[int, modeling.Penalty]]:
    rows = param_grid(spark, tables_dir).where(F.col("origin") == "grid").orderBy("candidate_id").collect()
    return [
        (int(r["candidate_id"]), modeling.Penalty(float(r["reg_param"]), float(r["elastic_net_param"]),
                                                   int(r["max_iter"])))
        for r in rows
    ]


def _scored_candidates(train: DataFrame, candidates: list[tuple[int, modeling.Penalty]]) -> list[tuple[int, float]]:
    """Mean fold ROC area of every candidate over the training rows."""
    return modeling.cross_validate(ordering.assign_folds(train, KEY, k=3), candidates)


def _cv_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings and mean fold ROC area of every grid candidate, one row each."""
    candidates = tuning_grid(spark, tables_dir)
    scores = _scored_candidates(holdout(feature_rows(spark, tables_dir)).where("is_train"), candidates)
    best_id, _ = modeling.pick_best(scores)
    by_id = dict(candidates)
    rows = [
        (cid, by_id[cid].reg_param, by_id[cid].elastic_net_param, by_id[cid].max_iter, float(auc), cid == best_id)
        for cid, auc in scores
    ]
    return spark.createDataFrame(
        rows, "candidate_id int, reg_param double, elastic_net_param double, max_iter int, mean_auc double, "
        "is_best boolean",
    )


def cv_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean three-fold ROC area of every grid candidate, with the winner marked."""
    return _cv_scores(spark, tables_dir).select("candidate_id", "reg_param", "elastic_net_param", "mean_auc",
                                                "is_best")


def best_params_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned winner's regularisation, L1 share, iteration cap and decision threshold."""
    best = _cv_scores(spark, tables_dir).where("is_best")
    return best.select(
        "candidate_id", "reg_param", "elastic_net_param", "max_iter",
        F.lit(float(modeling.logistic().getThreshold())).alias("threshold"),
    )


@dataclass(frozen=True)
class Tuned:
    """The winner of a grid search, refitted on all training rows, and its report on the test rows."""

    candidate_id: int
    cv_auc: float
    model: PipelineModel
    report: DataFrame


def tune(split: DataFrame, candidates: list[tuple[int, modeling.Penalty]]) -> Tuned:
    """Pick the penalty by cross-validated ROC area, refit it on the training rows of ``split`` and evaluate the rest."""
    train = split.where("is_train")
    best_id, best_auc = modeling.pick_best(_scored_candidates(train, candidates))
    model = modeling.fit_pipeline(train, penalty=dict(candidates)[best_id])
    scored = modeling.scored_for_evaluation(model, split.where(~F.col("is_train")))
    return Tuned(int(best_id), float(best_auc), model, evaluation.evaluation_report(scored, "tuned").select(*REPORT_COLUMNS))


def tune_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the model over the grid and evaluate the winner on the holdout."""
    tuned = tune(holdout(feature_rows(spark, tables_dir)), tuning_grid(spark, tables_dir))
    return tuned.report.select(
        F.lit(tuned.candidate_id).alias("best_candidate_id"), F.lit(tuned.cv_auc).alias("best_cv_auc"), *REPORT_COLUMNS
    )


# Decision thresholds of the sweep: 0.05 to 0.95 in steps of 0.05.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def _holdout_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = holdout(feature_rows(spark, tables_dir))
    model = holdout_model(split)
    return modeling.scored_for_evaluation(model, split.where(~F.col("is_train")))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 precision, recall and F1 of the baseline model's holdout at each threshold from 0.05 to 0.95.

    The model predicts class 1 above 0.5; the sweep shows what another
    threshold would trade between precision and recall on the same holdout.
    """
    return evaluation.threshold_sweep(_holdout_scored(spark, tables_dir), SWEEP_THRESHOLDS).select(
        "threshold", "tp", "fp", "tn", "fn", "precision_pos", "recall_pos", "f1_pos", "accuracy"
    )


def calibration_by_score_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed high-income rate against mean predicted probability in each probability decile of the holdout."""
    return evaluation.calibration_bins(_holdout_scored(spark, tables_dir), num_bins=10)


def input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the baseline model's holdout ROC area falls when one input's values are dealt out anew.

    All inputs are scored and evaluated together, in one pass over the test rows.
    """
    split = holdout(feature_rows(spark, tables_dir))
    model = holdout_model(split)
    inputs = [*CENSUS.numeric, *CENSUS.categorical]
    test = split.where(~F.col("is_train")).select(*KEY, CENSUS.label, *inputs)
    variants = ordering.scramble_each(test, KEY, inputs)
    scored = modeling.scored_for_evaluation(model, variants, keep=["scrambled"])
    counts = evaluation.score_counts(scored, by=["scrambled"]).checkpoint(eager=True)
    areas = evaluation.curve_areas_from_counts(counts, "score", by=["scrambled"])
    sizes = counts.groupBy("scrambled").agg(F.sum(F.col("pos") + F.col("neg")).alias("n_rows"))
    # From here on there is one row per input.
    whole = F.max(F.when(F.col("scrambled") == "", F.col("auc_roc"))).over(Window.partitionBy())
    report = areas.join(sizes, "scrambled").select(
        F.col("scrambled").alias("column_name"), "n_rows", whole.alias("auc_roc"), F.col("auc_roc").alias("auc_scrambled"),
        (whole - F.col("auc_roc")).alias("auc_drop"),
    ).where("column_name <> ''")
    rank = F.row_number().over(Window.orderBy(F.desc("auc_drop"), "column_name"))
    return report.withColumn("importance_rank", rank)


def coefficient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coefficient of the baseline holdout model, named by the numeric column or category it weighs."""
    split = holdout(feature_rows(spark, tables_dir))
    model = holdout_model(split)
    slots = modeling.coefficient_slots(model, split)
    return spark.createDataFrame(
        slots, "slot int, feature_column string, category_value string, coefficient double"
    )


def global_model_metrics_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's holdout scored by the whole-table model, beside the node's own model on the same rows.

    The holdout draw depends only on a row's key and the seed, so a node's
    own split holds out exactly the rows that the whole-table split holds
    out for that node; the two models are compared on identical test rows.
    The whole-table model is the one that the run over all rows fitted.
    """
    feats = feature_rows(spark, tables_dir)
    runs = _train_nodes(spark, tables_dir, feats)
    model = PipelineModel.load(node_model_path(spark, tables_dir, ALL_ROWS_RUN))
    scored = modeling.scored_for_evaluation(model, holdout(feats).where(~F.col("is_train")), keep=["node_id"])
    whole = evaluation.evaluation_report(scored, "", by=["node_id"]).select(
        "node_id",
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n_test"),
        F.col("auc_roc").alias("global_auc_roc"),
        F.col("accuracy").alias("global_accuracy"),
        F.col("f1_weighted").alias("global_f1_weighted"),
    )
    own = runs.where(F.col("node_id") != ALL_ROWS_RUN).select(
        "node_id",
        F.col("auc_roc").alias("node_auc_roc"),
        F.col("accuracy").alias("node_accuracy"),
        F.col("f1_weighted").alias("node_f1_weighted"),
    )
    return whole.join(own, "node_id", "inner").select(
        "node_id", "n_test", "global_auc_roc", "node_auc_roc",
        (F.col("global_auc_roc") - F.col("node_auc_roc")).alias("auc_roc_gain"),
        "global_accuracy", "node_accuracy",
        (F.col("global_accuracy") - F.col("node_accuracy")).alias("accuracy_gain"),
        "global_f1_weighted", "node_f1_weighted",
    )


def request_scores_by_node_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending request scored by each per-node model and the all-rows model, and whether they disagree.

    The requests are prepared once and written with a row id.  Each saved
    model scores them in its own map-only pass that keeps only the row id and
    request key, the model's index, the probability and the prediction; the narrow score
    rows are then grouped by request row, and every group holds exactly one
    row per model.  Per request it reports how many models predict high
    income, the all-rows model's prediction, and the spread of the
    probabilities.
    """
    runs = [r["node_id"] for r in train_per_node(spark, tables_dir).select("node_id").collect()]
    whole = runs.index(ALL_ROWS_RUN)
    path = work_dir(spark, tables_dir, "prepared_requests")
    prepare_request_features(spark, tables_dir).withColumn(
        "__row", F.monotonically_increasing_id()
    ).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    scores = None
    for i, run_id in enumerate(runs):
        model = PipelineModel.load(node_model_path(spark, tables_dir, run_id))
        part = modeling.predict(model, rows, keep=["__row", *REQUEST_KEY]).withColumn("__model", F.lit(i))
        scores = part if scores is None else scores.unionByName(part)
    per_row = scores.groupBy("__row", *REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_models"),
        F.sum(F.col("prediction").cast("int")).alias("n_high"),
        F.max(F.when(F.col("__model") == whole, F.col("prediction"))).alias("all_rows_prediction"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    return per_row.select(
        *REQUEST_KEY,
        "n_models",
        F.col("n_high").cast("int").alias("n_high"),
        "all_rows_prediction",
        "min_probability",
        "max_probability",
        ((F.col("n_high") > 0) & (F.col("n_high") < F.col("n_models"))).alias("models_disagree"),
    )
