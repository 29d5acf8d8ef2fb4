"""Training, scoring and tuning of the elastic-net logistic income model.

Every fit is an MLlib job: statistics and gradients are aggregated from the
partitions of the training rows, and only model-sized values (medians,
category dictionaries, deviations, coefficients) reach the driver.
Preprocessing is part of each fitted model and is always fitted on that
model's training rows alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.operators.evaluation import curve_areas
from shardwise.operators.features import CENSUS, FeatureSpec, encoding_stages
from shardwise.session import direct_shuffle_tasks


@dataclass(frozen=True)
class Penalty:
    """Logistic model settings: regularisation, L1 share and iteration cap."""

    reg_param: float = 0.01
    elastic_net_param: float = 0.5
    max_iter: int = 50

    @property
    def effective(self) -> Penalty:
        """The same model's settings in one form: without regularisation the L1 share means nothing."""
        return self if self.reg_param else replace(self, elastic_net_param=0.0)


# Training rows in one task of a fit, unless that asks for more tasks than rows are dealt out to directly.
ROWS_PER_TASK = 200_000

BASELINE = Penalty()
THRESHOLD = 0.5


def logistic(penalty: Penalty = BASELINE, tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression with intercept, no row weights and no internal standardisation."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net_param,
        maxIter=penalty.max_iter,
        tol=tol,
        standardization=False,
        threshold=THRESHOLD,
        family="binomial",
    )


def with_label(df: DataFrame, spec: FeatureSpec = CENSUS) -> DataFrame:
    """Add the DOUBLE ``label`` column the estimators read."""
    return df.withColumn("label", F.col(spec.label).cast("double"))


def dealt_evenly(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of the training rows, in as many even tasks as ``ROWS_PER_TASK`` asks for.

    Written feature rows are so small that a single file split holds millions of them.
    """
    tasks = min(max(1, math.ceil(train.count() / ROWS_PER_TASK)), direct_shuffle_tasks(train.sparkSession))
    placed = train.select(*columns, F.xxhash64(*train.columns).alias("__place"))
    return placed.repartition(tasks, "__place").drop("__place")


@contextmanager
def dealt_inputs(train: DataFrame, spec: FeatureSpec = CENSUS, keep: Sequence[str] = ()) -> Iterator[DataFrame]:
    """The label, the model's inputs and ``keep`` of the training rows, dealt out evenly.

    Rows stay on disk between the passes: a logistic fit keeps its own copy of them in memory.
    """
    columns = ["label", *spec.numeric, *spec.categorical, *keep]
    rows = dealt_evenly(with_label(train, spec), columns).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def encoded(rows: DataFrame, spec: FeatureSpec = CENSUS) -> Iterator[tuple[list[Transformer], DataFrame]]:
    """The preprocessing stages fitted on rows of ``dealt_inputs``, and those rows' ``features`` and ``label``."""
    *stages, scaler = encoding_stages(spec)
    encoders = Pipeline(stages=stages).fit(rows)
    vectors = encoders.transform(rows).select("features_raw", "label").persist(StorageLevel.DISK_ONLY)
    try:
        scaling = scaler.fit(vectors)
        yield [*encoders.stages, scaling], scaling.transform(vectors).select("features", "label")
    finally:
        vectors.unpersist()


def fit_pipeline(train: DataFrame, spec: FeatureSpec = CENSUS, penalty: Penalty = BASELINE) -> PipelineModel:
    """Fit preprocessing and the logistic model as one pipeline on the training rows."""
    with dealt_inputs(train, spec) as inputs, encoded(inputs, spec) as (stages, rows):
        return PipelineModel([*stages, logistic(penalty).fit(rows)])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows: ``keep`` columns, the probability of class 1 and the predicted class."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def scored_for_evaluation(model: PipelineModel, df: DataFrame, spec: FeatureSpec = CENSUS,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Score labelled rows into the (label, score, prediction) shape the evaluators read."""
    scored = predict(model, with_label(df, spec), keep=[*keep, "label"])
    return scored.withColumnRenamed("probability", "score")


def _fold_scores(train_part: DataFrame, valid_part: DataFrame, spec: FeatureSpec,
                 candidates: Sequence[tuple[int, Penalty]], parallelism: int) -> dict[int, float]:
    """ROC area on one validation fold of every candidate, preprocessing fitted once on the other folds.

    Both parts are rows of ``dealt_inputs``.  Candidates that describe the same model share one fit, all fits read
    the same scaled rows, and all models are evaluated together.
    """
    settings = list(dict.fromkeys(penalty.effective for _, penalty in candidates))
    with encoded(train_part, spec) as (stages, rows), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scaled = rows.persist(StorageLevel.DISK_ONLY)
        try:
            models = list(pool.map(lambda penalty: logistic(penalty).fit(scaled), settings))
        finally:
            scaled.unpersist()
    valid = PipelineModel(stages).transform(valid_part).select("features", "label").persist(StorageLevel.DISK_ONLY)
    scored = None
    for i, model in enumerate(models):
        part = model.transform(valid).select(F.lit(i).alias("model"), "label", vector_to_array("probability")[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    try:
        areas = {row["model"]: row["auc_roc"] for row in curve_areas(scored, by=["model"]).collect()}
    finally:
        valid.unpersist()
    # A fold without rows has no area.
    return {cid: areas.get(settings.index(penalty.effective), 0.0) for cid, penalty in candidates}


def cross_validate(train: DataFrame, candidates: Sequence[tuple[int, Penalty]], spec: FeatureSpec = CENSUS,
                   fold_col: str = "fold", k: int = 3, parallelism: int = 3) -> list[tuple[int, float]]:
    """Mean ROC area over ``k`` folds for each candidate, in candidate order.

    For each fold the whole preprocessing is fitted on the other folds only,
    then every candidate's logistic model is fitted on the same encoded rows
    (one preprocessing fit per fold instead of one per candidate and fold).
    The rows are dealt out once for all folds.
    """
    if not candidates:
        return []
    totals = {cid: 0.0 for cid, _ in candidates}
    with dealt_inputs(train, spec, keep=[fold_col]) as rows:
        for fold in range(k):
            scores = _fold_scores(
                rows.where(F.col(fold_col) != fold), rows.where(F.col(fold_col) == fold), spec, candidates, parallelism
            )
            for cid, auc in scores.items():
                totals[cid] += auc
    return [(cid, totals[cid] / k) for cid, _ in candidates]


def pick_best(scores: Sequence[tuple[int, float]]) -> tuple[int, float]:
    """The candidate with the highest mean score, ties to the smaller id."""
    return min(scores, key=lambda s: (-s[1], s[0]))


def coefficient_slots(model: PipelineModel, rows: DataFrame, spec: FeatureSpec = CENSUS,
                      vector: str = "features_raw") -> list[tuple[int, str, str | None, float]]:
    """Each fitted coefficient with the input it weighs: ``(slot, feature_column, category_value, coefficient)``.

    Slot names come from the attribute metadata that the fitted encoders put
    on the assembled vector (read from the transformed schema, so no rows are
    scanned).  A numeric slot names its column with no category; a one-hot
    slot names its category column and value, the last slot of a block being
    the unknown value.  The intercept is slot -1.  The list is model-sized.
    """
    attrs = model.transform(rows).schema[vector].metadata["ml_attr"]["attrs"]
    names = {int(a["idx"]): a.get("name", "") for group in attrs.values() for a in group}
    prefixes = [(f"{c}_imp", c, False) for c in spec.numeric] + [(f"{c}_oh_", c, True) for c in spec.categorical]
    coefficients = model.stages[-1].coefficients.toArray()
    slots = [(-1, "intercept", None, float(model.stages[-1].intercept))]
    for i, value in enumerate(coefficients):
        name = names.get(i, "")
        column, category = name, None
        for prefix, source, is_block in prefixes:
            if is_block and name.startswith(prefix):
                column, category = source, name[len(prefix):]
                break
            if not is_block and name == prefix:
                column = source
                break
        slots.append((i, column, category, float(value)))
    return slots
