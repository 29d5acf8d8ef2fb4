"""Feature statistics and encoders: medians, category dictionaries, one-hot vectors, scaling.

Statistics are computed as distributed aggregations: an exact median is a
value histogram (combined map-side) followed by running counts in value
order, never a sort of the whole column in one task.  Encoding uses MLlib's
transformers, which keep vectors sparse and run inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.operators.ordering import running_totals


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a model: the label, numeric inputs and categorical inputs, in vector order."""

    label: str = "is_high_income"
    numeric: tuple[str, ...] = ("education_num", "hours_per_week", "capital_ratio")
    categorical: tuple[str, ...] = (
        "workclass",
        "education",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "native_country",
        "age_bucket",
    )
    unused: tuple[str, ...] = field(default=("fnlwgt",))

    @property
    def imputed(self) -> list[str]:
        return [f"{c}_imp" for c in self.numeric]

    @property
    def indexed(self) -> list[str]:
        return [f"{c}_idx" for c in self.categorical]

    @property
    def encoded(self) -> list[str]:
        return [f"{c}_oh" for c in self.categorical]


CENSUS = FeatureSpec()


def _non_null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "m")


def _fail_when_empty(value, m, what: str):
    return F.when(
        F.col(m) == 0,
        F.raise_error(F.concat(F.lit(f"cannot compute the {what} of an all-NULL column: "), F.col("column_name"))),
    ).otherwise(value)


def exact_lower_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, the non-NULL value at 1-based position ceil(m/2) in ascending order.

    An all-NULL column raises an error naming it when the result is computed.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    ).where(F.col("value").isNotNull())
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(hist, ["value"], {"cum": F.col("cnt")}, partition_by=["column_name"])
    k = F.ceil(F.col("cum_total") / 2.0)
    picked = cum.where((F.col("cum") - F.col("cnt") < k) & (k <= F.col("cum"))).select(
        "column_name", F.col("value").alias("median")
    )
    counts = _non_null_counts(df, cols)
    return counts.join(picked, "column_name", "left").select(
        "column_name", _fail_when_empty(F.col("median"), "m", "median").alias("median")
    )


def approx_medians(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    """Per column, a value whose rank is within ``rank_error * m`` of the median, in one pass."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    )
    long = wide.unpivot([], list(cols), "column_name", "median")
    counts = _non_null_counts(df, cols)
    return counts.join(long, "column_name").select(
        "column_name", _fail_when_empty(F.col("median"), "m", "median").alias("median")
    )


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, each distinct non-NULL value's row count and index by falling count, ties by value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "category_value"
    ).where(F.col("category_value").isNotNull())
    counts = long.groupBy("column_name", "category_value").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = running_totals(
        counts,
        [F.col("n_rows").desc(), F.col("category_value").asc()],
        {"__rank": F.lit(1).cast("long")},
        partition_by=["column_name"],
        totals=False,
    )
    return ranked.select("column_name", "category_value", "n_rows", (F.col("__rank") - 1).cast("int").alias("idx"))


def impute_with(df: DataFrame, medians: dict[str, float], suffix: str = "_imp") -> DataFrame:
    """Fill NULLs of each numeric column with its given median into ``<c><suffix>`` (DOUBLE)."""
    return df.withColumns(
        {f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in medians.items()}
    )


def encoding_stages(spec: FeatureSpec = CENSUS, impute: bool = True, scale: bool = True,
                    relative_error: float = 0.001) -> list:
    """MLlib stages: median imputation, one multi-column indexer, one-hot blocks, assembly, scaling.

    Indices follow falling training frequency with ties alphabetical; NULL and
    unseen values take the extra last slot of each one-hot block.
    """
    stages = []
    if impute:
        stages.append(
            Imputer(inputCols=list(spec.numeric), outputCols=spec.imputed, strategy="median",
                    relativeError=relative_error)
        )
    stages += [
        StringIndexer(inputCols=list(spec.categorical), outputCols=spec.indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=spec.indexed, outputCols=spec.encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*spec.imputed, *spec.encoded], outputCol="features_raw"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features", withMean=False, withStd=True))
    return stages


def fit_encoders(train: DataFrame, spec: FeatureSpec = CENSUS, **kwargs) -> PipelineModel:
    """Fit the encoding stages on training rows only."""
    return Pipeline(stages=encoding_stages(spec, **kwargs)).fit(train)


def as_array(col: str) -> F.Column:
    """A vector column as ARRAY<DOUBLE>."""
    return vector_to_array(F.col(col))
