"""Column names and schemas of the census tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six numeric attribute cells of a census line, in file order.
NUMERIC_CELLS = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)

# The eight category attribute cells of a census line, in file order.
CATEGORY_CELLS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)

# The 15 attribute cells of a landed census line, in file order.
ATTRIBUTE_CELLS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)

# The 14 attribute cells of a scoring request (no income).
REQUEST_CELLS = tuple(c for c in ATTRIBUTE_CELLS if c != "income")

# Categories whose missing values are filled with a constant after cleaning.
UNKNOWN_FILLED = ("workclass", "occupation", "native_country")
UNKNOWN = "UNKNOWN"

# The 15 expected CSV header names of a census shard file, in order.
EXPECTED_HEADER = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education.num",
    "marital.status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital.gain",
    "capital.loss",
    "hours.per.week",
    "native.country",
    "income",
)

# Feature table columns after the identifying row_id, batch_id and line_no.
FEATURE_COLUMNS = (
    "workclass",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "is_high_income",
    "age_bucket",
    "capital_ratio",
    "hours_per_week",
    "fnlwgt",
    "native_country",
)

ROW_KEY = ("row_id", "batch_id", "line_no")

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ATTRIBUTE_CELLS]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REQUEST_CELLS]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("income", T.StringType()),
    ]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("shard_file", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
