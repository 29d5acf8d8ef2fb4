"""Cleaning and feature derivation for landed census rows.

All steps are projections, which Catalyst collapses into one ``Project`` next
to the scan: no shuffle, no Python, whole-stage code generation throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.columns import (
    ATTRIBUTE_CELLS,
    CATEGORY_CELLS,
    FEATURE_COLUMNS,
    NUMERIC_CELLS,
    UNKNOWN,
    UNKNOWN_FILLED,
)
from shardwise.functions.cells import (
    age_bucket,
    clean_category,
    income_label,
    net_ratio,
    parse_int,
)

# Dotted CSV header names and the underscored column names they become.
DOTTED_NAMES = {
    "education.num": "education_num",
    "marital.status": "marital_status",
    "capital.gain": "capital_gain",
    "capital.loss": "capital_loss",
    "hours.per.week": "hours_per_week",
    "native.country": "native_country",
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = DOTTED_NAMES) -> DataFrame:
    """Rename columns by ``mapping``; names that are absent are skipped."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cleaned_cells(fill_unknown: bool = True, with_income: bool = True) -> dict[str, Column]:
    """Expressions for the cleaned attribute columns, keyed by name, in raw order.

    Numeric cells become INT, categories are upper-cased with the exact ``?``
    turned into NULL, income is upper-cased only, and (unless
    ``fill_unknown`` is false) NULL workclass, occupation and native_country
    become ``UNKNOWN``.
    """
    out: dict[str, Column] = {}
    for name in ATTRIBUTE_CELLS:
        if name in NUMERIC_CELLS:
            out[name] = parse_int(name)
        elif name in CATEGORY_CELLS:
            c = clean_category(name)
            if fill_unknown and name in UNKNOWN_FILLED:
                c = F.coalesce(c, F.lit(UNKNOWN))
            out[name] = c
        elif with_income:
            out[name] = F.upper(F.col(name))
    return out


def clean_rows(df: DataFrame, keep: Iterable[str] = ("row_id", "batch_id", "line_no"),
               fill_unknown: bool = True) -> DataFrame:
    """Clean raw census rows: ``keep`` columns, then the 15 cleaned columns."""
    cells = cleaned_cells(fill_unknown=fill_unknown, with_income="income" in df.columns)
    return df.select(*keep, *[c.alias(n) for n, c in cells.items()])


def derive_features(cleaned: DataFrame, keep: Iterable[str] = ("row_id", "batch_id", "line_no")) -> DataFrame:
    """Cleaned rows to the feature columns: label, age bucket and capital ratio.

    Without an ``income`` column (scoring requests) the label is left out.
    """
    derived = {
        "is_high_income": income_label("income"),
        "age_bucket": age_bucket("age"),
        "capital_ratio": net_ratio("capital_gain", "capital_loss", "hours_per_week"),
    }
    cols = [c for c in FEATURE_COLUMNS if c != "is_high_income" or "income" in cleaned.columns]
    return cleaned.select(*keep, *[derived[c].alias(c) if c in derived else F.col(c) for c in cols])


def prepare_features(raw: DataFrame, keep: Iterable[str] = ("row_id", "batch_id", "line_no")) -> DataFrame:
    """Raw landed rows to the 14-column feature table (after the ``keep`` columns)."""
    keep = list(keep)
    return derive_features(clean_rows(raw, keep=keep), keep=keep)
