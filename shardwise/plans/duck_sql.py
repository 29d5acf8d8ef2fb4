"""DuckDB renderings of the cleaning rules, used by the reference SQL of each job.

The reference SQL states what a job returns in a second engine, over the same
tables registered as views under their own names; tests compare the two.
"""

from __future__ import annotations

from shardwise.columns import ATTRIBUTE_CELLS, CATEGORY_CELLS, NUMERIC_CELLS, UNKNOWN_FILLED


def trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def reads_number(c: str) -> str:
    return rf"regexp_matches({trimmed(c)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"


def to_int(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(CASE WHEN {reads_number(c)} THEN {trimmed(c)} END AS DOUBLE)) AS INTEGER)"


def upper(c: str) -> str:
    # Full Unicode upper-casing maps the sharp s to SS.
    return f"replace(upper({c}), 'ẞ', 'SS')"


def category(c: str, fill: bool) -> str:
    e = f"NULLIF({upper(c)}, '?')"
    return f"COALESCE({e}, 'UNKNOWN')" if fill else e


def cleaned_select(fill: bool = True, with_income: bool = True) -> str:
    parts = []
    for c in ATTRIBUTE_CELLS:
        if c in NUMERIC_CELLS:
            parts.append(f"{to_int(c)} AS {c}")
        elif c in CATEGORY_CELLS:
            parts.append(f"{category(c, fill and c in UNKNOWN_FILLED)} AS {c}")
        elif with_income:
            parts.append(f"{upper(c)} AS {c}")
    return ", ".join(parts)


def features_select(with_label: bool = True) -> str:
    cols = [
        "workclass", "education", "education_num", "marital_status", "occupation",
        "relationship", "race", "sex",
    ]
    if with_label:
        cols.append("CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS is_high_income")
    cols += [
        "CASE WHEN age < 30 THEN 'young' WHEN age < 50 THEN 'mid' ELSE 'senior' END AS age_bucket",
        "(COALESCE(capital_gain, 0)::DOUBLE - COALESCE(capital_loss, 0)::DOUBLE)"
        " / NULLIF(COALESCE(hours_per_week, 0)::DOUBLE + 1, 0) AS capital_ratio",
        "hours_per_week", "fnlwgt", "native_country",
    ]
    return ", ".join(cols)


def features_cte(source: str = "census_rows", keep: str = "row_id, batch_id, line_no, node_id") -> str:
    """CTEs ``cleaned`` and ``features`` over a landed-rows relation."""
    return (
        f"cleaned AS (SELECT {keep}, {cleaned_select()} FROM {source}), "
        f"features AS (SELECT {keep}, {features_select()} FROM cleaned)"
    )
