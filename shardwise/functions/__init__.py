"""Column expressions shared by operators and jobs."""

from shardwise.functions.cells import (
    age_bucket,
    clean_category,
    income_label,
    is_missing,
    net_ratio,
    parse_int,
    reads_as_number,
    strip_space,
)

__all__ = [
    "age_bucket",
    "clean_category",
    "income_label",
    "is_missing",
    "net_ratio",
    "parse_int",
    "reads_as_number",
    "strip_space",
]
