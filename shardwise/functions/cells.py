"""Column expressions for raw census cells.

Every rule here is a built-in Spark expression, so it runs inside whole-stage
code generation and is pushed through projections by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, as a regular expression.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The same number as the only group, with white space around it and nothing else in the cell.
NUMBER_CELL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"

# Leading and trailing white space, as a regular expression.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

# The cell text that marks a missing category value.
SENTINEL = "?"

# Cell texts (after trimming) that count as missing in a raw export.
MISSING_MARKERS = ("?", "NA")

# The income value, after upper-casing, that is the positive class.
POSITIVE_INCOME = ">50K"

# Age bucket bounds: below 30 is young, below 50 is mid, the rest senior.
YOUNG_BELOW = 30
MID_BELOW = 50


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """The cell without surrounding white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def reads_as_number(c: str | Column) -> Column:
    """True when the trimmed cell is a decimal number; NULL for a NULL cell."""
    return strip_space(c).rlike(NUMBER_PATTERN)


def parse_int(c: str | Column) -> Column:
    """Read a text cell as INT.

    Surrounding white space is ignored and decimals are truncated toward zero;
    text that is not a decimal number, and values outside the INT range, give
    NULL.
    """
    # One match per cell: text that is no number gives the empty string, which casts to NULL.
    return F.regexp_extract(_col(c), NUMBER_CELL_PATTERN, 1).try_cast("double").try_cast("int")


def is_missing(c: str | Column) -> Column:
    """True when a raw cell is NULL or, trimmed, one of the missing markers."""
    c = _col(c)
    return c.isNull() | strip_space(c).isin(*MISSING_MARKERS)


def clean_category(c: str | Column) -> Column:
    """Upper-case a category cell and turn the exact sentinel into NULL."""
    return F.nullif(F.upper(_col(c)), F.lit(SENTINEL))


def income_label(income: str | Column) -> Column:
    """1 when the upper-cased income is exactly the positive class, else 0."""
    return F.when(F.upper(_col(income)) == POSITIVE_INCOME, 1).otherwise(0).cast("int")


def age_bucket(age: str | Column) -> Column:
    """``young`` below 30, ``mid`` below 50, otherwise (NULL too) ``senior``."""
    age = _col(age)
    return (
        F.when(age < YOUNG_BELOW, "young")
        .when(age < MID_BELOW, "mid")
        .otherwise("senior")
    )


def net_ratio(plus: str | Column, minus: str | Column, per: str | Column) -> Column:
    """(plus - minus) / (per + 1) as DOUBLE, NULLs read as 0; NULL on a zero divisor."""
    p = F.coalesce(_col(plus).cast("double"), F.lit(0.0))
    m = F.coalesce(_col(minus).cast("double"), F.lit(0.0))
    d = F.coalesce(_col(per).cast("double"), F.lit(0.0)) + F.lit(1.0)
    return F.try_divide(p - m, F.when(d != 0.0, d))
