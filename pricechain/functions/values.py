"""Column functions for value cells and small numeric rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cell contents that mean "no value" in retail tables.
RETAIL_NULL_TOKENS = ("", ".", "..")

#: In farm-gate, wholesale and price-index tables `...` (not yet released) is missing too.
OTHER_NULL_TOKENS = ("", ".", "..", "...")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either side is null or the denominator is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def change(now: Column, before: Column) -> Column:
    """Relative change now / before - 1 (null across a zero or missing side)."""
    return ratio(now, before) - F.lit(1.0)


def round_even(value: Column, scale: int = 0) -> Column:
    """Round half to even, as Python and pandas do."""
    return F.bround(value, scale)


def whole(value: Column) -> Column:
    """Round half to even to a whole number."""
    return F.bround(value, 0).cast("bigint")


def month_index(month: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return F.year(month) * 12 + F.month(month) - 1


def cell_value_sql(cell: str, null_tokens: tuple[str, ...]) -> str:
    """SQL: the cell as a double; missing tokens are null.

    Any other non-number raises (ANSI cast), so a bad cell in a kept row fails
    the job instead of silently becoming a gap.
    """
    tokens = ", ".join(f"'{t}'" for t in null_tokens)
    return f"CASE WHEN {cell} IS NULL OR {cell} IN ({tokens}) THEN CAST(NULL AS DOUBLE) ELSE CAST({cell} AS DOUBLE) END"
