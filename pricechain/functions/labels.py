"""SQL templates for the office's place labels.

Place labels are indented with dots: none for the nation, two for a region,
four for a province.  Farm-gate and wholesale labels may end in a footnote mark
such as ` 1/`, and are matched to place codes through a crosswalk of
lower-cased labels.
"""

from __future__ import annotations

#: Level of a place label by its number of leading dots.
LEVEL_BY_DOTS = {0: "national", 2: "region", 4: "province"}


def dots_sql(label: str) -> str:
    """SQL: the number of leading dots of a label column."""
    return f"(length({label}) - length(regexp_replace({label}, '^[.]+', '')))"


#: SQL templates for use inside `selectExpr`: strip the indentation, give the
#: level by dot count, and make the crosswalk label (footnote removed, trimmed, lower case).
STRIP_DOTS_SQL = "regexp_replace({label}, '^[.]+', '')"
LEVEL_SQL = ("CASE " + " ".join(f"WHEN {dots_sql('{label}')} = {n} THEN '{level}'"
                                for n, level in LEVEL_BY_DOTS.items()) + " END")
CROSSWALK_LABEL_SQL = "lower(trim(regexp_replace({place}, '[ ]+[0-9]+/[ ]*$', '')))"
