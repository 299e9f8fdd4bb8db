"""What changed between two versions of a table, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Numbers that differ by no more are equal.
CLOSE = 1e-9

CHANGES = "key string, change string, columns array<string>"


def unlike_ranges(before: DataFrame, after: DataFrame, by: str) -> list:
    """The values of `by` whose rows aren't the same in both versions, found by comparing one digest for each value."""

    def digests(rows: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*[column for column in rows.columns if not column.endswith("released_at")])
        return rows.groupBy(by).agg(F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)"))).alias(name))

    both = digests(before, "before").join(digests(after, "after"), by, "full")
    return [row[0] for row in both.where(~F.col("before").eqNullSafe(F.col("after"))).select(by).collect()]


def _listed(rows: DataFrame, key: list[str], values: list[str], name: str) -> DataFrame:
    """All values of each column under a key, sorted; missing ones count as values. Rows move before they are listed: lists take more room."""
    lists = F.struct(*[F.sort_array(F.collect_list(F.struct(F.col(column).alias("v")))).alias(column) for column in values])
    return rows.repartition(*key).groupBy(*key).agg(lists.alias(name))


def _differs(before: Column, after: Column, numeric: bool) -> Column:
    def unlike(pair: Column) -> Column:
        old, new = pair["b"]["v"], pair["a"]["v"]
        same = old.eqNullSafe(new)
        return ~(same | F.coalesce(F.abs(old - new) <= CLOSE, F.lit(False))) if numeric else ~same

    return (F.size(before) != F.size(after)) | F.exists(F.arrays_zip(before.alias("b"), after.alias("a")), unlike)


def table_changes(before: DataFrame, after: DataFrame, key: list[str], by: str | None = None) -> DataFrame:
    """The keys whose rows were added, removed or changed: key (values joined by '|'), change, columns (names of those that differ).

    Columns that end in released_at aren't compared. With `by`, a key column of few
    values that the tables are sorted by, such as the month, only the ranges
    with unlike digests are compared, and read again.
    """
    if by:
        ranges = unlike_ranges(before, after, by)
        before, after = (rows.where(F.col(by).isin(ranges)) for rows in (before, after))
    values = [column for column in after.columns if column not in key and not column.endswith("released_at")]
    both = _listed(before, key, values, "before").join(_listed(after, key, values, "after"), key, "full")
    differing = F.array_compact(F.array(*[
        F.when(_differs(F.col("before")[column], F.col("after")[column], isinstance(after.schema[column].dataType, NumericType)), F.lit(column))
        for column in sorted(values)]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    found = both.select(F.concat_ws("|", *[F.col(column).cast("string") for column in key]).alias("key"), change.alias("change"),
                        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("columns"))
    return found.where((F.col("change") != "changed") | (F.size("columns") > 0))
