"""Staging: long price panels from the kept releases of each source.

Each panel keeps every cell of the kept releases, empty cells included, so
checks can count holes; later models filter to the latest release and to
non-null prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricechain.functions.labels import CROSSWALK_LABEL_SQL, LEVEL_SQL, STRIP_DOTS_SQL, dots_sql
from pricechain.functions.values import OTHER_NULL_TOKENS, RETAIL_NULL_TOKENS, cell_value_sql
from pricechain.sources.bodies import cell_lines, kept_bodies


RETAIL_COLUMNS = ["table_id", "snapshot_rank", "geolocation", "commodity", "month", "released_at", "geo_level", "price"]
FARMGATE_COLUMNS = ["table_id", "snapshot_rank", "released_at", "geolocation", "geo_label", "geo_level", "commodity", "month", "months_in_period", "price"]
WHOLESALE_COLUMNS = ["table_id", "snapshot_rank", "released_at", "geolocation", "geo_label", "geo_level", "commodity", "month", "price"]
CPI_COLUMNS = ["commodity", "month", "table_id", "released_at", "geolocation", "cpi"]


def long_cells(lines: DataFrame) -> DataFrame:
    """One row for each of the `cells` of a panel's lines."""
    # inline_outer: a plain inline makes the optimizer test the size of `cells` first, and so work them out twice.
    return lines.selectExpr("*", "inline_outer(cells)").where("month IS NOT NULL").drop("cells")


def retail_lines(kept: tuple[DataFrame, int]) -> DataFrame:
    """The retail panel with one row per place and commodity of a release, and its months and prices in `cells`."""
    return cell_lines(kept, periods="month").selectExpr(
        "table_id", "snapshot_rank", "released_at",
        f"{STRIP_DOTS_SQL.format(label='geolocation_cell')} AS geolocation",
        "commodity_cell AS commodity",
        f"{LEVEL_SQL.format(label='geolocation_cell')} AS geo_level",
        f"transform(pairs, p -> named_struct('month', p.month, 'price', {cell_value_sql('p.cell', RETAIL_NULL_TOKENS)})) AS cells",
    )


def stage_retail(payloads: DataFrame, catalog: DataFrame, kept=None) -> DataFrame:
    """Retail panel: all place levels, the two newest releases per table, gaps kept.

    `kept` optionally gives the kept bodies directly (e.g. from release
    files); by default they are fetched from the payload table.
    Columns: RETAIL_COLUMNS.
    """
    return long_cells(retail_lines(kept or kept_bodies(payloads, catalog, ("retail",)))).select(*RETAIL_COLUMNS)


# National and region lines only: province lines (four dots) are dropped
# before any value cell is read.
_NOT_PROVINCE = f"{dots_sql('geolocation_cell')} <= 2"

_REGIONAL_COLUMNS = [
    "table_id", "snapshot_rank", "released_at",
    f"{STRIP_DOTS_SQL.format(label='geolocation_cell')} AS geolocation",
    f"{CROSSWALK_LABEL_SQL.format(place=STRIP_DOTS_SQL.format(label='geolocation_cell'))} AS geo_label",
    f"CASE WHEN {dots_sql('geolocation_cell')} = 0 THEN 'national' ELSE 'region' END AS geo_level",
]


def farmgate_lines(kept: tuple[DataFrame, int]) -> DataFrame:
    """The farm-gate panel with one row per place and commodity of a release, and its periods and prices in `cells`."""
    return cell_lines(kept, periods="farm", keep_place=_NOT_PROVINCE).selectExpr(
        *_REGIONAL_COLUMNS,
        f"coalesce(commodity_cell, type_cell, {STRIP_DOTS_SQL.format(label='species_cell')}) AS commodity",
        "transform(pairs, p -> named_struct('month', p.month, 'months_in_period', CAST(p.months AS INT), "
        f"'price', {cell_value_sql('p.cell', OTHER_NULL_TOKENS)})) AS cells",
    )


def stage_farmgate(payloads: DataFrame, catalog: DataFrame, kept=None) -> DataFrame:
    """Farm-gate panel of registered farm tables: national and region rows.

    Fish (species) bodies keep only their quarter columns, the others only
    their month columns.  The commodity is the Commodity, else the Type, else
    the un-indented Species cell.  `0.00` (no sales) stays 0 here.
    Columns: FARMGATE_COLUMNS.
    """
    return long_cells(farmgate_lines(kept or kept_bodies(payloads, catalog, ("farmgate",)))).select(*FARMGATE_COLUMNS)


def wholesale_lines(kept: tuple[DataFrame, int]) -> DataFrame:
    """The wholesale panel with one row per place and commodity of a release, and its months and prices in `cells`."""
    return cell_lines(kept, periods="month", keep_place=_NOT_PROVINCE).selectExpr(
        *_REGIONAL_COLUMNS,
        "commodity_cell AS commodity",
        f"transform(pairs, p -> named_struct('month', p.month, 'price', {cell_value_sql('p.cell', OTHER_NULL_TOKENS)})) AS cells",
    )


def stage_wholesale(payloads: DataFrame, catalog: DataFrame, kept=None) -> DataFrame:
    """Wholesale panel of registered wholesale tables: national and region rows, months only.

    Columns: WHOLESALE_COLUMNS.
    """
    return long_cells(wholesale_lines(kept or kept_bodies(payloads, catalog, ("wholesale",)))).select(*WHOLESALE_COLUMNS)


def cpi_lines(kept: tuple[DataFrame, int]) -> DataFrame:
    """The price index with one row per group of a release, and its months and index values in `cells`."""
    tokens = ", ".join(f"'{t}'" for t in OTHER_NULL_TOKENS)
    return cell_lines(kept, periods="mon").selectExpr(
        "table_id", "snapshot_rank", "released_at",
        "description_cell AS commodity",
        "geolocation_cell AS geolocation",
        f"transform(filter(pairs, p -> p.cell IS NOT NULL AND p.cell NOT IN ({tokens})), "
        "p -> named_struct('month', p.month, 'cpi', CAST(p.cell AS DOUBLE))) AS cells",
    )


def stage_cpi(payloads: DataFrame, catalog: DataFrame, kept=None) -> DataFrame:
    """Consumer price index per group and month from the newest release of each index table.

    Only cells with a value are kept.  Columns: CPI_COLUMNS.
    """
    return long_cells(cpi_lines(kept or kept_bodies(payloads, catalog, ("cpi",)))).select(*CPI_COLUMNS)
