"""Release files on disk: catalog from paths, staging through the same parser, typed reference CSV."""

import tempfile
from pathlib import Path

import pytest

from pricechain.operators import staging
from pricechain.sources import files


def _write(root: Path, table: str, updated: str, lines: list[str]) -> None:
    folder = root / f"table={table}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"updated={updated}.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode("latin-1"))


def test_file_catalog_and_staging(spark):
    raw = Path(tempfile.mkdtemp(prefix="run-raw-"))
    body = ['"Geolocation","Commodity","2018 January","2018 Annual"', '"CALYRA","RICE, 1 KG",40.00,40.00']
    for updated in ("20250101T000000", "20250201T000000", "20250301T000000"):
        _write(raw, "0012", updated, body)
    registry = spark.createDataFrame([("C1", "cpi", "CPI", "geo_description", "c")],
                                     "table_id string, kind string, commodity_group string, layout string, "
                                     "description string")
    catalog = files.file_catalog(spark, str(raw), registry)
    ranks = sorted((r.table_id, r.updated, r.kind, r.snapshot_rank, r.kept) for r in catalog.collect())
    assert ranks == [("0012", "20250101T000000", "retail", 3, False),
                     ("0012", "20250201T000000", "retail", 2, True),
                     ("0012", "20250301T000000", "retail", 1, True)]
    kept = files.file_bodies(spark, catalog, ("retail",))
    rows = staging.stage_retail(None, None, kept=kept).collect()
    assert sorted((r.table_id, r.snapshot_rank, r.price) for r in rows) == [("0012", 1, 40.0), ("0012", 2, 40.0)]


def test_empty_raw_folder_is_an_error(spark):
    raw = tempfile.mkdtemp(prefix="run-raw-empty-")
    registry = spark.createDataFrame([], "table_id string, kind string")
    with pytest.raises(Exception):
        files.file_catalog(spark, raw, registry)


def test_reference_csv_keeps_leading_zeros(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-seed-"))
    (folder / "geolocations.csv").write_text("geo_code,geolocation,geo_level,region_code\n"
                                             "000000000,Calyra,national,\n010000000,Tadoro,region,010000000\n")
    df = files.read_reference_csv(spark, str(folder / "geolocations.csv"),
                                  "geo_code string, geolocation string, geo_level string, region_code string")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("000000000", "Calyra", "national", None), ("010000000", "Tadoro", "region", "010000000")]
