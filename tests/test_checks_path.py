"""Retail data checks on the real tables against a plain-Python computation from the parsed bodies."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricechain.plans.build import PriceBuild
from tests.test_staging import _python_retail_cells


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retail_checks_match_a_plain_computation(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root)
    kept = [r for r in build.catalog.collect() if r.kept and r.kind == "retail"]
    cells = _python_retail_cells(root, kept)

    filled = Counter((table, rank) for table, rank, _, _, _, price in cells if price is not None)
    tables = {table for table, *_ in cells}
    fill_drop = {(t, filled[(t, 1)], filled[(t, 2)]) for t in tables
                 if filled[(t, 2)] > 0 and filled[(t, 1)] < 0.9 * filled[(t, 2)]}
    assert {(r.table_id, r.latest, r.previous) for r in build.check_fill_drop.collect()} == fill_drop

    keys = Counter((t, rank, place, com, month) for t, rank, place, com, month, _ in cells)
    repeated = {"|".join([t, str(rank), place, com, str(month)]): n for (t, rank, place, com, month), n in keys.items()
                if n > 1}
    got = {r.key: r.n for r in build.check_unique_keys.collect() if r.model == "stage_retail"}
    assert got == repeated

    registry = [r for r in pq.read_table(f"{root}/source_tables.parquet").to_pylist() if r["kind"] == "retail"]
    places = pq.read_table(f"{root}/geolocations.parquet").to_pylist()
    present = {(t, place.lower()) for t, rank, place, *_ in cells if rank == 1}
    missing = {(r["table_id"], g["geo_code"]) for r in registry for g in places
               if (r["table_id"], g["geolocation"].lower()) not in present}
    assert {(r.table_id, r.geo_code) for r in build.check_geography_complete.collect()} == missing
