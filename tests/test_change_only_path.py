"""The change-only mart on the real tables against a plain-Python computation."""

import csv
import datetime as dt
import io
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pricechain.plans.build import PriceBuild
from tests.test_farm_path import MISSING, MONTHS
from tests.test_staging import _python_retail_cells


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_only_matches_a_plain_computation(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root, materialize="none")
    catalog = build.catalog.collect()
    bodies = {r["payload_id"]: r["content"] for r in _rows(root, "release_payloads")}
    items = _rows(root, "change_only_items")
    national = {g["geolocation"].lower() for g in _rows(root, "geolocations") if g["geo_level"] == "national"}
    staples = defaultdict(list)
    for s in _rows(root, "staples"):
        staples[s["commodity"]].append(s["staple"])
    store = defaultdict(list)
    retail_kept = [r for r in catalog if r.kept and r.kind == "retail"]
    for table, rank, place, commodity, month, price in _python_retail_cells(root, retail_kept):
        if rank == 1 and price is not None and place.lower() in national and place == place.lstrip("."):
            for staple in staples.get(commodity, []):
                store[(staple, month)].append(price)
    expected = Counter()
    for release in [r for r in catalog if r.kept and r.kind == "farmgate" and r.snapshot_rank == 1]:
        reader = csv.reader(io.StringIO(bytes(bodies[release.payload_id]).decode("latin-1")))
        header = next(reader)
        if "Species" in header:
            continue
        geo = header.index("Geolocation")
        label = next(header.index(c) for c in ("Commodity", "Type") if c in header)
        for line in reader:
            if not line or line[geo].startswith("."):
                continue
            for i, column in enumerate(header):
                year, _, word = column.partition(" ")
                if word not in MONTHS or i >= len(line) or line[i] in MISSING or float(line[i]) <= 0:
                    continue
                month = dt.date(int(year), MONTHS.index(word) + 1, 1)
                for item in items:
                    if item["table_id"] == release.table_id and item["farmgate_commodity"] == line[label]:
                        for price in store.get((item["staple"], month), []):
                            expected[(month, item["staple"], float(line[i]), price, item["farm_measure"],
                                      item["farm_name"], item["store_name"])] += 1
    got = Counter(tuple(r) for r in build.change_only_monthly.collect())
    assert got == expected
