"""The farm-gate path on the real smallest tables against a plain-Python computation."""

import csv
import datetime as dt
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricechain.plans.build import PriceBuild

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")
MISSING = ("", ".", "..", "...")


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _python_farm_equivalents(root, kept):
    bodies = {r["payload_id"]: r["content"] for r in _rows(root, "release_payloads")}
    items = _rows(root, "farm_items")
    labels = _rows(root, "geo_labels")
    rules = _rows(root, "exclusions")
    out = []
    for release in kept:
        reader = csv.reader(io.StringIO(bytes(bodies[release.payload_id]).decode("latin-1")))
        header = next(reader)
        geo = header.index("Geolocation")
        label_col = next(header.index(c) for c in ("Commodity", "Type", "Species") if c in header)
        species = "Species" in header
        for line in reader:
            if not line:
                continue
            place = line[geo]
            dots = len(place) - len(place.lstrip("."))
            if dots > 2:
                continue
            name = place.lstrip(".")
            words = name.strip().split(" ")
            if len(words) > 1 and words[-1].endswith("/") and words[-1][:-1].isdigit():
                name_for_label = " ".join(words[:-1])
            else:
                name_for_label = name
            label = name_for_label.strip().lower()
            commodity = line[label_col].lstrip(".") if header[label_col] == "Species" else line[label_col]
            for i, column in enumerate(header):
                year, _, word = column.partition(" ")
                if species and word.startswith("Quarter "):
                    month, months = dt.date(int(year), int(word[-1]) * 3 - 2, 1), 3
                elif not species and word in MONTHS:
                    month, months = dt.date(int(year), MONTHS.index(word) + 1, 1), 1
                else:
                    continue
                cell = line[i] if i < len(line) else ""
                if cell in MISSING or float(cell) <= 0:
                    continue
                price = float(cell)
                for item in items:
                    if item["table_id"] != release.table_id or item["farmgate_commodity"] != commodity:
                        continue
                    for crosswalk in labels:
                        if crosswalk["label"] != label:
                            continue
                        code = crosswalk["geo_code"]
                        if any(r["geo_code"] == code and r["staple"] == item["staple"]
                               and (r["month"] is None or r["month"] == month) for r in rules):
                            continue
                        out.append((month, code, item["staple"], months, round(price, 6),
                                    round(price / item["retail_yield"], 9)))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_farm_equivalents_match_a_plain_computation(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root, materialize="none")
    kept = build.catalog.filter("kept AND kind = 'farmgate' AND snapshot_rank = 1").collect()
    expected = _python_farm_equivalents(root, kept)
    got = Counter((r.month, r.geo_code, r.staple, r.months_in_period, round(r.farmgate_price, 6),
                   round(r.farmgate_equivalent, 9)) for r in build.farm_equivalent_prices.collect())
    assert sum(expected.values()) > 0
    assert got == expected
