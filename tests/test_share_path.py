"""The farmer's share mart on the real smallest tables against a plain-Python computation."""

import csv
import datetime as dt
import io
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from pricechain.plans.build import PriceBuild
from tests.test_farm_path import MISSING, MONTHS, _python_farm_equivalents
from tests.test_staging import _python_retail_cells


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _add_months(month, n):
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def _python_wholesale(root, kept):
    bodies = {r["payload_id"]: r["content"] for r in _rows(root, "release_payloads")}
    items = _rows(root, "wholesale_items")
    labels = {}
    for r in _rows(root, "geo_labels"):
        labels.setdefault(r["label"], []).append(r["geo_code"])
    out = defaultdict(list)
    for release in kept:
        reader = csv.reader(io.StringIO(bytes(bodies[release.payload_id]).decode("latin-1")))
        header = next(reader)
        geo, com = header.index("Geolocation"), header.index("Commodity")
        for line in reader:
            if not line or len(line[geo]) - len(line[geo].lstrip(".")) > 2:
                continue
            words = line[geo].lstrip(".").strip().split(" ")
            if len(words) > 1 and words[-1].endswith("/") and words[-1][:-1].isdigit():
                words = words[:-1]
            label = " ".join(words).strip().lower()
            for i, column in enumerate(header):
                year, _, word = column.partition(" ")
                if word not in MONTHS:
                    continue
                cell = line[i] if i < len(line) else ""
                if cell in MISSING or float(cell) <= 0:
                    continue
                month = dt.date(int(year), MONTHS.index(word) + 1, 1)
                for item in items:
                    if item["table_id"] == release.table_id and item["wholesale_commodity"] == line[com]:
                        for code in labels.get(label, []):
                            out[(code, item["staple"], month)].append(float(cell))
    return out


def test_share_mart_matches_a_plain_computation(spark, small_root):
    root = small_root
    build = PriceBuild(spark, root, materialize="none")
    catalog = build.catalog.collect()
    def kept(kind):
        return [r for r in catalog if r.kept and r.kind == kind]
    places = defaultdict(list)
    for g in _rows(root, "geolocations"):
        places[g["geolocation"].lower()].append(g["geo_code"])
    staples = defaultdict(list)
    for s in _rows(root, "staples"):
        staples[s["commodity"]].append(s["staple"])
    retail = defaultdict(list)
    for table, rank, place, commodity, month, price in _python_retail_cells(root, kept("retail")):
        if rank != 1 or price is None:
            continue
        for code in places.get(place.lower(), []):
            for staple in staples.get(commodity, []):
                retail[(code, staple, month)].append(price)
    wholesale = _python_wholesale(root, [r for r in kept("wholesale") if r.snapshot_rank == 1])
    farm = _python_farm_equivalents(root, [r for r in kept("farmgate") if r.snapshot_rank == 1])

    def period_mean(series, code, staple, month, months):
        values = [v for k in range(months) for v in series.get((code, staple, _add_months(month, k)), [])]
        return sum(values) / len(values) if len(values) == months else None

    expected = Counter()
    for (month, code, staple, months, price, fe), times in farm.items():
        store = period_mean(retail, code, staple, month, months)
        if store is None:
            continue
        middle = period_mean(wholesale, code, staple, month, months)
        key = (month, code, staple, round(fe, 6), round(store, 6), round(fe / store, 9),
               None if middle is None else round(middle, 6))
        expected[key] += times
    got = Counter((r.month, r.geo_code, r.staple, round(r.farmgate_equivalent, 6), round(r.retail_price, 6),
                   round(r.farmer_share, 9), None if r.wholesale_price is None else round(r.wholesale_price, 6))
                  for r in build.farmer_share_monthly.collect())
    assert sum(expected.values()) > 0
    assert got == expected
