"""The price-index panel and its group check on the real tables against a plain-Python parse."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricechain.plans.build import PriceBuild
from tests.test_verdict_path import ABBR

EXPECTED = ("0 - ALL ITEMS", "04.5 - ELECTRICITY, GAS AND OTHER FUELS", "07 - TRANSPORT", "07.2.2.1 - DIESEL (ND)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_panel_and_groups(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root)
    bodies = {r["payload_id"]: r["content"] for r in pq.read_table(f"{root}/release_payloads.parquet").to_pylist()}
    rows = Counter()
    for release in [r for r in build.catalog.collect() if r.kept and r.kind == "cpi"]:
        reader = csv.reader(io.StringIO(bytes(bodies[release.payload_id]).decode("latin-1")))
        header = next(reader)
        geo, group = header.index("Geolocation"), header.index("Commodity Description")
        for line in reader:
            for i, column in enumerate(header):
                year, _, word = column.partition(" ")
                if line and word in ABBR and i < len(line) and line[i] not in ("", ".", "..", "..."):
                    rows[(line[group], line[geo], f"{year}-{ABBR.index(word) + 1:02d}", float(line[i]))] += 1
    got = Counter((r.commodity, r.geolocation, r.month.strftime("%Y-%m"), r.cpi) for r in build.stage_cpi.collect())
    assert got == rows
    groups = Counter()
    months = {}
    for (commodity, place, month, _), n in rows.items():
        groups[(commodity, place)] += n
        months.setdefault((commodity, place), set()).add(month)
    problems = Counter()
    for (commodity, place), n in groups.items():
        if commodity not in EXPECTED:
            problems[(commodity, place, "unexpected")] += 1
        if place != "CALYRA":
            problems[(commodity, place, "place")] += 1
        if n > len(months[(commodity, place)]):
            problems[(commodity, place, "repeated month")] += 1
    for commodity in EXPECTED:
        if not any(c == commodity for c, _ in groups):
            problems[(commodity, None, "missing")] += 1
    assert Counter((r.commodity, r.geolocation, r.problem) for r in build.check_cpi_groups.collect()) == problems
