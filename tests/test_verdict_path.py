"""Food verdicts on the real smallest tables against a plain-Python computation from the share mart."""

import csv
import datetime as dt
import io
import statistics

import pyarrow.parquet as pq
import pytest

from pricechain.plans.build import PriceBuild

ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _add_months(month, n):
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def _python_cpi(root, kept):
    bodies = {r["payload_id"]: r["content"] for r in pq.read_table(f"{root}/release_payloads.parquet").to_pylist()}
    out = {}
    for release in kept:
        reader = csv.reader(io.StringIO(bytes(bodies[release.payload_id]).decode("latin-1")))
        header = next(reader)
        group = header.index("Commodity Description")
        for line in reader:
            for i, column in enumerate(header):
                year, _, word = column.partition(" ")
                if line and word in ABBR and i < len(line) and line[i] not in ("", ".", "..", "..."):
                    out.setdefault(line[group], {})[dt.date(int(year), ABBR.index(word) + 1, 1)] = float(line[i])
    return out


def test_verdicts_match_a_plain_computation(spark, small_root):
    build = PriceBuild(spark, small_root)
    shares = [r for r in build.farmer_share_monthly.collect() if r.geo_level == "national"]
    cpi = _python_cpi(small_root, [r for r in build.catalog.collect() if r.kept and r.kind == "cpi"])
    now_end = max(r.month for r in shares)
    now_start = _add_months(now_end, -11)
    then = (dt.date(2018, 1, 1), dt.date(2018, 12, 1))

    def window(month):
        if then[0] <= month <= then[1]:
            return "then"
        return "now" if now_start <= month <= now_end else None

    all_items = cpi["0 - ALL ITEMS"]
    cpi_then = statistics.mean(v for m, v in all_items.items() if window(m) == "then")
    cpi_now = statistics.mean(v for m, v in all_items.items() if now_start <= m <= now_end)
    real = {}
    for r in shares:
        if r.months_in_period == 1 and r.month in all_items:
            real.setdefault(r.staple, []).append((r.month, r.farmgate_equivalent / all_items[r.month] * 100,
                                                  r.retail_price / all_items[r.month] * 100))
    expected = {}
    for staple in {r.staple for r in shares}:
        rows = [r for r in shares if r.staple == staple]
        then_rows = [r for r in rows if window(r.month) == "then"]
        now_rows = [r for r in rows if window(r.month) == "now"]
        if not then_rows or not now_rows:
            continue
        middle = (statistics.mean(r.peso_gap for r in now_rows) / statistics.mean(r.peso_gap for r in then_rows) - 1)
        up = down = 0
        series = {m: (f, s) for m, f, s in real.get(staple, [])}
        for month, (farm, _) in series.items():
            earlier = series.get(_add_months(month, -12))
            if earlier:
                change = farm / earlier[0] - 1
                up += change > 0.15
                down += change < -0.15
        verdict = "suspicious" if middle > cpi_now / cpi_then - 1 + 0.05 else "cleared"
        expected[staple] = (len(then_rows), len(now_rows), round(middle, 9), up, down, verdict)
    got = {r.staple: (r.then_months, r.now_months, round(r.middle_change, 9), r.up_months, r.down_months,
                      r.verdict) for r in build.food_verdicts.collect()}
    assert expected and got == expected
    verdict = build.food_verdicts.collect()[0]
    assert verdict.cpi_change == pytest.approx(cpi_now / cpi_then - 1)
