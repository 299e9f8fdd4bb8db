"""Release revisions of retail tables against a plain-Python comparison of the two kept releases."""

from collections import defaultdict

import pytest

from pricechain.plans.build import PriceBuild
from tests.test_staging import _python_retail_cells


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retail_revisions_match_a_plain_comparison(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root)
    kept = [r for r in build.catalog.collect() if r.kept and r.kind == "retail"]
    cells = defaultdict(lambda: {1: [], 2: []})
    for table, rank, place, commodity, month, price in _python_retail_cells(root, kept):
        cells[(table, place, commodity, month)][rank].append(price)
    expected = {}
    for key, by_rank in cells.items():
        latest, previous = by_rank[1], by_rank[2]
        if len(latest) > 1 or len(previous) > 1:
            expected[key] = ("duplicate", None, None)
            continue
        p1 = latest[0] if latest else None
        p2 = previous[0] if previous else None
        if p1 == p2:
            continue
        if not previous or (p2 is None and p1 is not None):
            change = "added"
        elif not latest or (p1 is None and p2 is not None):
            change = "blanked"
        else:
            change = "revised"
        expected[key] = (change, p2, p1)
    retail_tables = {r.table_id for r in kept}
    got = {(r.table_id, r.geolocation, r.commodity, r.month): (r.change, r.previous_price, r.latest_price)
           for r in build.release_revisions.collect() if r.table_id in retail_tables}
    assert expected and got == expected
