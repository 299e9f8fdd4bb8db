"""Lineage of shares, verdicts of earlier days, and releases that are parsed once."""

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricechain.plans import jobs
from pricechain.plans.build import PriceBuild
from pricechain.sources.panels import ReleasePanels
from pricechain.sources.releases import validate_payloads


def _same(left, right):
    return left == right or (None not in (left, right) and left == pytest.approx(right, rel=1e-9))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_payloads_were_released_when_the_share_says(spark, root):
    build = PriceBuild(spark, root)
    released = {row.payload_id: row.released_at for row in build.landed.collect()}
    shares = {}
    for row in build.farmer_share_monthly.collect():
        shares.setdefault((row.month, row.geo_code, row.staple), []).append(row)
    rows = jobs.release_lineage(spark, root).collect()
    assert len(rows) == len(shares) == len({(row.month, row.geo_code, row.staple) for row in rows})
    for row in rows:
        for share in shares[row.month, row.geo_code, row.staple]:
            assert released[row.farm_payload_id] == share.farmgate_released_at
            assert max(released[payload] for payload in row.store_payload_ids) == share.retail_released_at
            assert row.store_payload_ids == sorted(set(row.store_payload_ids))
            assert (row.wholesale_payload_id is None) == (share.wholesale_price is None)
            assert row.wholesale_payload_id is None or released[row.wholesale_payload_id] == share.wholesale_released_at


def test_the_last_day_has_todays_verdicts(spark, root):
    rows = jobs.verdict_history(spark, root).collect()
    assert len(rows) == len({(row.as_of, row.staple) for row in rows})
    last = {row.staple: row for row in rows if row.as_of == max(row.as_of for row in rows)}
    today = {row.staple: row for row in jobs.build_food_verdicts(spark, root).collect()}
    assert set(last) == set(today)
    for staple, row in last.items():
        assert all(_same(row[name], today[staple][name]) for name in ("now_end", "middle_change", "cpi_change", "verdict"))


def _folder(source, target, until):
    """A copy of an input folder with only the downloads of releases up to a day."""
    target.mkdir()
    for file in source.iterdir():
        if file.name != "release_payloads.parquet":
            (target / file.name).symlink_to(file)
    payloads = pq.read_table(source / "release_payloads.parquet")
    pq.write_table(payloads.filter(pc.less_equal(pc.utf8_slice_codeunits(payloads["updated"], 0, 8), pa.scalar(until))), target / "release_payloads.parquet")


def test_an_earlier_day_equals_a_build_from_its_releases(spark, data_dir, tmp_path):
    history = {}
    for row in jobs.verdict_history(spark, str(data_dir / "sf0.001")).collect():
        history.setdefault(row.as_of, {})[row.staple] = row
    days = sorted(history)
    day = days[len(days) // 2]
    _folder(data_dir / "sf0.001", tmp_path / "then", f"{day:%Y%m%d}")
    then = {row.staple: row for row in jobs.build_food_verdicts(spark, str(tmp_path / "then")).collect()}
    assert set(then) == set(history[day])
    for staple, row in then.items():
        assert all(_same(row[name], history[day][staple][name]) for name in ("now_end", "middle_change", "cpi_change", "verdict"))


def test_a_new_release_is_the_only_one_parsed(spark, data_dir, tmp_path):
    source, target = data_dir / "sf0.001", tmp_path / "tables"
    newest = PriceBuild(spark, str(source)).catalog.where("kind = 'retail'").orderBy(F.desc("updated")).first()
    before = newest.released_at.date() - dt.timedelta(days=1)
    _folder(source, target, f"{before:%Y%m%d}")
    panels = ReleasePanels(spark, str(target))
    PriceBuild(spark, str(target)).stage_retail.count()
    parsed = panels.listed("retail").collect()
    (target / "release_payloads.parquet").unlink()
    (target / "release_payloads.parquet").symlink_to(source / "release_payloads.parquet")
    staged = PriceBuild(spark, str(target)).stage_retail
    added = panels.listed("retail").where(~F.col("batch").isin([row.batch for row in parsed])).collect()
    assert newest.payload_id in {row.payload_id for row in added}
    assert not {row.payload_id for row in added} & {row.payload_id for row in parsed}
    assert staged.exceptAll(PriceBuild(spark, str(target), materialize="none").stage_retail).isEmpty()


def test_only_new_downloads_are_judged(spark, data_dir, tmp_path):
    tables = PriceBuild(spark, str(data_dir / "odd")).t
    panels = ReleasePanels(spark, str(tmp_path / "a source of its own"))
    old = tables.release_payloads.where("payload_id % 2 = 0")
    assert panels.judged(old, tables.source_tables).count() == old.count()
    # Bodies that were judged before can't be read any more.
    gone = old.withColumn("content", F.raise_error(F.lit("read again")).cast("binary"))
    new = tables.release_payloads.where("payload_id % 2 = 1")
    judged = panels.judged(gone.unionByName(new), tables.source_tables)
    expected = validate_payloads(tables.release_payloads, tables.source_tables)
    assert {(r.payload_id, r.accepted, r.n_bytes) for r in judged.collect()} == {(r.payload_id, r.accepted, r.n_bytes) for r in expected.collect()}
