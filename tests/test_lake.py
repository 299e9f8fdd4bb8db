"""Landing is idempotent and restartable; publication is gated and keeps the last good version."""

import shutil
import tempfile

import pyarrow.parquet as pq

from pricechain.plans.build import PriceBuild
from pricechain.plans.refresh import newest_landed, stream_landing_report
from pricechain.sources import landing, marts, releases
from pricechain.sources.tables import Tables
from pricechain.streaming.landing import run_landing_stream


def test_batch_landing_twice_adds_nothing(spark, small_root):
    lake = tempfile.mkdtemp(prefix="run-lake-")
    first = landing.land_releases(spark, small_root, lake)
    second = landing.land_releases(spark, small_root, lake)
    assert first["landed"] > 0 and second == {"landed": 0, "quarantined": 0}
    stored = landing.read_landed(spark, lake, with_content=True)
    t = Tables(spark, small_root)
    expected = releases.landed_releases(t.table_listing, t.release_payloads, t.source_tables)
    assert stored.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(stored.select(*expected.columns)).count() == 0
    # Bodies are stored byte for byte.
    bodies = t.release_payloads.select("payload_id", "content")
    assert stored.select("payload_id", "content").exceptAll(bodies).count() == 0


def test_stream_restart_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="run-stream-")
    t = Tables(spark, small_root)
    source = f"{small_root}/release_payloads*.parquet"
    run_landing_stream(spark, source, t.table_listing, t.source_tables, f"{work}/lake", f"{work}/ckpt")
    run_landing_stream(spark, source, t.table_listing, t.source_tables, f"{work}/lake", f"{work}/ckpt")
    stored = landing.read_landed(spark, f"{work}/lake")
    expected = releases.landed_releases(t.table_listing, t.release_payloads, t.source_tables)
    assert stored.count() == expected.count()
    assert stored.select(*expected.columns).exceptAll(expected).count() == 0


def test_stream_reads_a_payload_file_that_has_grown(spark, small_root):
    root = tempfile.mkdtemp(prefix="run-grown-")
    for name in ("table_listing", "source_tables"):
        shutil.copy(f"{small_root}/{name}.parquet", root)
    payloads = pq.read_table(f"{small_root}/release_payloads.parquet")
    pq.write_table(payloads.slice(0, len(payloads) // 2), f"{root}/release_payloads.parquet")
    first = stream_landing_report(spark, root).count()
    shutil.copy(f"{small_root}/release_payloads.parquet", root)
    t = Tables(spark, small_root)
    expected = releases.landed_releases(t.table_listing, t.release_payloads, t.source_tables).count()
    assert 0 < first < expected
    assert stream_landing_report(spark, root).count() == expected
    assert stream_landing_report(spark, root).count() == expected


def test_gate_blocks_and_passes(spark, small_root):
    lake = tempfile.mkdtemp(prefix="run-publish-")
    build = PriceBuild(spark, small_root)
    small = {"change_only_monthly": build.change_only_monthly}
    blocked = spark.createDataFrame([("check_unique_keys", 3, "error", True), ("publish", 1, None, True)],
                                    "check string, violations long, severity string, failed boolean")
    assert marts.publish_if_valid(spark, small, blocked, lake)["published"] is False
    assert marts.current_version(spark, lake) is None
    passing = spark.createDataFrame([("check_price_jumps", 3, "warn", True), ("publish", 0, None, False)],
                                    "check string, violations long, severity string, failed boolean")
    outcome = marts.publish_if_valid(spark, small, passing, lake)
    assert outcome["published"] and marts.current_version(spark, lake)["version"] == outcome["version"]
    published = marts.read_mart(spark, lake, "change_only_monthly")
    assert published.count() == build.change_only_monthly.count()
    assert marts.publish_if_valid(spark, small, blocked, lake)["published"] is False
    assert marts.current_version(spark, lake)["version"] == outcome["version"]
    stale = {r.mart: r.reason for r in marts.mart_staleness(
        spark, lake, spark.createDataFrame([(None,)], "newest_release timestamp_ntz")).collect()}
    assert set(stale.values()) == {None}


def test_build_from_landed_store_matches_build_from_payloads(spark, small_root):
    lake = tempfile.mkdtemp(prefix="run-lake-build-")
    landing.land_releases(spark, small_root, lake)
    from_store = PriceBuild(spark, small_root, lake=lake)
    assert from_store.lake == lake
    plain = PriceBuild(spark, small_root)
    a, b = from_store.farmer_share_monthly, plain.farmer_share_monthly
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_newly_landed_release_makes_all_marts_stale(spark, small_root):
    lake = tempfile.mkdtemp(prefix="run-late-release-")
    t = Tables(spark, small_root)
    last = releases.landed_releases(t.table_listing, t.release_payloads, t.source_tables).orderBy("fetched_at").first()
    same = (t.release_payloads["table_id"] == last["table_id"]) & (t.release_payloads["updated"] == last["updated"])
    landing.land_batch(spark, t.release_payloads.filter(~same), t.table_listing, t.source_tables, lake)
    gate = spark.createDataFrame([("publish", 0, None, False)], "check string, violations long, severity string, failed boolean")
    marts.publish_if_valid(spark, PriceBuild(spark, small_root).marts(), gate, lake)
    assert not any(r.stale for r in marts.mart_staleness(spark, lake, newest_landed(spark, lake, t)).collect())
    # The release was downloaded before the others, but it lands after the publication.
    assert landing.land_batch(spark, t.release_payloads, t.table_listing, t.source_tables, lake)["landed"] == 1
    assert [r.reason for r in marts.mart_staleness(spark, lake, newest_landed(spark, lake, t)).collect()] == ["older"] * 6


def test_landing_twice_adds_nothing_without_success_markers(spark, small_root):
    lake = tempfile.mkdtemp(prefix="run-no-markers-")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert landing.land_releases(spark, small_root, lake)["landed"] > 0
        assert landing.land_releases(spark, small_root, lake) == {"landed": 0, "quarantined": 0}
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_models_of_marts_are_written_in_reading_order(spark, small_root):
    build = PriceBuild(spark, small_root)
    for rows, key in ((build.change_only_monthly.collect(), lambda r: (r.staple, r.month)),
                      (build.farmer_share_monthly.collect(), lambda r: (r.month, r.geo_code, r.staple))):
        assert [key(r) for r in rows] == sorted(key(r) for r in rows) and rows
