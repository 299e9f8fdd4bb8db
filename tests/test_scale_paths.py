"""Scale paths: one large body is spread over many tasks; the global rank equals a plain sort."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from pricechain.operators.ranking import global_rank
from pricechain.plans.build import PriceBuild
from pricechain.sources import bodies


def test_one_large_body_is_parsed_by_many_tasks(spark):
    header = '"Geolocation","Commodity","2018 January","2018 February"'
    # Made-up body: one table holding every line.
    lines = [header] + [f'"PLACE {i}","ITEM, {i % 7}",{i}.00,.' for i in range(4000)]
    content = bytearray(("\r\n".join(lines) + "\r\n").encode("latin-1"))
    text = spark.createDataFrame(
        [(1, "R1", "u", 1, dt.datetime(2025, 1, 1), "retail", content)],
        "payload_id bigint, table_id string, updated string, snapshot_rank int, released_at timestamp_ntz, "
        "kind string, content binary").select(
        "payload_id", "table_id", "updated", "snapshot_rank", "released_at", "kind",
        F.decode("content", "ISO-8859-1").alias("text"))
    spread = bodies.body_lines(text, 8)
    used = spread.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used == 8
    cells = bodies.wide_cells((text, len(content)), periods="month")
    assert cells.count() == 8000
    assert cells.filter("cell = '.'").count() == 4000
    assert cells.select("commodity_cell").distinct().count() == 7


def test_each_body_is_read_and_spread_once(spark, small_root):
    build = PriceBuild(spark, small_root)
    cells = bodies.wide_cells(bodies.kept_bodies(build.payload_bodies, build.catalog, ("retail",)), periods="month")
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation ?\[[^\]]*content#", plan)) == 1
    assert plan.count("RepartitionByExpression") == 1


def test_global_rank_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(f"s{i:04d}", float(rng.randint(0, 50))) for i in range(600)]
    df = spark.createDataFrame(rows, "staple string, lead double")
    ranked = {r.staple: r.rank for r in
              global_rank(df, [F.col("lead").desc(), F.col("staple")], partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [ranked[s] for s, _ in expected] == list(range(1, len(rows) + 1))
