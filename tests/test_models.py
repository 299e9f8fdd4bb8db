"""Stored models: which inputs they depend on, and when they are built again."""

import re

import pytest
from pricechain.sources.models import ModelStore

# These two aren't attributes of a build.
BY_RELEASE = {"farm_prices_by_release", "basket_prices_by_release"}


@pytest.fixture
def store(spark, tmp_path):
    for name in ("prices", "rules"):
        spark.range(3).write.parquet(str(tmp_path / name))
    return lambda: ModelStore(spark, {name: str(tmp_path / name) for name in ("prices", "rules")}, {"means": ["prices"]}, base=str(tmp_path / "store"))


def test_a_change_rebuilds_only_what_depends_on_it(spark, tmp_path, store):
    built = []

    def build(name):
        return store().materialize(name, lambda: built.append(name) or spark.range(2)).count()

    assert [build("means"), build("shares"), build("means"), build("shares")] == [2] * 4
    assert built == ["means", "shares"]
    spark.range(1).write.mode("append").parquet(str(tmp_path / "rules"))
    spark.range(1).write.parquet(str(tmp_path / "documents"))
    build("means"), build("shares")
    assert built == ["means", "shares", "shares"]
    spark.range(1).write.mode("append").parquet(str(tmp_path / "prices"))
    build("means"), build("shares")
    assert built == ["means", "shares", "shares", "means", "shares"]


def test_a_stopped_write_is_not_read(spark, store):
    spark.range(9).write.parquet(f"{store().folder('means')}/attempt=stopped")
    assert store().materialize("means", lambda: spark.range(2)).count() == 2
