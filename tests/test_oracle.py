"""Jobs restated in DuckDB SQL give the same rows as the Spark jobs."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from pricechain.operators import sql as summary_sql
from pricechain.plans import jobs
from pricechain.sources import sql as source_sql

ORACLES = {
    "validate_payloads": (jobs.validate_payloads, lambda: source_sql.load("validate_payloads")),
    "ingest_releases": (jobs.ingest_releases, lambda: source_sql.load("ingest_releases")),
    "snapshot_catalog": (jobs.snapshot_catalog, lambda: source_sql.load("snapshot_catalog")),
    "new_releases": (jobs.new_releases, lambda: source_sql.load("new_releases")),
    "fines_total": (jobs.fines_total, lambda: summary_sql.load("fines_total")),
    "claims_for_items": (jobs.claims_for_items, lambda: summary_sql.load("claims_for_items")),
}


def _normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _duck(root: str, query: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for table in ("release_payloads", "table_listing", "source_tables", "staples", "claims"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({query})")
    return Counter(tuple(_normal(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    job, sql = ORACLES[name]
    df = job(spark, root)
    got = Counter(tuple(_normal(v) for v in row) for row in df.collect())
    assert got == _duck(root, sql(), df.columns)
