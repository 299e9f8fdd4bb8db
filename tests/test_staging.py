"""Body parsing and staging, against hand-built bodies and a plain-Python parse of real ones."""

import csv
import datetime as dt
import io

import pyarrow.parquet as pq

from pricechain.operators import staging
from pricechain.plans.build import PriceBuild

T = dt.datetime


def _catalog(spark, rows):
    return spark.createDataFrame(
        rows, "table_id string, updated string, released_at timestamp_ntz, kind string, snapshot_rank int, "
              "payload_id bigint, n_bytes bigint, kept boolean")


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, folder string, table_id string, updated string, "
                                       "fetched_at timestamp_ntz, content binary")


def _body(lines):
    return bytearray(("\r\n".join(lines) + "\r\n").encode("latin-1"))


RETAIL = _body([
    '"Geolocation","Commodity","2018 January","2018 February","2018 Annual"',
    '"CALYRA","RICE, MILLED, 1 KG",40.10,.,40.10',
    '"..NIÑA REGION (R-2)","RICE, MILLED, 1 KG",..,41.50,41.50',
    '"....Moka","RICE, MILLED, 1 KG",,39.00,39.00',
])

# Labels swapped, a footnoted region, a province with a footnote cell, and `...`.
FARM = _body([
    '"Commodity","Geolocation","2018 January","2018 February","2018 Annual"',
    '"Corn, white","CALYRA",10.00,...,10.00',
    '"Corn, white","..NIÑA REGION (R-2) 1/",0.00,12.50,12.50',
    '"Corn, white","....MOKA",1/,11.00,11.00',
])

FISH = _body([
    '"Geolocation","Species","2018 Quarter 1","2018 Quarter 2","2018 Annual"',
    '"CALYRA","ALL SPECIES",20.00,21.00,20.50',
    '"CALYRA","..Milkfish",30.00,,30.00',
])

INDEX = _body([
    '"Geolocation","Commodity Description","2018 Jan","2018 Feb","2018 May","2018 Ave"',
    '"CALYRA","0 - ALL ITEMS",100.00,...,101.00,100.00',
])


def _fixture(spark):
    payloads = _payloads(spark, [
        (1, "r", "R1", "u1", T(2025, 1, 1), RETAIL), (2, "f", "F1", "u1", T(2025, 1, 1), FARM),
        (3, "f", "F2", "u1", T(2025, 1, 1), FISH), (4, "c", "C1", "u1", T(2025, 1, 1), INDEX),
        (5, "r", "R1", "u0", T(2024, 1, 1), RETAIL),
    ])
    catalog = _catalog(spark, [
        ("R1", "u1", T(2025, 1, 1), "retail", 1, 1, len(RETAIL), True),
        ("F1", "u1", T(2025, 1, 1), "farmgate", 1, 2, len(FARM), True),
        ("F2", "u1", T(2025, 1, 1), "farmgate", 1, 3, len(FISH), True),
        ("C1", "u1", T(2025, 1, 1), "cpi", 1, 4, len(INDEX), True),
        ("R1", "u0", T(2024, 1, 1), "retail", 3, 5, len(RETAIL), False),
    ])
    return payloads, catalog


def test_retail_keeps_every_cell_and_level(spark):
    payloads, catalog = _fixture(spark)
    rows = staging.stage_retail(payloads, catalog).collect()
    got = sorted((r.geolocation, r.geo_level, str(r.month), r.price, r.commodity) for r in rows)
    assert got == [
        ("CALYRA", "national", "2018-01-01", 40.1, "RICE, MILLED, 1 KG"),
        ("CALYRA", "national", "2018-02-01", None, "RICE, MILLED, 1 KG"),
        ("Moka", "province", "2018-01-01", None, "RICE, MILLED, 1 KG"),
        ("Moka", "province", "2018-02-01", 39.0, "RICE, MILLED, 1 KG"),
        ("NIÑA REGION (R-2)", "region", "2018-01-01", None, "RICE, MILLED, 1 KG"),
        ("NIÑA REGION (R-2)", "region", "2018-02-01", 41.5, "RICE, MILLED, 1 KG"),
    ]


def test_farmgate_by_name_drops_provinces_and_reads_quarters(spark):
    payloads, catalog = _fixture(spark)
    rows = staging.stage_farmgate(payloads, catalog).collect()
    got = sorted((r.table_id, r.geolocation, r.geo_label, r.geo_level, r.commodity, str(r.month),
                  r.months_in_period, r.price) for r in rows)
    assert got == [
        ("F1", "CALYRA", "calyra", "national", "Corn, white", "2018-01-01", 1, 10.0),
        ("F1", "CALYRA", "calyra", "national", "Corn, white", "2018-02-01", 1, None),
        ("F1", "NIÑA REGION (R-2) 1/", "niña region (r-2)", "region", "Corn, white", "2018-01-01", 1, 0.0),
        ("F1", "NIÑA REGION (R-2) 1/", "niña region (r-2)", "region", "Corn, white", "2018-02-01", 1, 12.5),
        ("F2", "CALYRA", "calyra", "national", "ALL SPECIES", "2018-01-01", 3, 20.0),
        ("F2", "CALYRA", "calyra", "national", "ALL SPECIES", "2018-04-01", 3, 21.0),
        ("F2", "CALYRA", "calyra", "national", "Milkfish", "2018-01-01", 3, 30.0),
        ("F2", "CALYRA", "calyra", "national", "Milkfish", "2018-04-01", 3, None),
    ]


def test_index_keeps_only_values(spark):
    payloads, catalog = _fixture(spark)
    rows = staging.stage_cpi(payloads, catalog).collect()
    assert sorted((r.commodity, str(r.month), r.cpi, r.geolocation) for r in rows) == [
        ("0 - ALL ITEMS", "2018-01-01", 100.0, "CALYRA"), ("0 - ALL ITEMS", "2018-05-01", 101.0, "CALYRA")]


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")


def _python_retail_cells(root, catalog_rows):
    """Plain-Python parse of the kept retail bodies: (table, rank, place, commodity, month, price)."""
    table = pq.read_table(f"{root}/release_payloads.parquet").to_pylist()
    by_id = {r["payload_id"]: r for r in table}
    out = []
    for c in catalog_rows:
        text = bytes(by_id[c.payload_id]["content"]).decode("latin-1")
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        geo, com = header.index("Geolocation"), header.index("Commodity")
        for line in reader:
            if not line:
                continue
            for i, name in enumerate(header):
                year, _, word = name.partition(" ")
                if word not in MONTHS:
                    continue
                cell = line[i] if i < len(line) else None
                price = None if cell in (None, "", ".", "..") else float(cell)
                out.append((c.table_id, c.snapshot_rank, line[geo].lstrip("."), line[com],
                            dt.date(int(year), MONTHS.index(word) + 1, 1), price))
    return out


def test_retail_panel_matches_a_plain_parse(spark, small_root):
    build = PriceBuild(spark, small_root, materialize="none")
    kept = build.catalog.filter("kept AND kind = 'retail'").collect()
    expected = sorted(_python_retail_cells(small_root, kept), key=repr)
    got = sorted(((r.table_id, r.snapshot_rank, r.geolocation, r.commodity, r.month, r.price)
                  for r in build.stage_retail.collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_a_kind_without_releases_gives_an_empty_panel(spark):
    payloads, catalog = _fixture(spark)
    assert staging.stage_wholesale(payloads, catalog).count() == 0
