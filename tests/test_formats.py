"""CSV snapshots, constituent CSV files and JSON records round trips."""

import datetime as dt
import os

from candela.operators.metadata import symbol_metadata
from candela.plans.reference_data import SNAPSHOT_SCHEMA, normalize_instruments
from candela.sources.constituents import read_constituent_csv
from candela.sources.records import read_csv_snapshot, read_json_records, write_csv_snapshot, write_json_records
from candela.sources.tables import read_input
from compare import diff_rows


def test_instrument_snapshot_round_trip(spark, data_dir, tmp_path):
    dump = read_input(spark, os.path.join(data_dir, "odd"), "instrument_dump")
    snap = normalize_instruments(dump, dt.datetime(2024, 1, 2, 3, 4, 5, 678901))
    path = str(tmp_path / "snap")
    write_csv_snapshot(snap, path)
    write_csv_snapshot(snap, path)
    back = read_csv_snapshot(spark, SNAPSHOT_SCHEMA, path)
    a, b = diff_rows(back.toPandas(), snap.toPandas(), list(snap.columns), tol=0.0)
    assert not a and not b
    assert back.where("expiry IS NULL").count() == dump.where("expiry IS NULL OR trim(expiry) = ''").count()
    assert {r.fetched_at for r in back.select("fetched_at").distinct().collect()} == {dt.datetime(2024, 1, 2, 3, 4, 5, 678901)}


def test_constituent_csv(spark, tmp_path):
    # a made-up constituent file: a long quoted name, an empty industry, a
    # ticker with a trailing space and a repeated ticker whose later row wins
    text = (
        "Company Name,Industry,Symbol,Series,ISIN Code\n"
        '"Abc Industries Limited (formerly Abc, Def and Ghi Ventures)",Energy,ABC,EQ,INE000000001\n'
        "Xyz Limited,,XYZ ,EQ,INE000000002\n"
        "Abc Industries Limited,Power,ABC,EQ,INE000000003\n"
    )
    path = tmp_path / "list.csv"
    path.write_text(text)
    lists = read_constituent_csv(spark, str(path), "VX100")
    rows = lists.orderBy("row_pos").collect()
    assert [r.symbol for r in rows] == ["ABC", "XYZ ", "ABC"]
    assert rows[0].company_name.startswith("Abc Industries Limited (formerly Abc, Def")
    meta = {r.symbol: (r.company, r.industry) for r in symbol_metadata(lists).collect()}
    assert meta == {"ABC": ("Abc Industries Limited", "Power"), "XYZ ": ("Xyz Limited", None)}


def test_json_records_keep_nulls(spark, tmp_path):
    schema = "symbol string, date date, open_price double, close_price double, daily_return double"
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 0.1 + 0.2, 3.0, None), ("B", dt.date(2024, 1, 3), 0.0, 1e-12, -0.0 + 0.0)], schema
    )
    path = str(tmp_path / "json")
    write_json_records(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"daily_return":null' in text and '"date":"2024-01-02"' in text
    back = read_json_records(spark, df.schema, path)
    assert sorted(back.collect()) == sorted(df.collect())
