import os

from tidemart.sinks import tables
from tidemart.sources import landing


def test_csv_round_trip_keeps_raw_text(spark, odd_dir):
    raw = landing.read_table(spark, odd_dir, "txn_file_rows")
    path = tables.workspace(spark, "csv") + "/landing"
    landing.write_sales_csv(raw, path)
    back = landing.read_sales_csv(spark, path)
    cols = landing.RAW_LINE_SCHEMA.fieldNames()
    a = sorted(map(tuple, raw.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, back.select(*cols).collect()), key=repr)
    assert a == b
    assert all(r.file_name.endswith(".csv") for r in back.select("file_name").distinct().collect())


def test_csv_typing_matches_table_typing(spark):
    # made-up lines: padded ids, quotes, commas, non-Latin text, empty and NULL fields
    rows = [
        (" T1 ", "2024-03-05", "S1", "North", "", "P1", 'Mug "XL", blue', "Kitchen", "2", "$12.50", "10", "2.50",
         "22.50", "Cash", None),
        ("T2", "2024-3-5", "S2", None, "C2", "P2", "Café — 日本", "Toys", "2.0", "12.50", "", "NaN", "-5", "Cash", "X1"),
    ]
    df = spark.createDataFrame(rows, landing.RAW_LINE_SCHEMA)
    path = tables.workspace(spark, "csv") + "/landing"
    landing.write_sales_csv(df, path)
    back = landing.typed_file_lines(landing.read_sales_csv(spark, path)).drop("file_name", "landed_at")
    direct = landing.typed_file_lines(df.selectExpr("*", "'f' AS file_name", "current_timestamp() AS landed_at")).drop(
        "file_name", "landed_at")
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(r)) for r in direct.collect())
    assert os.path.isdir(path)
