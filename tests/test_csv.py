"""Comma-separated exports keep every value."""

from datetime import datetime

from driftlog.sources.readers import read_csv_export
from driftlog.sources.sinks import write_csv


def test_export_round_trip(spark, tmp_path):
    texts = [None, "", " ", " a ", "a,b", 'say "hi"', '"', "back\\slash", "\\", '\\"', "two\nlines", "cr\r\nlf", "\r", "\t",
             "0012", "null", "\\N", "城北", "#x", "'"]
    rows = [(i, t, datetime(2024, 3, 1, 1, 2, 3, 456789) if i % 2 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, a string, t timestamp, b string").repartition(3)
    back = read_csv_export(spark, write_csv(df, str(tmp_path / "csv")), df.schema)
    assert sorted(map(tuple, back.collect())) == rows
