import json

from pyspark.sql import functions as F

from driftlog.plans import area


def test_index_twice_keeps_one_document_per_id(spark, sf001):
    first = area.area_index_documents(spark, sf001)
    second = area.area_index_documents(spark, sf001)
    ids = [r.doc_id for r in second.collect()]
    assert len(ids) == len(set(ids)) == area.area_rows(spark, sf001).select("id").distinct().count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    doc = json.loads(second.first().doc)
    assert "id" not in doc and all(v is not None for v in doc.values())
    assert doc["create_time"].endswith("Z")


def test_daily_sync_replay_equals_backfill(spark, odd, tmp_path):
    rows = area.area_rows(spark, odd)
    days = sorted(r.d.isoformat() for r in rows.where(F.col("last_modify_time").isNotNull())
                  .select(F.to_date("last_modify_time").alias("d")).distinct().collect())
    root = str(tmp_path / "replica")
    for d in days:
        out = area.sync_day(spark, rows, root, d)
    backfill = area.table_sync_daily(spark, odd)
    cols = backfill.columns
    expected = sorted(map(tuple, backfill.collect()), key=str)
    assert sorted(map(tuple, out.select(*cols).collect()), key=str) == expected
    again = area.sync_day(spark, rows, root, days[-1])  # rerun of the last day
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == expected


def test_error_budget():
    area.check_error_budget(100, 0)
    try:
        area.check_error_budget(100, 1)
        raise AssertionError("budget not enforced")
    except ValueError:
        pass
