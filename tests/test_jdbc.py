"""JDBC sources and sinks against an embedded in-process Derby database (no server, no port)."""

import os


from driftlog.sources.jdbc import jdbc_upsert, merge_statement
from driftlog.sources.sinks import read_jdbc, write_jdbc


def test_merge_statement():
    sql = merge_statement("T", "S", ["ID"], ["ID", "NAME"])
    assert sql == ("MERGE INTO T t USING S s ON t.ID = s.ID WHEN MATCHED THEN UPDATE SET NAME = s.NAME "
                   "WHEN NOT MATCHED THEN INSERT (ID, NAME) VALUES (s.ID, s.NAME)")


def test_write_read_and_upsert(spark, tmp_path):
    url = f"jdbc:derby:{os.path.join(str(tmp_path), 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    base = spark.createDataFrame([(i, f"n{i}", i * 1.5) for i in range(1, 101)], "ID int, NAME string, SCORE double")
    write_jdbc(base, url, "AREAS", "overwrite", properties=props)
    back = read_jdbc(spark, url, table="AREAS", split_column="ID", lower=1, upper=100, partitions=4,
                     properties=props)
    assert back.rdd.getNumPartitions() == 4 and back.count() == 100
    updates = spark.createDataFrame([(5, "five", None), (101, "new", 2.0)], "ID int, NAME string, SCORE double")
    jdbc_upsert(spark, updates, url, "AREAS", ["ID"], properties=props)
    jdbc_upsert(spark, updates, url, "AREAS", ["ID"], properties=props)  # rerun changes nothing
    rows = {r.ID: (r.NAME, r.SCORE) for r in read_jdbc(spark, url, table="AREAS", properties=props).collect()}
    assert len(rows) == 101 and rows[5] == ("five", None) and rows[101] == ("new", 2.0) and rows[6] == ("n6", 9.0)
    q = read_jdbc(spark, url, query="SELECT ID FROM AREAS WHERE SCORE > 100", properties=props)
    assert q.count() == 34
