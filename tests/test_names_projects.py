from pyspark.sql import functions as F

from driftlog.plans.names import initials_table, name_initials
from driftlog.plans.projects import flatten_parties, unwrap_payload


def test_initials_rule_table(spark):
    t = dict(map(tuple, initials_table(spark).collect()))
    assert len(t) == 20902
    assert [t[c] for c in "啊八中国人民张王李赵琪岚珂"] == list("ABZGRMZWLZQLK")


def test_name_initials_keeps_other_characters(spark):
    names = spark.createDataFrame([(" 张三 ",), ("Li 李",), ("張",), (None,), ("",), ("张三",)], "n string")
    got = dict(map(tuple, name_initials(names, "n", initials_table(spark)).collect()))
    assert got == {"张三": "ZS", "Li 李": "Li L", "張": "Z", "": ""}


def test_unwrap_round_trip(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/project_docs.parquet")
    item = docs.schema["data"].dataType.elementType
    env = docs.select(F.to_json(F.struct("code", F.to_json("data").alias("data"))).alias("value"))
    got = unwrap_payload(env, "value", "data", item, keep=["code"])
    exp = docs.select("code", F.inline("data"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_parties_owner_without_subset(spark):
    # made-up project documents for the test
    schema = docs_schema = ("data array<struct<PRJNAME:string,BUILDCORPNAME:string,BUILDCORPCODE:string,"
                            "BUILDERCORPLEADER:string,BUILDERCORPLEADERIDCARD:string,BUILDERCORPLEADERPHONE:string,"
                            "SUBSET:array<struct<CORPNAME:string,CORPTYPENUM:string,CORPCODE:string,CORPLEADER:string,"
                            "CORPLEADERCARDTYPE:string,CORPLEADERCARDNUM:string,CORPLEADERPHONE:string>>>>")
    part = ("C1", "施工", "X1", "L", None, "1", None)
    rows = [([("P1", "O", "OC", "OL", "ID", None, None)],),
            ([("P2", "O2", "OC2", "OL2", "ID2", "9", [part, part])],),
            ([],)]
    got = flatten_parties(spark.createDataFrame(rows, docs_schema)).collect()
    assert len(got) == 3
    assert {r.PRJNAME for r in got} == {"P1", "P2"}
    assert sum(1 for r in got if r.CORPNAME == "C1") == 1
