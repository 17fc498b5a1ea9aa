"""Rows meet the facts about their group, whatever its size."""

from pyspark.sql import functions as F

from fleetlake.llm import groups


def test_every_row_meets_its_group_once_and_large_groups_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(groups, "LARGE_GROUP", 50)
    keys = ["hot"] * 900 + ["pair"] * 2 + [f"single {i}" for i in range(98)] + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, name string").withColumn("shared", F.lit("clash"))
    facts = rows.groupBy(F.col("name").alias("group")).agg(F.count("*").alias("size"), F.max("row").alias("last")).where("group <> 'single 7'")
    found = groups.with_group(rows, facts, "name", "row")
    assert found.columns == ["row", "name", "shared", "group", "size", "last"]
    last = {name: i for i, name in enumerate(keys)}
    expected = [(i, x, "clash", x, keys.count(x), last[x]) for i, x in enumerate(keys) if x not in (None, "single 7")]
    assert sorted(map(tuple, found.collect())) == expected
    assert groups.with_group(rows.limit(0), facts, "name", "row").count() == 0
