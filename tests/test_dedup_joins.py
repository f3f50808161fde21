from tessera.operators.joins import enrich_lookup, join_null_safe, null_safe_anti_join, null_safe_semi_join


def test_null_safe_joins(spark):
    left = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, None, None)], "id int, k1 string, k2 string")
    right = spark.createDataFrame([("a", None), (None, None)], "k1 string, k2 string")
    assert sorted(r.id for r in null_safe_anti_join(left, right, ["k1", "k2"]).collect()) == [2]
    assert sorted(r.id for r in null_safe_semi_join(left, right, ["k1", "k2"]).collect()) == [1, 3]
    both = join_null_safe(left.select("k1", "k2"), right, ["k1", "k2"])
    assert sorted((r.k1 or "", r.k2 or "") for r in both.collect()) == [("", ""), ("a", "")]


def test_enrich_lookup_keeps_every_left_row(spark):
    left = spark.createDataFrame([("CCF1",), ("ccf1",), (None,), ("CCF1",)], "entity string")
    ref = spark.createDataFrame([("CCF1", "Fund one", "North")], "code string, name string, region string")
    out = enrich_lookup(left, ref, "entity", "code", {"name": "fund_name", "region": "fund_region"})
    rows = sorted((r.entity or "", r.fund_name or "") for r in out.collect())
    assert rows == [("", ""), ("CCF1", "Fund one"), ("CCF1", "Fund one"), ("ccf1", "")]


def test_salted_joins_equal_plain_ones(spark):
    from pyspark.sql import functions as F

    hot = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id"),
    )
    ref = spark.createDataFrame([("HOT", "h"), ("7", "seven"), ("8", "eight")], "code string, name string")
    plain = enrich_lookup(hot, ref, "k", "code", {"name": "name"})
    salted = enrich_lookup(hot, ref, "k", "code", {"name": "name"}, salt_buckets=8)
    from collections import Counter

    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(plain) == bag(salted) and sum(bag(salted).values()) == 3000
    right = spark.createDataFrame([("HOT",), (None,), ("8",)], "k string")
    a = null_safe_anti_join(hot, right, ["k"])
    b = null_safe_anti_join(hot, right, ["k"], salt_buckets=8)
    assert bag(a) == bag(b) and sum(bag(a).values()) == 3000 - 1000 - sum(1 for i in range(3000) if i % 3 and i % 7 == 0) - 1
