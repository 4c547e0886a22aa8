"""Running sums over frequent keys, and row order and matching of listings."""

import datetime as dt

from pyspark.sql import functions as F

from costflow.operators.ordering import sum_before
from costflow.operators.stock import recent_movements


def test_running_sum_of_a_key_over_several_parts(spark):
    rows = [("hot", i, float(i % 7)) for i in range(2000)] + [(f"k{i % 5}", i, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "key string, at int, n double").repartition(5)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sum_before(df, "key", [F.col("at")], "n", "before").collect()
        parts = df.orderBy("key", "at").select("key", F.spark_partition_id().alias("p")).where("key = 'hot'").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert parts > 1
    total, want = {}, {}
    for key, at, n in sorted(rows):
        want[key, at] = total.get(key, 0.0)
        total[key] = want[key, at] + n
    assert {(r.key, r.at): r.before for r in got} == want


def test_references_match_literally_and_ignore_only_ascii_case(spark):
    references = ["Order_1", "orderX1", "50%", "É1", "é1", None]
    rows = [(i, i, "A", "issue", 1.0, None, r, dt.datetime(2024, 1, 1 + i)) for i, r in enumerate(references)]
    df = spark.createDataFrame(rows, "movement_id long, seq long, item_code string, kind string, quantity double, unit_price double, reference string, moved_at timestamp")
    found = lambda text: [r.reference for r in recent_movements(df, contains=text).orderBy("rank").collect()]
    assert found("ORDER_") == ["Order_1"] and found("0%") == ["50%"] and found("é") == ["é1"] and found("1") == ["é1", "É1", "orderX1", "Order_1"]
