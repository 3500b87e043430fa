import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldcatalog.operators.numbering import number_rows
from fieldcatalog.operators.scan import exclusive_scan


def test_number_rows_matches_a_single_window_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        df = spark.range(20000).select(
            (F.col("id") * 7919 % 20011).alias("k"), (F.col("id") % 13).alias("g")
        )
        got = number_rows(df, [F.col("g"), F.col("k")], "pos").select("g", "k", "pos")
        want = df.select("g", "k", F.row_number().over(Window.orderBy("g", "k")).alias("pos"))
        assert got.exceptAll(want).count() == 0
        assert want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_exclusive_scan_matches_brute_force_with_sparse_and_huge_keys(spark):
    rng = random.Random(7)
    rows = []
    for part in ["a", "b", "hot"]:
        n = 3000 if part == "hot" else 50
        keys = rng.sample(range(0, 2**62), n) + [0, 1, 2, 65535, 65536, 2**40]
        for k in set(keys):
            rows.append((part, k, rng.randint(-5, 9)))
    df = spark.createDataFrame(rows, "p string, k long, v long")
    got = exclusive_scan(df, ["p"], "k", {"s": ("v", "sum"), "m": ("v", "max")})
    result = {(r.p, r.k): (r.s, r.m) for r in got.collect()}
    for part in {r[0] for r in rows}:
        items = sorted((k, v) for p, k, v in rows if p == part)
        total, best = 0, None
        for k, v in items:
            assert result[(part, k)] == (total, best)
            total += v
            best = v if best is None else max(best, v)


def test_number_rows_with_ties_gives_each_position_once(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.range(5000).select((F.col("id") % 7).alias("k"), (F.col("id") % 3).alias("v"))
        got = number_rows(df, [F.col("k")], "pos").collect()
        assert sorted(r.pos for r in got) == list(range(1, 5001))
        by_pos = sorted(got, key=lambda r: r.pos)
        assert [r.k for r in by_pos] == sorted(r.k for r in got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
