"""Distributed ordering helpers against brute force on small built inputs."""

import random

from pyspark.sql import functions as F

from fleetbeat.operators.ordering import count_overtaken, max_before, ordered_row_number


def test_ordered_row_number_matches_sorted_position(spark):
    rng = random.Random(7)
    values = [f"r{rng.randint(0, 500):04d}" for _ in range(300)] + ["U1", "u1", "U1 ", ""]
    distinct = sorted(set(values), key=lambda s: s.encode("utf-8"))
    df = spark.createDataFrame([(v,) for v in distinct], "route_id string").repartition(5)
    got = {r.route_id: r.rank for r in ordered_row_number(df, ["route_id"], "rank", partitions=4).collect()}
    assert got == {v: i + 1 for i, v in enumerate(distinct)}


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        df = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("v"))
        assert ordered_row_number(df, ["v"], "rank").where("rank <> v + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_max_before_matches_brute_force_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", None])
        t = rng.randint(0, 50)  # many ties in the order column
        v = rng.randint(0, 1000)
        rows.append((i, key, t, v, rng.random() < 0.7))
    df = spark.createDataFrame(rows, "id int, k string, t long, v long, use boolean")
    for inclusive in (False, True):
        got = {r.id: r.m for r in max_before(df, ["k"], "t", "v", "m", inclusive=inclusive,
                                              counts=F.col("use"), bucket_micros=7).collect()}
        for i, k, t, _v, _u in rows:
            cands = [v2 for (_, k2, t2, v2, u2) in rows
                     if k2 == k and u2 and (t2 <= t if inclusive else t2 < t)]
            assert got[i] == (max(cands) if cands else None), (i, inclusive)


def test_max_before_works_its_input_out_once(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/snapshot_files.parquet").select("path", F.unix_micros("modification_time").alias("m"))
    plan = max_before(rows, ["path"], "m", "m", "last")._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan


def test_overtaken_rows_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.randrange(40), rng.randrange(40)) for i in range(300)] + [(300, None, 2, 1), (301, None, 1, 2)]
    df = spark.createDataFrame(rows, "id int, k string, m long, t long")
    got = {r.id: r.n for r in count_overtaken(df, ["k"], "m", "t", "n").collect()}
    assert got == {i: sum(k == k2 and m2 < m and t2 > t for _, k2, m2, t2 in rows) for i, k, m, t in rows}


def test_a_hundred_thousand_rows_in_reverse_order(spark):
    df = spark.range(100_000).selectExpr("id as m", "100000 - id as t")
    wrong = count_overtaken(df, [], "m", "t", "n").where("n != m")
    assert wrong.count() == 0
