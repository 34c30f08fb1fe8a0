"""Sharding and mixing: exact sizes, the law of the draws, and odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from crawlsift.llm.mixtures import mix_sources, source_targets
from crawlsift.llm.shards import communication_matrix, hypergeometric, shuffle_into_shards


def test_hypergeometric_draws_follow_the_law(spark):
    u = (F.col("id") + 0.5) / 4000
    drawn = spark.range(4000).select(hypergeometric(F.lit(100), F.lit(30), F.lit(40), u).alias("x"))
    counts = dict(drawn.groupBy("x").count().collect())
    for x in range(31):
        expected = 4000 * math.comb(30, x) * math.comb(70, 40 - x) / math.comb(100, 40)
        assert abs(counts.get(x, 0) - expected) <= 2  # evenly spaced numbers leave only rounding


def test_matrix_has_the_given_sums(spark):
    rows = [(p, n) for p, n in enumerate([0, 7, 1000, 13, 1, 250])]
    matrix = dict(communication_matrix(spark.createDataFrame(rows, "part bigint, n bigint"), 5).collect())
    assert {p: sum(cells) for p, cells in matrix.items()} == dict(rows)
    columns = [sum(cells[s] for cells in matrix.values()) for s in range(5)]
    assert sum(columns) == 1271 and max(columns) - min(columns) <= 1
    assert all(c >= 0 for cells in matrix.values() for c in cells)


@pytest.mark.parametrize("rows", [0, 1, 3, 5000])
def test_shards_are_exact_and_gapless(spark, rows):
    docs = spark.range(rows, numPartitions=7).selectExpr("id % 4000 AS doc_id", "nullif('', '') AS text", "9 AS shard", "1 AS u")
    got = shuffle_into_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i % 4000 for i in range(rows))
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 100)], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    assert got["b"] == 30 and got["c"] == 30 and got[None] == pytest.approx(300)
    assert sum(got.values()) == pytest.approx(1120)


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2900 THEN 'small' END AS source", "id % 50 AS n", "7 AS target"
    )
    runs = [mix_sources(docs, F.lit(1.0), F.col("n"), seed=3).collect() for _ in range(2)]
    first, second = ({r["doc_id"]: r["times"] for r in run} for run in runs)
    assert first == second and set(first.values()) <= {0, 1, 2, 3}
    for source in ("hot", "small", None):
        of = [r for r in runs[0] if r["source"] == source]
        assert abs(sum(r["size"] * r["times"] for r in of) - of[0]["target"]) <= 25


def test_sampling_prefers_heavy_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id < 2000, 'a', 'b') AS source", "id % 2 AS good")
    mixed = mix_sources(docs, F.when(F.col("good") == 1, 1.0).otherwise(0.1), F.lit(1)).where("source = 'a'")
    taken = {r["good"]: r["n"] for r in mixed.groupBy("good").agg(F.sum("times").alias("n")).collect()}
    assert taken[1] > 2 * taken[0]


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (None, "", 0), (2, "", -5), (2, "", 4), (2, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n int")
    got = mix_sources(docs, F.lit(None).cast("double"), F.col("n")).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 0, 4, 4]
    assert sum(r["size"] * r["times"] for r in got) == 8
    assert mix_sources(docs.where("false"), F.lit(1.0), F.col("n")).count() == 0
