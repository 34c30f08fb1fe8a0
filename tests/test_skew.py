"""A group of copies holding a large share of the rows: exact results, copies collapsed map-side.

The crawl below is made up for the test: one page delivered 600 times among 1,000 rows.
"""

import datetime as dt

from pyspark.sql import functions as F
from crawlsift.plans import search as sp
from crawlsift.plans import words as wp
from crawlsift.streaming import crawl as sc

T0 = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
SCHEMA = (
    "fetch_id bigint, path string, host string, fetched_at timestamp, ingested_at timestamp, "
    "http_status int, content binary"
)
ROOT = "hdfs://crawlfs.invalid/crawl/20261103/batch-1/"


def skewed_crawl(spark):
    hot = (1, ROOT + "hot.test/1.txt", "hot.test", T0, T0, 200, bytearray(b"http://hot.test/\nthe news\nthe end\n"))
    rows = [hot] * 600
    for i in range(400):
        body = f"http://cold{i}.test/\nthe page {i}\n".encode()
        rows.append((1000 + i, f"{ROOT}cold{i}.test/{i}.txt", f"cold{i}.test", T0, T0, 200, bytearray(body)))
    return spark.createDataFrame(rows, SCHEMA).repartition(16)


def test_hot_copies_count_once(spark):
    crawl = skewed_crawl(spark)
    ranked = {r["link"]: r["score"] for r in sp.keyword_search(crawl, "the").collect()}
    assert len(ranked) == 401 and ranked["http://hot.test/"] == 2
    counts = {r["word"]: r["count"] for r in wp.word_count(crawl).collect()}
    assert counts["the"] == 2 + 400 and counts["news"] == 1


def test_copies_are_dropped_before_the_shuffle(spark):
    crawl = skewed_crawl(spark)
    plan = wp.word_count(crawl)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    plan = sp.search_results(crawl, "the")._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    n_after_partial = sp.file_hits(crawl, "the").count()
    assert n_after_partial == 401
    assert crawl.where(F.col("fetch_id") == 1).count() == 600


def test_standing_searches_sort_numbers_and_choose_only_for_shared_links(spark, monkeypatch):
    files = [("/a", "one", [(0, 5), (1, 1)]), ("/b", "one", [(0, 2)]), ("/c", "two", [(0, 3)]), ("/e", "", [(1, 4)])]
    files = spark.createDataFrame(files, "path string, link string, matches array<struct<kid int, hits bigint>>")
    sorted_rows, rank = [], sc.so.rank_results
    monkeypatch.setattr(sc.so, "rank_results", lambda rows, group: sorted_rows.append(rows) or rank(rows, group=group))
    found = sc._batch_ranked(files, spark.createDataFrame([(0, "end"), (1, "the")], "kid int, keyword string"))
    assert sorted(map(tuple, found.collect())) == [("end", 1, "two", 3), ("end", 2, "one", 2), ("the", 1, "", 4), ("the", 2, "one", 1)]
    assert sorted_rows[0].columns == ["kid", "link", "score"]
    single = sorted_rows[0]._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert "max_by" not in single.toString()
