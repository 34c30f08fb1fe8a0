"""Plan shape and invariance: where Python runs, where filters sit, partition counts."""

import os

import pytest

from crawlsift import tables
from crawlsift.plans import search as sp
from crawlsift.plans import words as wp
from crawlsift.sources.crawl import crawl_files


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_inputs(df) -> list[str]:
    """The input column lists of every Exchange in the formatted plan."""
    jvm = df.sparkSession._jvm
    text = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    out = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].endswith(" Exchange") and len(lines) > 1 and lines[1].startswith("Input"):
            out.append(lines[1])
    return out


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_search_runs_python_only_for_gunzip(spark, folder):
    plan = physical(sp.search_results(tables.crawl(spark, folder), "the"))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert plan.count("_gunzip") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, folder):
    plan = physical(sp.search_results(tables.crawl(spark, folder), "the"))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "IsNotNull(content)" in scan
    assert "ingested_at" not in scan and "http_status" not in scan and "host" not in scan


def test_search_shuffles_no_file_bodies(spark, folder):
    inputs = exchange_inputs(sp.search_results(tables.crawl(spark, folder), "the"))
    assert len(inputs) == 2
    assert not any("content" in i or "text" in i for i in inputs)


def test_word_count_combines_before_the_shuffle(spark, folder):
    plan = physical(wp.word_count(tables.crawl(spark, folder)))
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [wp.word_count, wp.page_word_counts, crawl_files])
def test_dropping_copies_shuffles_and_sorts_no_file_bodies(spark, folder, job):
    df = job(tables.crawl(spark, folder))
    assert not any("content" in i or "text" in i for i in exchange_inputs(df))
    assert "Window" not in physical(df) and "Sort " not in physical(df)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partition_count(spark, folder, partitions):
    crawl = tables.crawl(spark, folder)
    base = sorted(tuple(r) for r in sp.keyword_search(crawl, "tion").collect())
    words = sorted(tuple(r) for r in wp.word_count(crawl).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(tuple(r) for r in sp.keyword_search(crawl, "tion").collect()) == base
        assert sorted(tuple(r) for r in wp.word_count(crawl).collect()) == words
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
