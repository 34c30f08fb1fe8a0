"""Folder trees are listed and read by the tasks, with the same rows as through Spark's own reader (made-up pages)."""

import bz2
import gzip
import os

import pytest

from crawlsift.plans import jobs
from crawlsift.sources import textfiles as tf
from crawlsift.sources import trees

PAGES = {
    "a.txt": b"\xef\xbb\xbfhttp://e.test/a\r\nspark\rspark\n\nx",
    "day=1/[b]{c}*+ %20\xc3\xa9.txt".encode("latin-1").decode(): b"http://e.test/b\nspark##\xff\n",
    "sub/deep/er/c.txt.gz": gzip.compress(b"http://e.test/c\nspark\n"),
    "sub/d.txt.bz2": bz2.compress(b"http://e.test/d\nspark\n"),
    "sub/empty.txt": b"",
    "sub/.e.txt.tmp": b"http://e.test/e\nspark\n",
    "sub/f.txt._COPYING_": b"http://e.test/f\nspark\n",
    "_g/g.txt": b"http://e.test/g\nspark\n",
    "_g=1/g.txt": b"http://e.test/h\nspark\n",
}


@pytest.fixture
def tree(tmp_path):
    for name, data in PAGES.items():
        os.makedirs((tmp_path / "crawl" / name).parent, exist_ok=True)
        (tmp_path / "crawl" / name).write_bytes(data)
    return str(tmp_path / "crawl")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def in_driver(df, tree):
    """Names of the tree's files that the driver holds for a query."""
    return {os.path.basename(f) for f in df.inputFiles() if f"{tree}/" in f}


def read_by_spark(monkeypatch):
    monkeypatch.setattr(trees, "small_files", lambda spark, paths, **options: (None, [paths]))


def test_whole_files_are_not_listed_in_the_driver(spark, tree, monkeypatch):
    got = tf.whole_files(spark, tree)
    assert in_driver(got, tree) == {"d.txt.bz2"}
    found = rows_of(got)
    monkeypatch.setattr(trees, "SMALL_BYTES", 20)
    assert rows_of(tf.whole_files(spark, tree)) == found
    read_by_spark(monkeypatch)
    assert rows_of(tf.whole_files(spark, tree)) == found and len(found) == 5


@pytest.mark.parametrize("options", [{}, {"delimiter": "##"}, {"max_line_bytes": 7}, {"recursive": False}])
def test_lines_are_those_of_sparks_reader(spark, tree, monkeypatch, options):
    tree = tree if options.get("recursive", True) else f"{tree}/sub"
    got = tf.scan_lines(spark, tree, **options)
    assert in_driver(got, tree) <= {"d.txt.bz2"}
    found = rows_of(got)
    monkeypatch.setattr(trees, "SMALL_BYTES", 20)
    assert rows_of(tf.scan_lines(spark, tree, **options)) == found
    read_by_spark(monkeypatch)
    assert rows_of(tf.scan_lines(spark, tree, **options)) == found and found


def test_links_need_no_list_of_files_in_the_driver(spark, tree, monkeypatch):
    got = tf.scan_links(spark, tree)
    assert in_driver(got, tree) == {"d.txt.bz2"}
    found = rows_of(got)
    read_by_spark(monkeypatch)
    assert rows_of(tf.scan_links(spark, tree)) == found and len(found) == 5


@pytest.fixture
def left_to_spark(monkeypatch):
    """Names of the files that jobs leave to Spark's reader, and so to the driver."""
    names, small_files = [], trees.small_files

    def recorded(*args, **options):
        small, others = small_files(*args, **options)
        names.extend(os.path.basename(f) for f in others)
        return small, others

    monkeypatch.setattr(trees, "small_files", recorded)
    return names


def test_word_count_job_reads_small_files_in_tasks(spark, tree, tmp_path, left_to_spark):
    counts = {r["word"]: r["count"] for r in jobs.word_count_job(spark, tree, str(tmp_path / "counts")).collect()}
    assert counts["spark"] == 5 and left_to_spark == ["d.txt.bz2"]


def test_keyword_search_job_reads_small_files_in_tasks(spark, tree, tmp_path, left_to_spark):
    ranked = rows_of(jobs.keyword_search_job(spark, tree, str(tmp_path / "hits"), "spark"))
    assert [(link[-1], score) for _, link, score in ranked] == [("a", 2), ("b", 1), ("c", 1), ("d", 1), ("h", 1)]
    assert left_to_spark == ["d.txt.bz2"]
