"""Byte-level reader, tokenizer, matcher and sink cases on rows and files built here.

The crawl rows below are made up for the tests: tiny pages with odd line ends,
byte-order marks, invalid UTF-8 and awkward names.
"""

import bz2
import datetime as dt
import gzip
import os
import zlib

import pytest
from pyspark.sql import functions as F

from crawlsift.operators import search as so
from crawlsift.operators import words as wo
from crawlsift.plans import jobs
from crawlsift.plans import search as sp
from crawlsift.plans import words as wp
from crawlsift.sources import lines as ln
from crawlsift.sources import textfiles as tf
from crawlsift.sources.crawl import crawl_files

BOM = b"\xef\xbb\xbf"
T0 = dt.datetime(2026, 11, 2, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "fetch_id bigint, path string, host string, fetched_at timestamp, ingested_at timestamp, "
    "http_status int, content binary"
)
ROOT = "hdfs://crawlfs.invalid/crawl/20261102/batch-1/e.test/"


def crawl_of(spark, files):
    rows = []
    for i, (name, content) in enumerate(files):
        data = None if content is None else bytearray(content)
        rows.append((i + 1, ROOT + name, "e.test", T0, T0, 200, data))
    return spark.createDataFrame(rows, SCHEMA)


def lines_of(spark, content):
    crawl = crawl_of(spark, [("a.txt", content)])
    return [r["line"] for r in ln.path_keyed_lines(crawl_files(crawl)).collect()]


@pytest.mark.parametrize(
    "content, expect",
    [
        (b"a\nb\r\nc\rd\n\ne\n", ["a", "b", "c", "d", "", "e"]),
        (b"a\nb", ["a", "b"]),
        (b"\n", [""]),
        (b"", []),
        (BOM + b"a\n" + BOM + b"b\n", ["a", "﻿b"]),
        (BOM, []),
        (b"a\xff b\n", ["a� b"]),
        (b"x\r\n\r\n", ["x", ""]),
        (b"x\n\n", ["x", ""]),
    ],
)
def test_line_rules(spark, content, expect):
    assert lines_of(spark, content) == expect


SMALL_CRAWL = [
    ("a.txt", b"http://e.test/a\nspark spark spark\nSpark\nsparkle\n"),
    ("b.txt", b"http://e.test/spark\nnothing\n"),
    ("c.txt", b"http://e.test/c\nnone\n"),
    ("d1.txt", b"http://e.test/d\nspark\nspark\nspark\n"),
    ("sub/d2.txt", b"http://e.test/d\nspark\n"),
    ("empty.txt", b""),
    ("_skip.txt", b"http://e.test/x\nspark\n"),
]
SMALL_REPORT = [(1, "http://e.test/a", 2), (2, "http://e.test/d", 1), (3, "http://e.test/spark", 1)]


def test_small_crawl_search(spark):
    crawl = crawl_of(spark, SMALL_CRAWL)
    got = sorted(tuple(r) for r in sp.keyword_search(crawl, "spark").collect())
    assert got == SMALL_REPORT
    report = sorted(tuple(r) for r in sp.search_report(crawl, "spark").collect())
    assert report == [(p, f"{lk} / {s}") for p, lk, s in SMALL_REPORT]
    counts = so.match_count(sp.search_results(crawl, "spark")).collect()[0]["match_count"]
    assert counts == 3


def test_path_bonus_fires_when_keyword_contains_path(spark):
    crawl = crawl_of(spark, [("p.txt", b"http://e.test/p\nx\n")])
    path = ROOT + "p.txt"
    got = [tuple(r) for r in sp.keyword_search(crawl, path + " extra").collect()]
    assert got == []
    got = [tuple(r) for r in sp.keyword_search(crawl, "").collect()]
    assert got == [(1, "http://e.test/p", 2)]
    crawl2 = crawl_of(spark, [("p.txt", b"http://e.test/p\n" + path.encode() + b"\n")])
    got = [tuple(r) for r in sp.keyword_search(crawl2, path).collect()]
    assert got == [(1, "http://e.test/p", 6)]


def test_latest_delivery_of_a_path_wins(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, ROOT + "a.txt", "e.test", T0, T0, 200, bytearray(b"http://e.test/old\nspark\nspark\n")),
        (1, ROOT + "a.txt", "e.test", T0, T0, 200, bytearray(b"http://e.test/old\nspark\nspark\n")),
        (2, ROOT + "a.txt", "e.test", later, later, 200, bytearray(b"http://e.test/new\nspark\n")),
    ]
    crawl = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in sp.keyword_search(crawl, "spark").collect()] == [(1, "http://e.test/new", 1)]
    assert {r["word"]: r["count"] for r in wp.word_count(crawl).collect()} == {"http://e.test/new": 1, "spark": 1}


@pytest.mark.parametrize(
    "keyword, lines, hits",
    [("a.c", ["abc"], 0), ("%", ["a%c"], 1), (None, ["x"], 0), ("", ["x", ""], 2), ("\\d", ["\\d1", "12"], 1)],
)
def test_literal_keyword(spark, keyword, lines, hits):
    content = ("http://e.test/k\n" + "\n".join(lines) + "\n").encode()
    crawl = crawl_of(spark, [("k.txt", content)])
    extra = 1 if keyword == "" else 0
    got = sp.file_hits(crawl, keyword).collect()
    assert (got[0]["hits"] if got else 0) == (hits + extra if hits else 0)


def test_tokens(spark):
    text = " a\tb\fc\x0bd e  The the, "
    df = spark.createDataFrame([(text,)], "text string")
    assert [r["word"] for r in wo.tokenize(df).collect()] == ["a", "b", "c\x0bd e", "The", "the,"]


def test_records_and_limits(spark):
    crawl = crawl_of(spark, [("r.txt", b"u\nx##y\nz####w##")])
    got = [r["record"] for r in ln.delimited_records(crawl_files(crawl), "##").collect()]
    assert got == ["u\nx", "y\nz", "", "w"]
    crawl = crawl_of(spark, [("l.txt", b"abc\nabcd\nabcde\nab\n")])
    got = [r["line"] for r in ln.lines_under_limit(crawl_files(crawl, keep_bytes=True), 5).collect()]
    assert got == ["abc", "ab"]
    crawl = crawl_of(spark, [("l.txt", "é\néé\nx\n".encode())])
    got = [r["line"] for r in ln.lines_under_limit(crawl_files(crawl, keep_bytes=True), 5).collect()]
    assert got == ["é", "x"]
    crawl = crawl_of(spark, [("l.txt", b"ab\xff\r\nabcd\nxy")])
    got = [r["line"] for r in ln.lines_under_limit(crawl_files(crawl, keep_bytes=True), 5).collect()]
    assert got == ["xy"]
    got = [r["line"] for r in ln.lines_under_limit(crawl_files(crawl, keep_bytes=True), 6).collect()]
    assert got == ["ab�", "abcd", "xy"]


def write_tree(root, files):
    for name, data in files:
        p = os.path.join(root, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)


def test_file_reader(spark, tmp_path):
    root = str(tmp_path / "tree")
    write_tree(
        root,
        [
            ("a.txt", b"a\nb\r\nc\rd\n\ne\n"),
            ("g.txt.gz", gzip.compress(b"a\nb\n")),
            ("b.txt.bz2", bz2.compress(b"a\nb\n")),
            ("d.txt.deflate", zlib.compress(b"a\nb\n")),
            ("bom.txt", BOM + b"a\n" + BOM + b"b\n"),
            ("onlybom.txt", BOM),
            ("sub/sp ace+%é.txt".encode().decode(), b"x\n"),
            ("bad.txt", b"a\xff b\n"),
            ("_hidden.txt", b"no\n"),
            (".hidden.txt", b"no\n"),
        ],
    )
    rows = tf.scan_lines(spark, root).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"].rsplit("/", 1)[1], []).append(r["line"])
    assert by_file["a.txt"] == ["a", "b", "c", "d", "", "e"]
    for name in ["g.txt.gz", "b.txt.bz2", "d.txt.deflate"]:
        assert by_file[name] == ["a", "b"]
    assert by_file["bom.txt"] == ["a", "﻿b"]
    assert "onlybom.txt" not in by_file
    assert by_file["sp ace+%é.txt"] == ["x"]
    assert any(r["path"].endswith("/sub/sp ace+%é.txt") for r in rows)
    assert by_file["bad.txt"] == ["a� b"]
    assert "_hidden.txt" not in by_file and ".hidden.txt" not in by_file


def test_file_reader_delimiter_and_limit(spark, tmp_path):
    root = str(tmp_path / "tree")
    write_tree(root, [("r.txt", b"u\nx##y\nz####w##"), ("l.txt", b"a\n" + b"L" * 300 + b"\nb\n")])
    recs = sorted(r["line"] for r in tf.scan_lines(spark, f"{root}/r.txt", delimiter="##").collect())
    assert recs == sorted(["u\nx", "y\nz", "", "w"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = [r["line"] for r in tf.scan_lines(spark, f"{root}/l.txt", max_line_bytes=10).collect()]
        links = tf.scan_links(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == ["a", "b"]
    assert sorted((r["path"].rsplit("/", 1)[1], r["link"]) for r in links) == [("l.txt", "a"), ("r.txt", "u")]


def test_keyword_search_job_small_tree(spark, tmp_path):
    root = str(tmp_path / "crawl")
    write_tree(root, SMALL_CRAWL)
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in jobs.keyword_search_job(spark, root, out, "spark").collect())
    assert got == SMALL_REPORT
    stored = [r["value"] for r in spark.read.text(out).collect()]
    paths = [s.rsplit(":::///", 1)[0] for s in stored]
    assert paths == sorted(paths, key=str.encode) and len(paths) == 4
    # The job replaces its earlier output.
    got = sorted(tuple(r) for r in jobs.keyword_search_job(spark, root, out, "nothing").collect())
    assert got == [(1, "http://e.test/spark", 1)]


def test_word_count_job_small_tree(spark, tmp_path):
    root = str(tmp_path / "crawl")
    write_tree(root, [("a.txt", b"b Z a\n\xc3\xa9 \xef\xbd\x9e \xf0\x9f\x98\x80 a\n")])
    out = str(tmp_path / "counts")
    got = {r["word"]: r["count"] for r in jobs.word_count_job(spark, root, out, single_file=True).collect()}
    assert got == {"a": 2, "b": 1, "Z": 1, "é": 1, "～": 1, "\U0001f600": 1}
    stored = [r["value"].split("\t")[0] for r in spark.read.text(out).collect()]
    assert stored == ["Z", "a", "b", "é", "～", "\U0001f600"]


def test_overlap_guard(spark, tmp_path):
    root = str(tmp_path / "in")
    write_tree(root, [("a.txt", b"x\n")])
    for out in [root, str(tmp_path), root + "/sub"]:
        with pytest.raises(ValueError):
            jobs.word_count_job(spark, root, out)
    assert os.path.exists(os.path.join(root, "a.txt"))


def test_word_count_sums_to_tokens(spark):
    crawl = crawl_of(spark, SMALL_CRAWL)
    counts = wp.word_count(crawl)
    total = counts.agg(F.sum("count")).collect()[0][0]
    n_tokens = wo.tokenize(crawl_files(crawl)).count()
    assert total == n_tokens


def test_keyword_search_job_with_records_and_limit(spark, tmp_path):
    root = str(tmp_path / "crawl")
    write_tree(
        root,
        [
            ("a.txt", b"http://e.test/a\nspark one##spark two##none"),
            ("b.txt", b"http://e.test/b\n" + b"spark " * 40 + b"\nspark\n"),
        ],
    )
    got = sorted(tuple(r) for r in jobs.keyword_search_job(spark, root, str(tmp_path / "o1"), "spark", delimiter="##").collect())
    # Records: a.txt has two matching records; b.txt is one record. Links are first lines.
    assert got == [(1, "http://e.test/a", 2), (2, "http://e.test/b", 1)]
    got = sorted(
        tuple(r) for r in jobs.keyword_search_job(spark, root, str(tmp_path / "o2"), "spark", max_line_bytes=20).collect()
    )
    # Lines of 20 bytes or more (with their line end) are dropped: a.txt's
    # 26-byte second line and b.txt's 240-byte line; b.txt keeps "spark".
    assert got == [(1, "http://e.test/b", 1)]
