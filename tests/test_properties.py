"""Generated texts: the Spark line, record and token rules against plain Python."""

import bruteforce as bf
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.sources.lines import kept_lines_array

ALPHABET = ["a", "b", " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "é", "﻿", "#", "\U0001f600"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts)
def test_lines_tokens_and_links(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    got = df.select("i", tx.split_lines("text").alias("l"), tx.tokens("text").alias("w"), tx.first_line("text").alias("k"))
    for r in got.collect():
        t = batch[r["i"]]
        assert r["l"] == bf.lines(t)
        assert r["w"] == bf.tokens(t)
        assert r["k"] == bf.link(t)


@SETTINGS
@given(texts, st.sampled_from(["#", "##", "\n\n", "a\r", "é"]))
def test_records(spark, batch, delim):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    for r in df.select("i", tx.split_records("text", delim).alias("r")).collect():
        assert r["r"] == bf.records(batch[r["i"]], delim)


@SETTINGS
@given(st.lists(st.binary(max_size=30), min_size=1, max_size=40), st.integers(min_value=1, max_value=12))
def test_lines_under_limit_count_raw_bytes(spark, batch, limit):
    rows = [(i, bytearray(b)) for i, b in enumerate(batch)]
    df = spark.createDataFrame(rows, "i int, raw binary").withColumn("text", tx.utf8_text("raw"))
    for r in df.select("i", kept_lines_array(limit).alias("l")).collect():
        assert r["l"] == bf.kept_lines(batch[r["i"]], limit)


def test_tokens_never_empty(spark):
    df = spark.createDataFrame([("  \t\f\r\n ",), ("",)], "text string")
    assert df.select(F.size(tx.tokens("text"))).collect() == [(0,), (0,)]


stored_lines = st.lists(
    st.text(alphabet=["a", ":", "/", "-", "1", "9", "0", "\t", "\r", " ", "é"], max_size=24), min_size=1, max_size=80
)
