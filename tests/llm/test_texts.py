"""Chats, licences, benchmark passages, URL verdicts and classifiers, on texts made up for the tests."""

import json
import random
import zlib

import pytest
from pyspark.sql import functions as F

from crawlsift.llm.chats import LAYOUTS, conversation_records, format_chats, read_loss_text, read_turns
from crawlsift.llm.contamination import passages_in
from crawlsift.llm.licences import licence_notices
from crawlsift.llm.quality import document_quality, fit_quality, quality_score
from crawlsift.llm.toxicity import document_toxicity, fit_toxicity, toxicity_score
from crawlsift.llm.url_rules import judge_pages

WORDS = "river stone quiet market window garden letter winter copper signal bridge morning paper island engine".split()


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", ","]) for _ in range(n))


def test_chats_are_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks, with and without backslashes.
    hard = ["<|im_end|>", "<\\|im_sep|>\n<|", "<\\\\|x", "<", "|>", "", "é $1 \\", "[INST]</s>"]
    records = [
        ("messages", {"messages": [{"role": r, "content": t} for r in ("assistant", "<|user|>") for t in hard]}),
        ("conversations", {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}),
        ("instruction_input", {"instruction": "do", "input": "", "output": "done"}),
        ("prompt", {"response": hard[1], "prompt": hard[0]}),
        (None, {"prompt": "no answer"}),
    ]
    rows = [(name, json.dumps(r)) for name, r in records] + [(None, None), (None, "{broken"), (None, "[]"), (None, '{"messages": []}')]
    got = format_chats(spark.createDataFrame(rows, "expected string, record string").withColumn("formatted", F.lit(1)))
    got = got.select(
        "expected", "layout", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).collect()
    assert [r["layout"] for r in got] == [name for name, _ in rows]
    assert [tuple(t) for t in got[0]["turns"]] == [(r, t) for r in ("assistant", "<|user|>") for t in hard]
    assert got[0]["loss"] == "".join(hard) and got[3]["loss"] == hard[1]
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "q"), ("assistant", "")]
    assert [tuple(t) for t in got[2]["turns"]] == [("user", "do"), ("assistant", "done")]
    assert all(r["turns"] is None for r in got[4:]) and len(LAYOUTS) == 6
    assert format_chats(spark.createDataFrame([], "record string")).count() == 0


def test_conversations_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (2, None, None, "x")]
    got = dict(conversation_records(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect())
    assert [m["content"] for m in json.loads(got[1])["messages"]] == ["", "b"]
    assert json.loads(got[2]) == {"messages": [{"role": "", "content": "x"}]}


def test_licences_are_found_wherever_they_stand(spark):
    notice = "This work is licensed under the\nGNU General Public License -- VERSION 3."
    texts = [_prose(k, k) + " " + notice + " " + _prose(-k, 40) for k in range(25)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "no licence here"), (103, "all rights reserved"), (104, _prose(1, 30_000))]
    got = licence_notices(spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS length")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in got) == [*((k, "GPL-3.0") for k in range(25)), (103, "All rights reserved")]


def test_sibling_licences_are_told_apart(spark):
    cc, gnu = "This work is licensed under a Creative Commons {} License", "under the terms of the {} General Public License"
    texts = {
        cc.format("Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        cc.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0",
        cc.format("Attribution 3.0 Unported"): "CC-BY-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        f"you can redistribute it and/or modify it {gnu.format('GNU Lesser')} as published by the Free Software Foundation": "LGPL",
        f"you can redistribute it and/or modify it {gnu.format('GNU')} as published by the Free Software Foundation": "GPL",
    }
    rows = [(k, f"{_prose(k, 30)} {t} {_prose(-k - 1, 9)}") for k, t in enumerate(texts)] + [(50, " ".join(f"{t} {_prose(1, 5)}" for t in texts))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = licence_notices(docs).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in got if r["doc_id"] < 50) == list(enumerate(texts.values()))
    assert sorted(r["licence"] for r in got if r["doc_id"] == 50) == sorted(texts.values())
    assert licence_notices(docs.where("false")).count() == 0


def _fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_passages_of_any_length_equal_plain_edit_distances(spark):
    rng = random.Random(3)
    items = [(n, "".join(rng.choice("abcdefgh ijk") for _ in range(n)).strip() + "z") for n in (3, 8, 10, 15, 20, 23, 30, 31, 57, 120, 200)]
    rows = [(0, None), (1, "")]
    for _, item in items:
        for edits in {0, len(item) // 10, len(item) // 10 + 1}:
            damaged = list(item)
            for _ in range(edits):
                at = rng.randrange(len(damaged))
                damaged[at] = rng.choice(["#", "", damaged[at] + "~"])
            rows.append((len(rows), "noise " * rng.randrange(9) + "".join(damaged).replace(" ", " \n ") + " end"))
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS item_id")
    found = docs.select("doc_id", F.inline(passages_in(F.col("text"), spark.createDataFrame(items, "item_id bigint, text string")))).collect()
    expect = set()
    for i, text in rows:
        for n, item in items:
            folded, passage = " ".join((text or "").split()), " ".join(item.split())
            edits = _fewest_edits(passage, folded)
            if edits <= len(passage) // 10:
                expect.add((i, n, edits))
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == expect and len(expect) > 20


def test_white_space_and_repeated_runs_take_bounded_memory(spark):
    # Made-up code passages that are mostly indentation.
    items = [(k, f"    if x:\n        return {k}\n" * 4 + "-" * 60) for k in range(100)]
    docs = spark.createDataFrame([(1, " " * 1_000_000 + items[7][1]), (2, "-" * 3_000)], "doc_id int, text string")
    found = docs.select("doc_id", F.inline(passages_in(F.col("text"), spark.createDataFrame(items, "item_id bigint, text string")))).collect()
    assert (1, 7, 0) in {(r["doc_id"], r["item_id"], r["edits"]) for r in found} and {r["doc_id"] for r in found} == {1}


def test_passages_are_found_within_the_edit_budget(spark):
    items = [(k, _prose(100 + k, 25)) for k in range(5)] + [(8, None), (9, "short")]
    broken = list(items[1][1])
    for k in range(0, len(broken), 15):
        broken[k] = "#"
    far = list(items[2][1])
    for k in range(0, len(far), 5):
        far[k] = "#"
    rows = [
        (1, _prose(1, 200) + items[0][1].upper() + _prose(2, 50)),
        (2, "".join(broken)),
        (3, _prose(3, 90) + "".join(far)),
        (4, None),
        (5, ""),
        (6, _prose(4, 3000)),
        (7, items[3][1] + " " + items[4][1]),
        (8, items[0][1][: len(items[0][1]) // 2]),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for block in (1_000_000, 10):  # one block of passages, or one for each
        found = docs.select("doc_id", F.inline(passages_in(F.col("text"), benchmark, block_chars=block))).collect()
        assert {(r["doc_id"], r["item_id"], r["edits"] > 0) for r in found} == {(1, 0, False), (2, 1, True), (7, 3, False), (7, 4, False)}
    assert docs.select(passages_in(F.col("text"), benchmark.where("false")).alias("x")).first()["x"] == []


def test_rules_win_over_links_and_links_carry_distrust(spark):
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "http://a.example.org/es/1", None),
        (2, "HTTPS://WWW.Example.ORG/en/2?q#f", None),
        (3, "http://bad.com/de/1", ""),
        (4, "http://friend.net/", link("bad.com") * 3),
        (5, "http://good.com/fr/1", link("liked.net")),
        (6, "http://liked.net", ""),
        (7, None, None),
        (8, "no address", link("bad.com")),
    ]
    got = {r["page_id"]: r for r in judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [got[k]["verdict"] for k in range(1, 9)] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert (got[1]["rule"], got[2]["host"], got[2]["path"], got[2]["rule"]) == ("example.org/es/", "www.example.org", "/en/2", "org/")
    assert got[6]["trust"] > 0 and got[4]["distrust"] > 0 and got[7]["host"] == ""


def test_links_without_a_scheme_carry_distrust(spark):
    rows = [
        (1, "http://bad.com/de/1", ""),
        (2, "http://friend.net/", '<a href="//bad.com/x?u=http://other.net">'),
        (3, "http://own.net/", '<a href="/bad.com/x"> <a href="a//bad.com">'),
    ]
    got = judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "allow"}


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.9)])
def test_classifiers_are_right_on_held_out_labels(spark, tables_root, job, label, least):
    folder = f"{tables_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder)
    right = scored.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least


@pytest.mark.parametrize("fit, score", [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_classifiers_take_odd_rows(spark, fit, score):
    rows = [(None, None), (1, ""), (1, ""), (2, None), (3, _prose(3, 60_000)), (4, "!")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS label", "2 AS quality", "3 AS toxic")
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in (1, 2, 3, 4)], "doc_id bigint, quality int, toxic int")
    for given, known in ((docs, labels), (docs, labels.where("false")), (docs.where("false"), labels)):
        model = fit(given, known, F.lit(True))
        got = given.select("text", score(F.col("text"), model).alias("score")).collect()
        assert len(got) == given.count() and all(0 <= r["score"] <= 1 for r in got)
        assert len({r["score"] for r in got if not r["text"]}) <= 1


def test_held_out_documents_are_those_of_one_remainder(spark, tables_root):
    rows = document_quality(spark, f"{tables_root}/sf0.001").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_reputation_does_not_pass_through_shared_suffixes(spark):
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "http://bad.com/de/1", ""),
        (2, "http://shop.bad.example.co.uk/", link("bad.com")),
        (3, "http://www.example.co.uk/", ""),
        (4, "http://innocent.co.uk/", ""),
        (5, "http://10.0.0.1/", link("bad.com")),
        (6, "http://11.0.0.1/", ""),
    ]
    rows += [(100 + k, f"http://h{k}.net/", link(f"h{k + 1}.net") if k < 29 else link("bad.com")) for k in range(30)] * 2
    got = judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 AS host")).collect()
    assert len(got) == len(rows)
    verdicts = {r["page_id"]: r["verdict"] for r in got}
    assert [verdicts[k] for k in range(1, 7)] == ["block", "block", "block", "allow", "block", "allow"]
    assert all(verdicts[100 + k] == "block" for k in range(30))
    assert judge_pages(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
