"""The index of three-character sequences and spelling suggestions against plain-Python versions."""

import os

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from crawlsift import tables
from crawlsift.plans import spelling


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def _edits(a, b):
    """0 or 1 if the words are that many edits apart, else None."""
    if a == b:
        return 0
    cuts = {b[:k] + b[k + 1 :] for k in range(len(b))}
    if a in cuts or b in {a[:k] + a[k + 1 :] for k in range(len(a))}:
        return 1
    differ = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and sorted(a[k] for k in differ) == sorted(b[k] for k in differ)
    return 1 if len(differ) == 1 or swapped else None


def _suggestions(asked, counts):
    unknown = {w for w in asked if not any(w in c for c in counts)}
    near = {(w, c): _edits(w.lower(), c.lower()) for w in unknown for c in counts if abs(len(w) - len(c)) <= 2}
    return {(w, c, e, counts[c]) for (w, c), e in near.items() if e is not None}


def test_suggestions_are_all_words_one_edit_away(spark):
    # Made-up words: all of up to four letters over a small alphabet, and some odd ones.
    short = [""]
    for _ in range(4):
        short += [w + c for w in short for c in "abé" if len(w) == len(short[-1])]
    words = sorted({w for k, w in enumerate(short) if w and k % 3 == 0} | {"Straße", "marKet", "😀x", "windows", "x" * 3000 + "y"})
    asked = sorted(set(short) - {""} | {"strase", "MARKET", "mraket", "markte", "x😀", "x😁", "widnows", "idnwows", "x" * 3001, "\\Q", "a.b"})
    counts = {w: k + 1 for k, w in enumerate(words)}
    terms = spark.createDataFrame([(w,) for w in [*asked, *asked, None, "", " "]], "keyword string")
    got = spelling.spelling_suggestions(terms, spark.createDataFrame(list(counts.items()), "word string, count bigint"))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == _suggestions(asked, counts) and len(rows) == len(set(rows)) > 50
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[2], -r[3], r[1].encode()))


def test_suggestions_for_submitted_searches(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    counts = bf.word_count(bf.files(bf.load(f"{folder}/crawl_pages.parquet")))
    asked = {w for t in bf.load(f"{folder}/search_terms.parquet") for w in bf.tokens(t["keyword"] or "")}
    got = tables.spelling_suggestions(spark, folder).collect()
    assert {tuple(r) for r in got} == _suggestions(asked, counts)
    none = spelling.spelling_suggestions(tables.table(spark, folder, "search_terms").where(F.lit(False)), spark.createDataFrame([], "word string, count bigint"))
    assert none.collect() == []
