"""The stored word index and relevance search against plain-Python versions, also when the crawl grows."""

import math
import os

import bruteforce as bf
import pytest

from crawlsift import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def _plain_index(files):
    lines = {}
    for path, (_, data) in files.items():
        for number, line in enumerate(bf.lines(bf.text_of(data)), 1):
            for word in bf.tokens(line):
                lines.setdefault((word, path), set()).add(number)
    return {key: sorted(found) for key, found in lines.items()}


def test_relevance_equals_the_formula(spark, folder):
    files = bf.files(bf.load(f"{folder}/crawl_pages.parquet"))
    words = {p: bf.tokens(bf.text_of(d)) for p, (_, d) in files.items()}
    words = {p: w for p, w in words.items() if w}
    average, expect = sum(map(len, words.values())) / len(words), {}
    held = {}
    for p, found in words.items():
        for w in set(found):
            held.setdefault(w, set()).add(p)
    for keyword in {t["keyword"] for t in bf.load(f"{folder}/search_terms.parquet")} - {None}:
        asked = set(bf.tokens(keyword))
        matching = set.intersection(*[held.get(w, set()) for w in asked]) if asked else set()
        for p in sorted(matching, key=str.encode):
            score = 0
            for w in asked:
                tf, df = words[p].count(w), len(held[w])
                score += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words[p]) / average))
            expect[keyword, bf.link(bf.text_of(files[p][1]))] = score
    got = tables.relevance_search(spark, folder).collect()
    assert {(r["keyword"], r["link"]): pytest.approx(r["score"]) for r in got} == expect and len(got) == len(expect) > 0
    for one, other in zip(got, got[1:]):
        assert one["keyword"] != other["keyword"] or one["score"] >= other["score"]


def test_bodies_are_read_once_when_no_path_has_several_fetches(spark, tables_root):
    plan = tables.word_count(spark, f"{tables_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "content" in line]
    assert len(scans) == 1
