"""Exact and near duplicates against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

from crawlsift.llm.components import connected_components
from crawlsift.llm.exact_duplicates import exact_duplicates
from crawlsift.llm.near_duplicates import near_duplicates

ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One two"), (6, "one  TWO"), (7, "x" * 200_000), (None, "one")]
SCHEMA = "doc_id bigint, text string"


def _sets(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def _components(rows, width, percent):
    sets, group = {i: _sets(t, width) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 9, 40, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000 + i, t) for i, t in ODD if i]
    for width, percent in ((3, 85), (5, 80)):
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == _components(rows, width, percent)
        assert all(r["n_shingles"] == len(_sets(dict(rows)[r["doc_id"]], width)) for r in got)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_within_a_family_just_below_the_threshold(spark):
    # All share a long passage and are 80% alike; every fifth one shares some more with the next and is 87% like it.
    passage, rows = " ".join(f"p{k}" for k in range(180)), []
    for i in range(400):
        own = [f"o{i}x{k}" for k in range(20)]
        if i % 5 == 1:
            own[:8] = [f"o{i - 1}x{k}" for k in range(8)]
        rows.append((i, f"{passage} {' '.join(own)}"))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - (i % 5 == 1) for i, _ in rows}


def test_near_duplicates_lose_no_link_of_all_pairs(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    sets = {r["doc_id"]: _sets(r["text"], 3) for r in docs.collect()}
    holders = {}
    for i, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(i)
    common = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, width=3, percent=85).collect()}
    lost = [(a, b) for a, b in links if got[a] != got[b]]
    assert len(links) > 100 and len(lost) <= 0.01 * len(links)
    assert len(set(got.values())) >= len(sets) - len(links)


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c")], SCHEMA).selectExpr("*", "1 AS n", "2 AS kept")
    got = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(1, 1, True), (1, 1, True), (None, None, True), (None, None, True)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_exact_duplicates_equal_plain_grouping(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a b", "ab", "a\tb ", "abc", "é", None, ""])) for i in range(10, 400)] + ODD
    # Many small partitions, so that runs are merged over several rounds.
    docs = spark.createDataFrame(rows, SCHEMA).repartition(40).selectExpr("*", "1 AS run", "2 AS digest")
    plain = [(i, t or "", re.sub(r"[\x20\x09-\x0D]", "", t or "")) for i, t in rows]
    got = {r["doc_id"]: r for r in exact_duplicates(docs).collect()}
    for i, _, p in plain:
        same = [(-len(t), j is None, j or 0) for j, t, q in plain if q == p]
        assert got[i]["keep_id"] == min(same)[2] and got[i]["group_size"] == len(same)
        assert got[i]["text_sha256"] == hashlib.sha256(p.encode()).hexdigest()
        assert got[i]["kept"] == (i == min(same)[2])
    assert exact_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, 100 + i) for i in range(1, 40)]
    got = dict(connected_components(spark.createDataFrame(path + star + [(7, 7)], "u bigint, v bigint")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}
