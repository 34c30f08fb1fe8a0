"""Shared lines, whitening and repetitions against plain versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlsift.llm.line_frequency import judge_lines, without_shared_lines
from crawlsift.llm.repetitions import repetition_report, without_repetitions
from crawlsift.llm.whitening import whitened

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "\n\n", "é", "a " * 30, "x" * 300_000, "# a\n# a\r\n# a\n"]


def _repetitive(rng):
    words = [f"w{rng.randrange(rng.choice([2, 3, 50]))}" for _ in range(rng.choice([1, 5, 30, 200, 700]))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(len(words)), 1 + rng.randrange(max(1, len(words) // 3))
        for i in range(start + period, min(len(words), start + rng.randrange(len(words)) + 1)):
            words[i] = words[i - period]
    return rng.choice(["", " "]) + rng.choice([" ", "\n ", "\t"]).join(words) + rng.choice(["", "\n"])


def _runs(words, shortest=24, periods=3):
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                if length >= max(shortest, periods * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_repetitions_equal_all_shifts(spark):
    rng = random.Random(4)
    rows = list(enumerate(ODD + [_repetitive(rng) for _ in range(150)]))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string").selectExpr("*", "1 AS r", "2 AS runs")
    got, total = without_repetitions(docs).collect(), 0
    assert len(got) == len(rows) + 3
    for r in got:
        words = re.findall(WORD, dict(rows)[r["doc_id"]] or "")
        runs = _runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r["n_words"] == len(words) and [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        total += len(runs)
    assert total > 30
    assert without_repetitions(docs.where("false")).count() == 0


def test_repetition_report_names_the_run_with_most_periods(spark):
    # Ten words three times, then one word thirty times, then a pair fifteen times.
    text = " ".join([f"a{i}" for i in range(10)] * 3 + ["b"] * 30 + ["c", "d"] * 15)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    one, none = sorted(repetition_report(docs).collect())
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (3, 30, 30, 1, 30_000)
    assert none["n_runs"] == 0 and none["start"] is None and none["exponent_milli"] is None and len(none["runs_sha256"]) == 64


def _plain_judgement(rows, most):
    holders = defaultdict(set)
    fold = lambda line: " ".join(re.findall(WORD, re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), line))))
    for _, host, text in rows:
        lines = [fold(x) for x in (text or "").split("\n")]
        for line in filter(None, lines):
            holders[host or "", line].add(tuple(filter(None, lines)))
    for i, host, text in rows:
        text = text or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        shared = sum(len(re.findall(WORD, x)) for x in lines if len(holders[host or "", fold(x)]) > most)
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        left = len(words) - shared
        counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
        yield (i, *counts, shared, failed, not failed and left >= 10 and 2 * left >= len(words))


def test_line_judgements_equal_plain_counts(spark):
    rng, rows = random.Random(8), []
    menu = ["Home | About | Contact us today", "Page 1 of 20", "Read more"]
    for i in range(300):
        own = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) for _ in range(rng.randrange(9))) for _ in range(rng.randrange(6))]
        lines = own + [re.sub(r"\d+", str(i), x) for x in menu if rng.random() < 0.5]
        rng.shuffle(lines)
        rows.append((i, rng.choice(["one", "one", "two", None]), rng.choice(["\n", "\r\n", " \n"]).join(lines)))
    rows += [(1000 + i, "one", t) for i, t in enumerate(ODD)] + [(2000 + i, "two", rows[0][2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").selectExpr("*", "1 AS host", "2 AS n_words", "3 AS lines")
    got = sorted(tuple(r) for r in judge_lines(docs, most=20).collect())
    assert got == sorted(_plain_judgement(rows, 20))
    assert 0 < sum(r[-1] for r in got) < len(got) and any(r[6] for r in got)
    assert judge_lines(docs.where("false")).count() == 0


def test_shared_lines_are_taken_out_and_the_rest_is_judged(spark):
    menu, phrase = "Home | Page {} | Contact", "one two three four five"
    own = lambda i: " ".join(f"{'ghijklmn'[i]}{c}y" for c in "abcdefghijkl")  # digits count as equal
    rows = [(i, "one", f"{menu.format(i)}\n\n{own(i)}\n") for i in range(8)]
    # Without the shared lines, more than a fifth of this text repeats itself; with them, less does.
    filler = [" ".join(f"{c}{k}" for k in "abcdefghijklmnopqrstuvwxyz") for c in "pq"]
    rows += [(10 + i, "two", "\n".join([*filler, own(i) * 4])) for i in range(5)]
    rows += [(20, "two", "\n".join([*filler, phrase, " ".join(f"z{k}" for k in "abcdefghijklmnopqrstuvwxyz"), phrase]))]
    # The same menu on another host is no shared line there.
    rows += [(30, "three", rows[0][2]), (31, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    rest = {r["doc_id"]: r["rest"] for r in without_shared_lines(docs, most=4).collect()}
    assert [rest[i] for i in range(8)] == [f"\n{own(i)}\n" for i in range(8)]
    assert rest[20] == "\n".join(rows[13][2].split("\n")[2:]) and rest[30] is None and rest[31] is None
    judged = {r["doc_id"]: r for r in judge_lines(docs, most=4, least_left=0.2).collect()}
    assert judged[0]["kept"] and judged[0]["shared_words"] == 6 and judged[30]["shared_words"] == 0
    assert not judged[20]["base_failed"] and not judged[20]["kept"]


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((400, 70)) * np.linspace(3, 0.5, 70)
    rows = [(i, list(map(float, v))) for i, v in enumerate(data)]
    # One vector makes up a third of all rows but counts once.
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [1.0, None] * 35), (2003, [float("nan")] * 70), (2004, [float("inf")] * 70), (2005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS id", "2 AS x")
    got = defaultdict(dict)
    for r in whitened(table).collect():
        got[r["component"]][r["vec_id"]] = r
    x = np.floor(64 * data)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(got) == list(range(1, 17)) and all(len(g) == 600 for g in got.values())
    for k, g in got.items():
        plain = (x - x.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        found = np.array([g[i]["whitened"] for i in range(400)])
        assert np.allclose(found * np.sign(found @ plain), plain, atol=1e-8) and g[1000]["whitened"] == g[0]["whitened"]
        assert g[0]["explained"] == pytest.approx(values[-k] / values.sum()) and g[0]["identity_error"] < 1e-9
        assert g[0]["n"] == 400 and g[7]["deviation"] == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[7], x.sum(axis=0)))


def test_whitening_without_variance_has_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whitened(table).count() == 0 and whitened(table.where("false")).count() == 0
    two = whitened(table.union(spark.createDataFrame([(3, [4.0, 2.0])], table.schema))).collect()
    assert [(r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in sorted(two)] == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
