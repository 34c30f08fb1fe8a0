"""The stages from raw documents to training shards, one by one and together. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run

WORDS = "river stone quiet market window garden letter winter copper signal bridge morning paper island engine".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"
# Names that the stages' own columns might take.
CLASHING = ["1 AS id", "2 AS times", "3 AS size", "4 AS key", "5 AS s", "6 AS target", "7 AS kept", "8 AS row", "9 AS passes"]


def _prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", ","]) for _ in range(n))


def _junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["$$$", "0000", "!!!", "www"]) for _ in range(120))


def _write(spark, folder, labels, passages):
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(passages, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_together(spark, tmp_path):
    texts = {k: _prose(k) for k in range(60)} | {k: _junk(k) for k in range(100, 160)}
    passage = _prose(900, 40)
    copied = {200 + k: texts[k] + " once more" for k in range(5)}
    leaked = {300 + k: f"{_prose(300 + k)} {passage} {_prose(400 + k)}" for k in range(5)}
    rows = [(k, text, "en", "web", len(text)) for k, text in (texts | copied | leaked).items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    _write(spark, tmp_path, [(k, int(k < 100), 0) for k in texts], [(1, passage)])

    got = run(spark, str(tmp_path)).collect()
    # A single source is its own target, so the mix takes every remaining document once.
    assert sorted(r["doc_id"] for r in got) == list(range(60))
    assert all(r["text"] == texts[r["doc_id"]] for r in got)
    sizes = Counter(r["shard"] for r in got)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_takes_odd_rows(spark, tmp_path, name, stage):
    _write(spark, tmp_path, [], [(1, None), (2, ""), (None, _prose(7, 40))])
    rows = [
        (None, None, None, None, None),
        (1, "", "en", "a", 0),
        (2, "a b", None, "a", 3),
        (2, "a b", None, "a", 3),
        (3, _prose(3, 60_000), "en", None, None),
        (4, None, "en", "b", -1),
        (5, _prose(5), "en", "b", 1),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", *CLASHING)
    result = stage(spark, docs, str(tmp_path))
    got = Counter(tuple(r) for r in result.select(docs.columns).collect())
    given = Counter(tuple(r) for r in docs.collect())
    if name == "mixing":
        assert got.keys() <= given.keys() and all(n <= 3 * given[row] for row, n in got.items())
    else:  # without labels, copies or passages, every row stays as it is
        assert got == given
    assert result.columns == docs.columns + (["shard", "slot"] if name == "sharding" else [])
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
