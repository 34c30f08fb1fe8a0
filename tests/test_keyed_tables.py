"""Tables that batches change in part, compared with a dict. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from crawlsift.streaming.keyed import SLOTS, KeyedTable

SCHEMA = "k int, n int, name string"


def _rows(spark, changed):
    return spark.createDataFrame([(k, n, None if n == 2 else str(n)) for k, n in changed.items()], SCHEMA)


def _found(table, spark, root, **before):
    return {r["k"]: r["n"] for r in table.read(spark, root, **before).collect()}


def test_changes_add_up_to_the_newest_rows(spark, tmp_path):
    root, rng = str(tmp_path / "t"), random.Random(5)
    table = KeyedTable(SCHEMA, ["k"], keep="n > 0")
    assert _found(table, spark, root) == {}
    want, states = {}, {}
    for version in range(0, 48, 2):  # batch numbers may have gaps
        changed = {rng.randrange(150): rng.randrange(4) for _ in range(0 if version == 10 else 15)}
        table.write(_rows(spark, changed), root, version)
        want = {k: n for k, n in (want | changed).items() if n > 0}
        states[version] = want
        if version % 12 == 0:
            assert _found(table, spark, root) == want
    assert _found(table, spark, root) == want
    assert _found(table, spark, root, before=41) == states[40]

    slot = F.pmod(F.xxhash64("k"), F.lit(SLOTS))
    copies = spark.read.parquet(root).where("whole = 1").groupBy("v").agg(F.count_distinct(slot).alias("slots"))
    assert {r["slots"] for r in copies.collect()} == {1}


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    root = tmp_path / "t"
    table = KeyedTable(SCHEMA, ["k"])
    for version in range(3):
        table.write(_rows(spark, {version: 1, 9: version}), str(root), version)
    before = _found(table, spark, str(root))
    (root / "v=2" / "_SUCCESS").unlink()  # as if the batch had been stopped while it was written
    assert _found(table, spark, str(root)) == {0: 1, 1: 1, 9: 1}
    table.write(_rows(spark, {2: 1, 9: 2}), str(root), 2)
    assert _found(table, spark, str(root)) == before == {0: 1, 1: 1, 2: 1, 9: 2}


def test_rows_may_arrive_out_of_order(spark, tmp_path):
    root = str(tmp_path / "t")
    table = KeyedTable(SCHEMA, ["k"], order=["n", "name"])
    for version, n in enumerate([5, 7, 6]):
        table.write(_rows(spark, {1: n}), root, version)
    assert _found(table, spark, root) == {1: 7}
