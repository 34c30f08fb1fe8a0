"""Uniform shuffle of a table into shards of equal row counts.

In a uniformly random order, how many rows of each input partition fall into each
shard follows a hypergeometric law. Those counts, the communication matrix, are
drawn first. Each partition is then permuted on its own and cut by its row of the
matrix, rows go to their shards, and each shard is permuted again. So every row
moves once, every shard gets its exact size, and every order is equally likely.

The matrix is drawn by halving: all partitions together fill every shard to its
size; a draw decides how much of each shard the first half of the partitions gets,
and each half is divided further in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.session import stored

_MAX_PARTITIONS = 32_768
_ROW_BITS = 33  # monotonically_increasing_id has the partition above these bits
_BUCKET_ROWS = 1_000


def _uniform(*of: Column | str) -> Column:
    """A number in (0, 1) that only depends on the arguments."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 11).cast("double") + 0.5) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows, taken from ``total``, are among the ``marked``; ``u`` is uniform in (0, 1).

    Inverts the distribution from its mode outwards, where 12 standard deviations
    hold all of it that double precision can tell.
    """
    total, marked, drawn = (x.cast("double") for x in (total, marked, drawn))
    lowest, highest = F.greatest(F.lit(0.0), drawn + marked - total), F.least(drawn, marked)
    given = F.struct(
        total.alias("t"), marked.alias("k"), drawn.alias("n"), lowest.alias("lo"), highest.alias("hi"),
        F.least(highest, F.greatest(lowest, F.floor((drawn + 1) * (marked + 1) / (total + 2)))).cast("double").alias("mode"),
        F.least(
            highest - lowest,
            F.ceil(12 * F.sqrt(drawn * marked / total * (1 - marked / total) * (1 - drawn / total) + 1)) + 12,
        ).cast("int").alias("reach"),
        u.alias("u"),
    )

    def invert(g: Column) -> Column:
        t, k, n = g["t"], g["k"], g["n"]

        def up(x: Column) -> Column:  # P(x + 1) / P(x)
            return (k - x) * (n - x) / ((x + 1) * (t - k - n + x + 1))

        def walk(s: Column, i: Column, target: Column) -> Column:
            above, below = g["mode"] + i, g["mode"] - i
            high = F.when(above <= g["hi"], s["high"] * up(above - 1)).otherwise(0.0)
            low = F.when(below >= g["lo"], s["low"] / up(below)).otherwise(0.0)
            chosen = (
                F.when(s["x"] >= 0, s["x"])
                .when(s["sum"] + high >= target, above)
                .when(s["sum"] + high + low >= target, below)
                .otherwise(-1.0)
            )
            return F.struct(
                high.alias("high"), low.alias("low"), (s["sum"] + high + low).alias("sum"), chosen.alias("x")
            )

        def walked(target: Column) -> Column:
            start = F.struct(
                F.lit(1.0).alias("high"), F.lit(1.0).alias("low"), F.lit(1.0).alias("sum"),
                F.when(target <= 1, g["mode"]).otherwise(-1.0).alias("x"),
            )
            steps = F.when(g["reach"] > 0, F.sequence(F.lit(1), g["reach"])).otherwise(F.array().cast("array<int>"))
            return F.aggregate(steps, start, lambda s, i: walk(s, i, target))

        whole = walked(F.lit(float("inf")))["sum"]
        found = F.transform(F.array(whole), lambda w: walked(g["u"] * w)["x"])[0]
        return F.when(found < 0, g["mode"]).otherwise(found)

    return F.when(total <= 0, F.lit(0)).otherwise(F.transform(F.array(given), invert)[0]).cast("bigint")


def _first_half(room: Column, rows: Column, seed: Column) -> Column:
    """How much of each shard's ``room`` the first ``rows`` rows fill."""
    start = F.struct(
        F.array().cast("array<bigint>").alias("got"),
        rows.cast("bigint").alias("left"),
        F.aggregate(room, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total"),
    )

    def deal(s: Column, x: Column) -> Column:
        taken = hypergeometric(s["total"], x, s["left"], _uniform(seed, F.size(s["got"])))
        return F.transform(
            F.array(taken),
            lambda n: F.struct(
                F.concat(s["got"], F.array(n)).alias("got"), (s["left"] - n).alias("left"), (s["total"] - x).alias("total")
            ),
        )[0]

    return F.aggregate(room, start, deal)["got"]


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Draw for each row of ``counts`` (part, n) how many of its rows each shard gets: (part, cells).

    Rows of the matrix add up to ``n``; its columns to shard sizes at most one apart.
    """
    total = F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["n"])
    nodes = counts.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts")).select(
        "parts",
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda s: F.floor(total / shards).cast("bigint") + (s < total % shards).cast("bigint"),
        ).alias("room"),
    )
    parts = counts.count()
    for _ in range(max(0, parts - 1).bit_length()):
        half = F.ceil(F.size("parts") / 2).cast("int")
        rows = F.aggregate(F.slice("parts", 1, half), F.lit(0).cast("bigint"), lambda a, p: a + p["n"])
        # Two steps with a table between them: one draw serves both halves.
        drawn = stored(
            nodes.withColumn("first", _first_half(F.col("room"), rows, F.xxhash64(F.lit(seed), F.to_json("parts"))))
        )
        rest = F.zip_with("room", "first", lambda r, f: r - f)
        nodes = drawn.select(
            F.inline(
                F.array(
                    F.struct(F.slice("parts", 1, half).alias("parts"), F.col("first").alias("room")),
                    F.struct(F.slice("parts", half + 1, F.size("parts")).alias("parts"), rest.alias("room")),
                )
            )
        ).where(F.size("parts") > 0)
    return nodes.where(F.size("parts") > 0).select(F.col("parts")[0]["part"].alias("part"), F.col("room").alias("cells"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows of ``docs`` into ``shards`` in a uniformly random order.

    Returns the rows with ``shard`` (0 to ``shards`` - 1; row counts at most one
    apart) and ``slot`` (the place in the shard, from 0 without gaps); columns of
    those names are replaced. Nulls, empty texts and repeated rows are rows like
    any other. The same files, settings and seed give the same shards.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    values = [F.col(f"`{c}`") for c in columns]
    packed = docs.coalesce(_MAX_PARTITIONS).select(F.struct(*values).alias("row"))
    # Sorted by a random number in each partition, so the generated ids number a local permutation.
    permuted = stored(
        packed.withColumn("order", F.rand(seed))
        .sortWithinPartitions("order")
        .select("row", F.monotonically_increasing_id().alias("id"))
    )
    part = F.shiftright("id", _ROW_BITS)
    counts = stored(permuted.groupBy(part.alias("part")).agg(F.count("*").alias("n")))
    ends = F.transform(
        "cells", lambda _, i: F.aggregate(F.slice("cells", 1, i + 1), F.lit(0).cast("bigint"), lambda a, n: a + n)
    )
    matrix = stored(communication_matrix(counts, shards, seed).select("part", ends.alias("ends")))
    place = F.col("id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One short row for each of at most 32,768 partitions.
    dealt = permuted.withColumn("part", part).join(F.broadcast(matrix), "part")
    dealt = dealt.withColumn("shard", F.size(F.filter("ends", lambda e: e <= place)))

    # The second permutation sorts by a random number, in buckets of its leading digits.
    rows = counts.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, rows // shards // _BUCKET_ROWS)
    dealt = dealt.withColumn("u", _uniform(F.lit(seed + 1), "id")).withColumn("bucket", F.floor(F.col("u") * buckets))
    sizes = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("u", "id")
    return (
        dealt.select("row", "id", "shard", "bucket", "u")
        .withColumn("at", F.row_number().over(in_bucket) - 1)
        .join(starts, ["shard", "bucket"])
        .select(*[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("start") + F.col("at")).alias("slot"))
    )


def sharded_documents(spark, folder: str) -> DataFrame:
    """All ``documents`` in 24 shards of equal row counts, with their sizes and checksums."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
