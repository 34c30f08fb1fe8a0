"""Mixing sources to target weights, in whole passes and one weighted sample of each source.

A source whose target is at least its size is taken whole, as many times as fit. What
remains of the target is filled by weighted sampling without replacement: each document
draws an exponential key, divided by its quality weight; the source is sorted by key and
its sizes are added up until the budget is reached (Efraimidis and Spirakis).

All sources are sorted together by ranges, so a source that holds most documents is
spread over many tasks. Only a table with one row per source comes out: whole passes, and
the keys that the sample takes. Documents are then judged where they are, without moving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.session import stored

WORD = r"[^\x20\x09-\x0D]+"
_ROW_BITS = 33  # monotonically_increasing_id has the partition above these bits


def letter_share(text: Column) -> Column:
    """Share of characters other than ASCII digits and punctuation, 0.05 at least: a cheap quality weight."""
    marks = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())
    kept = F.length(F.translate(text, marks, ""))
    return F.greatest(F.lit(0.05), F.coalesce((kept + 1) / (F.length(text) + 1), F.lit(1.0)))


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share
    the sum of all sizes. A target stops at ``most`` times its source's size; what is
    above goes to the other sources by weight, until none is above.
    """
    weight = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", weight % 3 + 1).withColumn("cap", most * F.col("source_size"))
    # In this order, the sources that reach their cap come first.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def left(column: str, total: str) -> Column:
        return F.sum(total).over(whole) - F.coalesce(F.sum(column).over(before), F.lit(0))

    level = (left("cap", "source_size") / left("weight", "weight")).alias("level")
    levels = weighed.select("*", level).withColumn("open", F.col("level") < F.col("cap") / F.col("weight"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(whole)
    target = F.when(F.col("open"), F.col("weight") * common).otherwise(F.col("cap")).cast("double")
    return levels.select("source", "source_size", target.alias("target"))


def _last_keys(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """(s, last_key, extra_key): what of each source is taken once more, to fill its ``budget``.

    That is every row up to ``last_key``, as long as the running size fits, and the one
    later row whose size comes nearest to the gap that is left, if it makes the gap smaller.
    """
    placed = stored(items.orderBy("source", "key").withColumn("at", F.monotonically_increasing_id()))
    parts = placed.withColumn("part", F.shiftright("at", _ROW_BITS))
    sums = parts.groupBy("source", "part").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("part", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        parts.withColumn("sum", F.sum("size").over(inside))
        .join(starts, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
        .select("source", "key", (F.col("start") + F.col("sum")).alias("sum"))
    )
    budgets = budgets.select(F.col("source").alias("s"), "budget")
    fits = F.col("sum") <= F.col("budget")
    same_source = F.col("source").eqNullSafe(F.col("s"))
    filled = stored(
        running.join(budgets, same_source)
        .groupBy("s", "budget")
        .agg(F.max(F.when(fits, F.col("key"))).alias("last_key"), F.max(F.when(fits, F.col("sum"))).alias("sum"))
        .select("s", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"), (F.col("budget") - F.coalesce("sum", F.lit(0))).alias("gap"))
    )
    off = F.abs(F.col("size") - F.col("gap"))
    extra = (
        placed.join(filled, same_source)
        .where((F.col("key") > F.col("last_key")) & (off < F.col("gap")))
        .groupBy("source")
        .agg(F.min_by("key", F.struct(off, "key")).alias("extra_key"))
    )
    return filled.join(extra, same_source, "left").select("s", "last_key", "extra_key")


def mix_sources(docs: DataFrame, weight: Column, size: Column, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Decide how often the mix takes each row of ``docs``.

    ``size`` and ``weight`` are expressions over ``docs``, which needs a ``source`` column.
    Returns the rows with ``size``, ``source_size``, ``target`` (of the source; see
    :func:`source_targets`) and ``times`` (0 to 3); columns of those names are replaced.

    A null source is a source. A null or negative size is 0, a null or non-positive
    weight the smallest there is. Rows that repeat an id within a source share their key
    and are taken alike. The outcome only depends on the rows and the seed.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), "source"), 11).cast("double") + 0.5) / float(1 << 53)
    measured = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "times", "key")],
        F.greatest(F.lit(0), F.coalesce(size, F.lit(0))).cast("bigint").alias("size"),
        (-F.log(u) / F.greatest(F.lit(1e-9), F.coalesce(weight, F.lit(0.0)))).alias("key"),
    )
    items = stored(measured.select("source", "size", "key"))
    targets = stored(source_targets(items.groupBy("source").agg(F.sum("size").alias("source_size"))))
    passes = F.floor(F.col("target") / F.greatest(F.lit(1), "source_size")).cast("int")
    budgets = targets.withColumn("passes", passes).withColumn("budget", F.col("target") - passes * F.col("source_size"))
    plan = stored(
        budgets.join(_last_keys(items, budgets), F.col("source").eqNullSafe(F.col("s"))).select(
            "s", "source_size", "target", "passes", F.when(F.col("budget") > 0, F.col("last_key")).alias("last_key"), "extra_key"
        )
    )
    once_more = (F.col("key") <= F.col("last_key")) | (F.col("key") == F.col("extra_key"))
    times = F.col("passes") + F.coalesce(once_more, F.lit(False)).cast("int")
    return (
        measured.join(plan, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("times", times)
        .drop("s", "key", "passes", "last_key", "extra_key")
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """How many words of each of ``documents`` a mix of their sources takes."""
    text = F.col("text")
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))
    docs = stored(
        spark.read.parquet(f"{folder}/documents.parquet").select(
            "doc_id", "source", words.alias("words"), letter_share(text).alias("weight")
        )
    )
    mixed = mix_sources(docs, weight=F.col("weight"), size=F.col("words"))
    taken = (F.col("size") * F.col("times")).cast("bigint").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "times")
