"""Words of the crawl for searched words that it doesn't hold.

Words at most one edit apart agree before or after the middle character of one of them, as an
edit changes one character or two neighbours. So words are joined on their length and on either
part, which takes six short keys for a word of any length, and then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.functions.grams import grams
from crawlsift.session import stored


def _parts(word: Column, length: Column) -> Column:
    """What ``word`` shares with words of ``length`` characters that differ by an edit after or before the middle."""
    middle = F.floor(length / 2).cast("int")
    after = length - middle - 1
    return F.array(
        F.struct(F.lit("start").alias("side"), length.alias("length"), word.substr(F.lit(1), middle).alias("part")),
        F.struct(F.lit("end").alias("side"), length.alias("length"), word.substr(F.length(word) - after + 1, after).alias("part")),
    )


def _swapped(a: Column, b: Column) -> Column:
    """Whether two words of one length differ by two neighbouring characters that changed places."""
    pairs = F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    placed = F.transform(pairs, lambda p, k: F.struct(k.alias("k"), p["a"].alias("a"), p["b"].alias("b")))
    differ = F.filter(placed, lambda d: d["a"] != d["b"])
    one, other = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    return (F.size(differ) == 2) & (other["k"] == one["k"] + 1) & (one["a"] == other["b"]) & (one["b"] == other["a"])


def unknown_words(words: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``word`` rows that no word of ``counts`` equals or contains.

    Only words that hold a searched word's first characters, three at most, are compared with it.
    """
    asked = words.select(F.col("word").alias("asked"), F.substring("word", 1, 3).alias("gram"))
    held = counts.select("word", F.explode(grams(F.col("word"), 1, 3)).alias("gram"))
    known = held.join(asked, "gram").where(F.col("word").contains(F.col("asked"))).select(F.col("asked").alias("word"))
    return words.join(known.distinct(), "word", "left_anti")


def spelling_suggestions(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """``(word, suggestion, edits, count)`` for words of ``terms.keyword`` that the crawl's ``counts`` don't hold.

    Suggestions are all words at most one edit away in lower case: a character inserted, deleted
    or replaced, or two neighbours swapped. A word's closest and commonest suggestions come first.
    """
    counts = stored(counts)
    asked = stored(terms.select(F.explode(tx.tokens("keyword")).alias("word")).distinct())
    unknown = stored(unknown_words(asked, counts)).withColumn("a", F.lower("word"))
    keyed = unknown.select("word", "a", F.explode(_parts(F.col("a"), F.length("a"))).alias("key"))

    low = counts.select(F.col("word").alias("suggestion"), "count", F.lower("word").alias("b"))
    lengths = [F.length("b") + k for k in (-1, 0, 1)]
    keys = F.flatten(F.array(*[_parts(F.col("b"), n) for n in lengths]))
    near = low.select("*", F.explode(keys).alias("key")).where("key.length > 0").join(keyed, "key")
    near = near.select("word", "suggestion", "count", "a", "b").distinct()
    a, b = F.col("a"), F.col("b")
    distance = F.levenshtein(a, b, 2)
    edits = F.when(distance.isin(0, 1), distance).when((distance == 2) & (F.length(a) == F.length(b)), F.when(_swapped(a, b), 1))
    found = near.withColumn("edits", edits).where("edits is not null")
    return found.select("word", "suggestion", "edits", "count").orderBy("word", "edits", F.desc("count"), "suggestion")
