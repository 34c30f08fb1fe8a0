"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates.

1. Every text becomes its set of word shingles. One hash of each shingle both picks
   one of 128 bins and competes for that bin's minimum; an empty bin borrows the
   value of a filled one that a fixed random sequence names (optimal densification).
2. Texts with equal sets form a class, and one document stands for it from here on.
3. Four bins make a band. Classes that agree on a band share a bucket.
4. A bucket is linked as a star, not as all pairs. Its first centre is the member
   that shares most buckets overall: the text that the others were copied from
   deviates from each of them least. A second star around a random member of each
   bucket then tests only classes that the first left in different components.
5. Members can have a long passage in common with a centre, link with each other and not
   with it. They then differ from it by the same shingles. So what every member has
   more than its centre, and what it lacks, is hashed into bins as well; members that
   agree on such a bin share a smaller bucket, which is linked as one more star. A member is
   compared with those of its centres that it shares several of these buckets with.
6. Every candidate is confirmed on the full shingle sets of both whole texts.

At a similarity of 0.8 two classes miss each other in all 32 bands with a probability
below 1e-7. If neither of two such classes links with their centre, at least a third of
what they differ by from it is common to both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.components import connected_components
from crawlsift.llm.shingles import _PLACE, mix, shingle_sets
from crawlsift.session import stored

_BINS, _ROWS = 128, 4
_APART, _AGREE = 32, 3
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=2)
def _donors(bins: int) -> np.ndarray:
    """For each attempt and bin, the bin to borrow from."""
    return np.random.default_rng(11).integers(0, bins, (4096, bins))


def _minima(found: np.ndarray, bins: int) -> np.ndarray:
    """The smallest of the sorted hashes in each of ``bins`` (a power of two) equal ranges."""
    out = np.full(bins, _EMPTY, np.uint64)
    number = (found >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
    out[number[first]] = found[first]
    return out


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins of each row from the first filled bin in their random sequence."""
    filled = bins != _EMPTY
    donors, out, attempt = _donors(bins.shape[1]), bins.copy(), 0
    rows, cols = np.nonzero(~filled)
    while len(rows):
        donor = donors[attempt % 4096, cols]
        found = filled[rows, donor]
        out[rows[found], cols[found]] = mix(bins[rows[found], donor[found]] + np.uint64(1))
        rows, cols, attempt = rows[~found], cols[~found], attempt + 1
    return out


def _fingerprints(texts: pa.Array, width: int, fewest: int) -> pa.Array:
    """Set size, a 128-bit fingerprint of the set, and band keys where other sets can be similar enough."""
    sizes, prints, banded, signatures = [], [], [], []
    for k, found in enumerate(shingle_sets(texts, width)):
        sizes.append(len(found))
        prints.append((int(found.sum(dtype=np.uint64)), int(mix(found ^ _PLACE[5]).sum(dtype=np.uint64))))
        if len(found) >= fewest:
            banded.append(k)
            signatures.append(_minima(found, _BINS))
    keys = np.zeros((0, _BINS // _ROWS), np.uint64)
    if signatures:
        grouped = _densified(np.array(signatures)).reshape(len(signatures), -1, _ROWS)
        keys = mix((grouped * _PLACE[:_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(_BINS // _ROWS, dtype=np.uint64))
    lengths = np.zeros(len(texts), np.int32)
    lengths[banded] = _BINS // _ROWS
    bands = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(keys.ravel().view(np.int64))
    )
    sums = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), bands], ["n", "f1", "f2", "bands"]
    )


def shingle_fingerprints(text: Column, width: int, percent: int) -> Column:
    """Struct (n, f1, f2, bands) of a text column; see :func:`near_duplicates`."""
    # A set can only be similar to a different one if adding a single shingle leaves it so.
    fewest = -(-percent // (100 - percent)) if percent < 100 else 1 << 62

    @F.arrow_udf("n bigint, f1 bigint, f2 bigint, bands array<bigint>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, width, fewest)

    return fingerprints(text)


def _sets_of(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text; a text that comes again right after itself is hashed once."""
    runs = pc.run_end_encode(texts)
    for found, times in zip(shingle_sets(runs.values, width), np.diff(runs.run_ends.to_numpy(), prepend=0)):
        yield from repeat(found, int(times))


def compared(a: Column, b: Column, width: int, percent: int) -> Column:
    """Struct (alike, apart) of two texts: whether their full shingle sets reach the similarity, and how they differ.

    ``apart`` holds a value for each of 32 bins of the shingles that only ``a`` has, and as many for ``b``.
    """

    @F.arrow_udf("alike boolean, apart array<bigint>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        alike, lengths, apart = [], [], []
        for x, y in zip(_sets_of(left, width), _sets_of(right, width)):
            more, less = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
            common = len(x) - len(more)
            alike.append(common > 0 and 100 * common >= percent * (len(y) + len(more)))
            sides = [_minima(side, _APART) for side in (more, less) if len(side)]
            apart += sides
            lengths.append(_APART * len(sides))
        keys = np.zeros(0, np.uint64)
        if apart:
            keys = mix(_densified(np.array(apart)) + np.arange(_APART, dtype=np.uint64)).ravel()
        offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
        differing = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(alike, pa.bool_()), differing], ["alike", "apart"])

    return compare(a, b)


def _compared(candidates: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) with ``alike`` and ``apart`` of their texts."""
    left = texts.select(F.col("id").alias("u"), F.col("text").alias("a"))
    right = texts.select(F.col("id").alias("v"), F.col("text").alias("b"))
    pairs = candidates.join(left, "u").join(right, "v")
    return stored(pairs.select("u", "v", compared(F.col("a"), F.col("b"), width, percent).alias("c")).select("u", "v", "c.*"))


def _stars(shared: DataFrame) -> DataFrame:
    """(node, hub, spare, times): every member of buckets (key, node, size) with two centres, and how many buckets have these."""
    sharing = shared.groupBy("node").agg(F.sum("size").alias("sharing"))
    ranked = shared.join(sharing, "node")
    centres = ranked.groupBy("key").agg(
        F.max_by("node", F.struct("sharing", -F.col("node"))).alias("hub"),
        F.min_by("node", F.xxhash64("key", "node")).alias("spare"),
    )
    return stored(shared.join(centres, "key").groupBy("node", "hub", "spare").agg(F.count("*").alias("times")))


def _around(stars: DataFrame, centre: str) -> DataFrame:
    """The pairs (u, v) of the members with one of their centres."""
    return stars.where(F.col("node") != F.col(centre)).select(F.col("node").alias("u"), F.col(centre).alias("v")).distinct()


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (u, v) of different components."""
    left = components.select(F.col("node").alias("u"), F.col("component").alias("cu"))
    right = components.select(F.col("node").alias("v"), F.col("component").alias("cv"))
    return pairs.join(left, "u", "left").join(right, "v", "left").where("coalesce(cu, u) <> coalesce(cv, v)").select("u", "v")


def _finer(tested: DataFrame, components: DataFrame) -> DataFrame:
    """Smaller buckets (key, node, size): members u of different components that differ from centre v in the same way."""
    named = components.select(F.col("node").alias("u"), "component")
    members = tested.join(named, "u", "left").select("u", "v", F.coalesce("component", "u").alias("c"), "apart")
    split = members.groupBy("v").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("v")
    keyed = members.join(split, "v", "left_semi").select("u", "c", F.explode("apart").alias("s"), "v")
    keyed = stored(keyed.select(F.xxhash64("v", "s").alias("key"), F.col("u").alias("node"), "c"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("c").alias("low"), F.max("c").alias("high"))
    return stored(keyed.join(sizes.where("low < high").select("key", "size"), "key").select("key", "node", "size"))


def _linked(buckets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all classes that links within the buckets (key, node, size) connect."""
    stars = _stars(buckets)
    tested = _compared(_around(stars, "hub"), texts, width, percent)
    links = tested.where("alike").select("u", "v")
    found = stored(connected_components(links))

    again = _compared(_across(_around(stars, "spare"), found), texts, width, percent)
    links = links.union(again.where("alike").select("u", "v"))
    found = stored(connected_components(links))

    # Two texts that link have about ten of these bins in common, unrelated ones seldom several.
    smaller = _stars(_finer(tested, found)).groupBy("node", "hub").agg(F.sum("times").alias("times"))
    smaller = _around(smaller.where(F.col("times") >= _AGREE), "hub")
    last = _compared(_across(smaller, found), texts, width, percent)
    return connected_components(links.union(last.where("alike").select("u", "v")))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over such links, its own included) and ``kept`` (whether
    the document is that one). Other columns of ``docs`` are ignored.

    Null and empty texts have no shingles and are linked with nothing. Rows that
    repeat an id are one document. Rows without an id have a null component and are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(rows.select("id", shingle_fingerprints(F.col("text"), width, percent).alias("s")).select("id", "s.*"))
    worded = prints.where("n > 0 and id is not null")
    classes = stored(worded.groupBy("n", "f1", "f2").agg(F.min("id").alias("node"), F.first("bands").alias("bands")))

    banded = classes.select("node", F.explode("bands").alias("key"))
    sizes = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(banded.join(sizes, "key"))

    involved = buckets.select(F.col("node").alias("id")).distinct()
    # Ids involved grow with the corpus, so texts meet them by a shuffle at every size.
    texts = stored(rows.join(involved.hint("merge"), "id").dropDuplicates(["id"]))
    joined = _linked(buckets, texts, width, percent)

    named = classes.join(joined, "node", "left").select("n", "f1", "f2", F.coalesce("component", "node").alias("component"))
    same = ["n", "f1", "f2"]
    grouped = worded.select("id", *same).join(named, same).select("id", "n", "component")
    # Documents without words are linked with nothing.
    alone = prints.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 85% or more of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
