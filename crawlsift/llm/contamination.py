"""Benchmark passages in documents, found by the q-gram lemma and confirmed by banded alignment.

A passage of m characters that was changed in at most k places still shares m - 7 - 8k runs
of eight characters with its original, and they lie on neighbouring diagonals: their place in
the document less their place in the passage moves by k at most. So shared runs are counted in
bands of diagonals that overlap by half. Only bands that reach the bound are aligned, and the
alignment says how many edits there are. Short passages would share too few runs of eight, so
theirs are as short as it takes for one to be left.

Characters are bytes of the UTF-8 text, in lower case; white space of any length is one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.shingles import text_chunks

_LONGEST_RUN = 8
_PORTION = 1 << 21  # shared runs expanded at once
_SIEVE_BITS = 22
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32
_MATCHES = "array<struct<item_id: bigint, length: int, edits: int>>"


def _folded(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive texts, in lower case and with white space as single spaces."""
    for _, data, offsets in text_chunks(pc.utf8_lower(texts)):
        data = _SPACED[data]
        kept = np.ones(len(data) + 1, bool)
        kept[1:-1] = (data[1:] != 32) | (data[:-1] != 32)
        kept[offsets] = True
        total = np.r_[0, np.cumsum(kept[:-1])]
        yield data[kept[:-1]], total[offsets]


def _grams(data: np.ndarray, run: int) -> np.ndarray:
    """Every run of up to eight bytes as one number."""
    count = max(0, len(data) - run + 1)
    out = np.zeros(count, np.uint64)
    for k in range(run):
        out |= data[k : k + count].astype(np.uint64) << np.uint64(8 * k)
    return out


def _run_length(length: int, edits: int) -> int:
    """The longest run, up to eight bytes, of which one is left after that many edits."""
    return min(_LONGEST_RUN, length // (edits + 1))


def _sieve_place(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Passages:
    """A block of folded benchmark passages with runs of one length, ready to be searched for."""

    ids: list[int]
    folded: list[np.ndarray]
    budget: float
    run: int

    @cached_property
    def length(self) -> np.ndarray:
        return np.array([len(t) for t in self.folded])

    @cached_property
    def edits(self) -> np.ndarray:
        return (self.budget * self.length).astype(np.int64)

    @cached_property
    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All runs in order, the passage and place of each, and a sieve of those that occur."""
        grams = [_grams(t, self.run) for t in self.folded]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        runs = np.concatenate(grams)
        order = np.argsort(runs, kind="stable")
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[_sieve_place(runs)] = True
        return runs[order], item[order], place[order], sieve

    def _bands(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, passage, first diagonal) of every band that shares enough runs."""
        runs, items, places, sieve = self.index
        grams = _grams(data, self.run)
        at = np.flatnonzero(sieve[_sieve_place(grams)])
        low, high = np.searchsorted(runs, grams[at], "left"), np.searchsorted(runs, grams[at], "right")
        text = np.searchsorted(offsets, at, "right") - 1
        inside = (at + self.run <= offsets[text + 1]) & (high > low)
        at, low, count, text = at[inside], low[inside], (high - low)[inside], text[inside]
        width = self.edits + 1
        most = len(data) + int(self.length.max()) + 2
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Frequent runs meet many passages in many places, so bands are counted a portion at a time.
        portion = np.cumsum(count) // _PORTION
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1) if len(at) else []:
            entry = np.repeat(low[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(count[part].sum())
            item, place = items[entry], np.repeat(at[part] - offsets[text[part]], count[part])
            # A passage may begin before the text does, so diagonals start at minus its length.
            band = (place - places[entry] + self.length[item]) // width[item]
            new, times = np.unique((np.repeat(text[part], count[part]) * len(self.ids) + item) * most + band, return_counts=True)
            keys, which = np.unique(np.r_[keys, new], return_inverse=True)
            shared = np.bincount(which, np.r_[shared, times], len(keys)).astype(np.int64)
        both = shared.copy()
        both[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
        # A band whose lower half is empty is covered by the one that starts at its upper half.
        item = keys // most % len(self.ids)
        enough = both >= np.maximum(1, self.length[item] - self.run + 1 - self.run * self.edits[item])
        keys, item = keys[enough], item[enough]
        return keys // most // len(self.ids), item, keys % most * width[item] - self.length[item]

    def _align(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Edits between each passage and its best place on the diagonals from ``start`` on; texts stop at ``end``."""
        length, band = self.length[item], 4 * int(self.edits[item].max()) + 3
        longest, steps = int(length.max()), np.arange(band, dtype=np.int32)
        passages = np.zeros((len(item), longest), np.uint8)
        for row, i in enumerate(item):
            passages[row, : length[row]] = self.folded[i]
        # What each passage may meet, with zeros, which no passage has, outside its text.
        place = start[:, :1] + np.arange(longest + band)
        near = data[np.clip(place, 0, len(data) - 1)]
        near[(place < start[:, 1:]) | (place >= end[:, None])] = 0
        cost, result = np.zeros((len(item), band), np.int32), np.zeros(len(item), np.int64)
        for k in range(longest):
            after = cost + (near[:, k : k + band] != passages[:, k, None])
            np.minimum(after[:, :-1], cost[:, 1:] + 1, out=after[:, :-1])
            after -= steps
            cost = np.minimum.accumulate(after, axis=1)
            cost += steps
            done = length == k + 1
            if done.any():
                result[done] = cost[done].min(axis=1)
        return result

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the passages in it, each with its fewest edits."""
        out: list[list[dict]] = []
        for data, offsets in _folded(texts):
            text, item, diagonal = self._bands(data, offsets)
            found: list[dict[int, int]] = [{} for _ in range(len(offsets) - 1)]
            alike = np.argsort(self.length[item], kind="stable")
            for some in range(0, len(text), 64):
                t, i, d = (x[alike[some : some + 64]] for x in (text, item, diagonal))
                begin = np.column_stack([offsets[t] + d - self.edits[i], offsets[t]])
                for row, which, edits in zip(t, i, self._align(data, begin, offsets[t + 1], i)):
                    if edits <= self.edits[which]:
                        found[row][which] = min(int(edits), found[row].get(which, int(edits)))
            out += [
                [{"item_id": self.ids[i], "length": int(self.length[i]), "edits": n} for i, n in sorted(of.items())]
                for of in found
            ]
        return out


def _blocks(benchmark: DataFrame, budget: float, block_chars: int) -> list[Passages]:
    """Passages grouped by the length of their runs, in blocks of bounded size."""
    blocks: list[Passages] = []
    filling: dict[int, Passages] = {}
    for row in benchmark.select("item_id", "text").where("text <> ''").toLocalIterator():
        [(data, _)] = _folded(pa.array([row["text"]]))
        run = _run_length(len(data), int(budget * len(data)))
        block = filling.get(run)
        if block is None or sum(map(len, block.folded)) + len(data) > block_chars:
            block = filling[run] = Passages([], [], budget, run)
            blocks.append(block)
        block.ids.append(row["item_id"])
        block.folded.append(data)
    return blocks


def passages_in(text: Column, benchmark: DataFrame, budget: float = 0.1, block_chars: int = 1_000_000) -> Column:
    """The ``benchmark`` (item_id, text) passages that a text contains with edits in at most ``budget`` of their length.

    An array of (item_id, length, edits), empty where there is none. Null and empty texts
    contain nothing; null and empty passages are left out. Passages are
    sent to the executors in blocks of bounded size, and each text is searched for every block.
    """

    def search(passages: Passages) -> Column:
        @F.arrow_udf(_MATCHES)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.struct([("item_id", pa.int64()), ("length", pa.int32()), ("edits", pa.int32())])
            return pa.array(passages.find(texts), pa.list_(kind))

        return find(text)

    found = [search(block) for block in _blocks(benchmark, budget, block_chars)]
    return F.concat(*found) if found else F.array().cast(_MATCHES)


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Which of ``documents`` contain which passages of ``benchmark``: one row for each such pair."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = passages_in(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", F.inline(found))
