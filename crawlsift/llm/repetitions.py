"""Runs: stretches of a text in which the same words come round again and again.

A run of period q is a stretch whose words equal those q places on. All maximal runs of a text
are found without trying every start:

1. Texts of a batch become one sequence of word hashes, with a unique mark between texts.
2. Harmonic grid: a run of period q covers at least one of the places that are a few periods
   apart. All grids together have about n log n places, and most fail at their first word.
3. From a place that fits, the run reaches as far as the sequence agrees with itself q words on,
   in both directions. That length comes from comparing a few words and, if these agree, from
   suffixes sorted at sampled places only: a difference cover holds, for any two places, two
   samples equally far behind them. The smallest common prefix between two sorted suffixes (a
   range minimum over a sparse table) is how far they agree.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.shingles import EXACT, mix, span_hashes, text_chunks, word_bounds

_STEP = 8
_COVER = _STEP * _STEP


def _cover() -> tuple[np.ndarray, np.ndarray]:
    """The cover's members; and for every difference modulo its size, a member that has another one this far below it."""
    members = np.r_[np.arange(_STEP), np.arange(_STEP, _COVER, _STEP)]
    above = np.zeros(_COVER, np.int64)
    above[(members[:, None] - members) % _COVER] = members[:, None]
    return members, above


class _Agreement:
    """How far a sequence agrees with itself from two places on."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.size = len(sequence)
        # Marks behind the end, all different, end every comparison.
        behind = mix(np.arange(3 * _COVER, dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
        self.words = np.r_[sequence, behind]

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of each sampled place, rank of its suffix, and minima of common prefixes, in blocks of the cover's size."""
        places = np.arange(self.size + 1)
        places = places[np.isin(places % _COVER, _cover()[0])]
        number = np.full(self.size + _COVER + 1, len(places))
        number[places] = np.arange(len(places))
        after = np.append(number[places + _COVER], len(places))
        rank = np.unique(span_hashes(self.words, places, places + _COVER), return_inverse=True)[1] + 1
        levels, jumps = [], []
        # Each level ranks suffixes by twice as many blocks as the last.
        while True:
            rank = np.append(rank, 0)
            levels.append(rank)
            jumps.append(after)
            if rank.max() >= len(places):
                break
            pair = rank[:-1] * np.int64(len(places) + 1) + rank[after[:-1]]
            rank, after = np.unique(pair, return_inverse=True)[1] + 1, after[after]
        order = np.argsort(levels[-1][:-1])
        one, other, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, len(order) - 1), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (levels[level][one] == levels[level][other]) & (one != other)
            common[same] += 1 << level
            one[same], other[same] = jumps[level][one[same]], jumps[level][other[same]]
        table = [common]
        while 2 << (len(table) - 1) <= len(common):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return number, levels[-1] - 1, table

    def _compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next words agree, up to the cover's size."""
        length, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(_COVER):
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            if not len(going):
                break
            length[going] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words on which the sequence agrees from ``a`` and from ``b`` on, which differ."""
        length = self._compared(a, b)
        far = np.flatnonzero(length == _COVER)
        if len(far):
            number, rank, table = self._sorted
            x, y = a[far], b[far]
            skip = (_cover()[1][(x - y) % _COVER] - x) % _COVER
            i, j = rank[number[x + skip]], rank[number[y + skip]]
            low, span = np.minimum(i, j), np.abs(i - j)
            level = np.frexp(span.astype(float))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                at = level == k
                blocks[at] = np.minimum(table[k][low[at]], table[k][low[at] + span[at] - (1 << int(k))])
            skip += blocks * _COVER
            length[far] = skip + self._compared(x + skip, y + skip)
        return length


def runs_of(sequence: np.ndarray, longest: int, shortest: int, periods: int) -> np.ndarray:
    """All (start, length, period) with at least ``shortest`` words and ``periods`` periods, by start and period.

    ``longest`` is the length of the longest text in the sequence.
    """
    places, shifts = [], []
    for q in range(1, longest // periods + 1):
        # A run agrees with itself q words on at this many places in a row at least.
        place = np.arange(0, len(sequence) - q, max((periods - 1) * q, shortest - q))
        place = place[sequence[place] == sequence[place + q]]
        if len(place):
            places.append(place)
            shifts.append(np.full(len(place), q))
    if not places:
        return np.zeros((0, 3), np.int64)
    at, q = np.concatenate(places), np.concatenate(shifts)
    ahead = _Agreement(sequence)(at, at + q)
    behind = _Agreement(sequence[::-1])(len(sequence) - at, len(sequence) - at - q)
    start, length = at - behind, ahead + behind + q
    found = np.stack([start, length, q], axis=1)[length >= np.maximum(shortest, periods * q)]
    # A stretch with several periods counts with its smallest.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    fresh = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)] if len(found) else []
    found = found[np.array(fresh, bool)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _chunk_runs(data: np.ndarray, offsets: np.ndarray, shortest: int, periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words and runs of each text of a chunk, the runs, and the texts without repetitions."""
    starts, ends = word_bounds(data, offsets)
    at = np.searchsorted(starts, offsets)
    marks = mix(np.arange(len(offsets), dtype=np.uint64) + np.uint64(0xD1342543DE82EF95))
    sequence = np.insert(span_hashes(EXACT[data], starts, ends), at, marks)
    first = at + np.arange(len(at)) + 1
    found = runs_of(sequence, int(np.diff(at).max(initial=0)), shortest, periods)
    text = np.searchsorted(first, found[:, 0], "right") - 1

    dropped = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.delete(np.cumsum(dropped[:-1]) == 0, first - 1)
    found[:, 0] -= first[text]

    # A kept word takes the white space before it along, as one space, unless it is its text's first.
    leading = np.zeros(len(starts), bool)
    total = np.r_[0, np.cumsum(kept)]
    leading[kept] = np.diff(total[at][np.searchsorted(at, np.flatnonzero(kept), "right") - 1], prepend=-1) != 0
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    inside, out = np.cumsum(edges[:-1]) > 0, data.copy()
    spaces = starts[kept & ~leading] - 1
    inside[spaces], out[spaces] = True, 0x20
    bounds = np.r_[0, np.cumsum(inside)][offsets]
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[inside])]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return np.diff(at), np.bincount(text, minlength=len(offsets) - 1), found, collapsed


def without_repetitions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24, periods: int = 3
) -> DataFrame:
    """Find the runs of each text and cut each down to its first period.

    Returns one row per row of ``docs``: ``id_col``; ``n_words``; ``runs``, all maximal stretches of
    at least ``shortest`` words that repeat their smallest period ``periods`` times or more, as
    structs (start, length, period) counted in words from 0, by start and period; and ``collapsed``,
    the text without what follows a run's first period, its words joined by one space.

    Words are runs of characters other than ASCII white space, compared exactly. Null and empty
    texts have no runs and an empty ``collapsed``. Rows that repeat an id have results each. Other
    columns of ``docs`` are ignored.
    """

    @F.arrow_udf("n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def repeating(texts: pa.Array) -> pa.Array:
        parts = [_chunk_runs(data, offsets, shortest, periods) for _, data, offsets in text_chunks(texts)]
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64), pa.array([], pa.large_string())
        words, counts, found, collapsed = zip(empty, *parts)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32)), runs)
        columns = [pa.array(np.concatenate(words)), lists, pa.concat_arrays(collapsed).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col), repeating(F.col(text_col)).alias("r")).select(id_col, "r.*")


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of equally many periods, the first run counts, then the shorter period. Texts without runs have nulls there.
    """
    # Two different ratios of lengths below 10^8 differ as doubles, too.
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = without_repetitions(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.array_max(rank)["run"].alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    milli = F.expr("(1000 * most.length) div most.period")
    return found.select("doc_id", "n_runs", "most.*", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
