"""Quality rules: repetition within a text, and lines that many documents of a host share.

1. Each text gives counts of words, symbols, repeated lines and repeated word runs, and a
   hash for every line. Lines are normalised first: case, white space and digits don't count.
2. For every host and line, the different documents that hold the line are counted. Copies of
   one text count once: they are no sign of boilerplate.
3. Lines above the limit are menus, notices and the like. They are taken out of the texts.
4. What is left of a text is measured again, and has to pass the same rules as the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.llm.shingles import _PLACE, EXACT, mix, span_hashes, text_chunks, word_bounds
from crawlsift.session import stored

_WINDOW = 5
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FOLDED = EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]
_FOLDED[ord("0") : ord("9") + 1] = _FOLDED[ord("0")]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``marks`` are set between consecutive ``bounds``."""
    total = np.r_[0, np.cumsum(marks, dtype=np.int64)]
    return np.diff(total[bounds])


def _again(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs earlier in its group, and whether it occurs there at all besides itself."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, shared = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:]] = same
    shared[order] = np.r_[same, False] | np.r_[False, same] if len(value) else []
    return later, shared


def _measured(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts for each text of a chunk; and of its lines with words: how many a text has, their hashes and places."""
    starts, ends = word_bounds(data, offsets)
    at = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    chars = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)

    # Lines: cut after every LF and at the bounds of texts.
    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line = np.searchsorted(cuts, starts, "right") - 1
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.empty(0, np.int64)
    last = np.r_[first[1:], len(line)] if len(line) else first
    begin, end = cuts[line[first]], cuts[line[first] + 1] if len(line) else first
    end = end - (data[end - 1] == 0x0A)
    repeated_line, _ = _again(text_of[first], span_hashes(EXACT[data], begin, end))

    exact = span_hashes(EXACT[data], starts, ends)
    windows = max(0, len(exact) - _WINDOW + 1)
    rolled = np.zeros(windows, np.uint64)
    for k in range(_WINDOW):
        rolled += exact[k : k + windows] * _PLACE[k]
    inside = np.flatnonzero(text_of[:windows] == text_of[_WINDOW - 1 :]) if windows else np.empty(0, np.int64)
    found = inside[_again(text_of[inside], mix(rolled[inside]))[1]]
    cover = np.bincount(found, minlength=len(exact) + 1) - np.bincount(found + _WINDOW, minlength=len(exact) + 1)

    lines = np.searchsorted(first, at)
    counts = [np.diff(at), _per_text(chars, offsets), _per_text(_SYMBOL[data], offsets)]
    counts += [_per_text(repeated_line, lines), _per_text(np.cumsum(cover[:-1]) > 0, at)]
    hashes = span_hashes(span_hashes(_FOLDED[data], starts, ends), first, last)
    places = line[first] - np.searchsorted(cuts, offsets)[text_of[first]]
    return np.array(counts), np.diff(lines), hashes, places


def text_measures(text: Column) -> Column:
    """Counts of a text; and of each line that has words its hash and its place among all lines, from 0."""

    @F.arrow_udf(", ".join([*[f"{c} bigint" for c in _COUNTS], "lines array<struct<line bigint, place bigint>>"]))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measured(data, offsets) for _, data, offsets in text_chunks(texts)]
        empty = (np.zeros((len(_COUNTS), 0), np.int64), *[np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)])
        counts, lengths, hashes, places = (np.concatenate(x, axis=-1) for x in zip(empty, *parts))
        items = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(places)], ["line", "place"])
        lines = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), items)
        return pa.StructArray.from_arrays([*map(pa.array, counts), lines], [*_COUNTS, "lines"])

    return measure(text)


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at the given places; null where there are none."""
    left = []
    for text, gone in zip(texts, places):
        gone = set(gone.as_py() or [])
        left.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
    return pa.array(left, pa.string())


def without_shared_lines(
    docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text", most: int = 100
) -> DataFrame:
    """Take the lines that more than ``most`` different documents of a host hold out of its texts.

    Returns one row per row of ``docs``: ``id_col``; ``text``, the whole text; and ``rest``, the text
    without these lines, or null if it has none of them. Null texts come back as empty ones. Rows
    without a host form a host of their own. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), host.alias("host"), text.alias("text"), F.md5(text).alias("key"))
    lines = stored(rows.select("host", "key", text_measures(F.col("text")).alias("m")).select("host", "key", "m.lines"))

    held = lines.select("host", F.xxhash64("lines.line").alias("document"), F.explode(F.array_distinct("lines.line")).alias("line"))
    common = held.groupBy("host", "line").agg(F.count_distinct("document").alias("documents")).where(F.col("documents") > most)
    common = stored(common.select("host", "line"))
    placed = lines.select("host", "key", F.explode("lines").alias("l")).select("host", "key", "l.line", "l.place")
    # Copies of a text have the same lines to lose. Stored, so that few such texts are broadcast and no text is shuffled.
    gone = stored(placed.join(common, ["host", "line"]).groupBy("host", "key").agg(F.collect_set("place").alias("gone")))

    rest = _without_lines(F.col("text"), F.col("gone")).alias("rest")
    return rows.join(gone, ["host", "key"], "left").select(F.col("id").alias(id_col), "text", rest)


def _fails(measures: str) -> Column:
    """Whether a text has fewer than ten words, or over a fifth of them repeated."""
    m = F.col(measures)
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def judge_lines(
    docs: DataFrame,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = 100,
    least_left: float = 0.5,
) -> DataFrame:
    """Judge documents by repetition within them and by what is left without the lines that a host's documents share.

    Returns one row per row of ``docs``: ``id_col``; ``n_words``; ``word_chars`` (characters in
    words); ``n_symbols`` (``#*$%&|<>``); ``n_dup_lines`` (lines equal to an earlier one);
    ``n_repeat_words`` (words in runs of five found more than once); ``shared_words`` (words in
    the lines that ``without_shared_lines`` takes out); ``base_failed`` (fewer than ten words, or
    over a fifth of them repeated); and ``kept``: neither the text nor the rest of it fails so,
    and the rest has a share of ``least_left`` of the words.

    Null and empty texts have no words and aren't kept. Rows without a host form a host of their
    own. Rows that repeat an id are judged each. Other columns of ``docs`` are ignored.
    """
    texts = without_shared_lines(docs, host_col, id_col, text_col, most)
    whole, rest = text_measures(F.col("text")).alias("whole"), text_measures(F.col("rest")).alias("left")
    measured = texts.select(id_col, F.col("rest").isNull().alias("same"), whole, rest)
    measured = measured.select(id_col, "whole", F.when(F.col("same"), F.col("whole")).otherwise(F.col("left")).alias("left"))
    enough = F.col("left.n_words") >= least_left * F.col("whole.n_words")
    return measured.select(
        id_col,
        *[f"whole.{c}" for c in _COUNTS],
        (F.col("whole.n_words") - F.col("left.n_words")).alias("shared_words"),
        _fails("whole").alias("base_failed"),
        (~_fails("whole") & ~_fails("left") & enough).alias("kept"),
    )


def judged_documents(spark, folder: str) -> DataFrame:
    """Quality rules over ``documents``, whose ``source`` is the host."""
    return judge_lines(spark.read.parquet(f"{folder}/documents.parquet"))
