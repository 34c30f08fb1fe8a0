"""Toxic texts, told by how well two dictionaries compress them.

One zstandard dictionary is trained on ordinary text. The other has, besides the same
content, the words that set toxic texts apart. Each text is cut between words into short
windows, and each window is compressed with both. Where the second dictionary needs fewer
bytes, the window holds something toxic; how many bytes are saved, and in how many
windows, decides. The thresholds on these savings are calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.boosted_trees import Trees, fit_trees
from crawlsift.llm.labelled import labelled_texts
from crawlsift.llm.quality import held_out
from crawlsift.llm.shingles import text_chunks, word_bounds

# Chosen by five-fold cross-validation within training rows.
_WINDOW = 24  # bytes between the starts of windows, roughly
_LEVEL = 9
_STEM = 6  # bytes of a word's beginning
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = re.compile(rb"[a-z\x80-\xff]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents for ordinary and toxic text, and the calibrated thresholds on what the second saves."""

    ordinary: bytes
    toxic: bytes
    thresholds: Trees


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of all windows of a chunk, and how many each text has."""
    words, _ = word_bounds(data, offsets)
    text = np.searchsorted(offsets, words, "right") - 1
    cell = (words - offsets[text]) // _WINDOW
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (cell[1:] != cell[:-1])][: len(words)])
    text, start = text[first], words[first]
    end = np.minimum(np.r_[start[1:], len(data)], offsets[text + 1])
    start = np.maximum(start - 1, offsets[text])  # with the space before its first word
    return np.column_stack([start, end - start]).astype(np.uint64), np.bincount(text, minlength=len(offsets) - 1)


def _compressed_sizes(data: bytes, windows: np.ndarray, content: bytes) -> np.ndarray:
    if not len(windows):
        return np.zeros(0)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    cut = zstandard.BufferWithSegments(data, windows.tobytes())
    return np.fromiter(map(len, packer.multi_compress_to_buffer(cut, threads=1)), float, len(windows))


def savings(texts: pa.Array, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text: the largest savings, their means, and how many windows save much; zeros without text."""
    out = [np.zeros((0, 8))]
    for _, data, offsets in text_chunks(texts):
        lowered = _LOWER[data].tobytes()
        windows, count = _windows(data, offsets)
        saved = _compressed_sizes(lowered, windows, ordinary) - _compressed_sizes(lowered, windows, toxic)
        rows = np.zeros((len(count), 8))
        end = np.cumsum(count)
        for k in np.flatnonzero(count):
            s = np.sort(saved[end[k] - count[k] : end[k]])[::-1]
            much = np.searchsorted(-s, [-2, -4, -6], "right")
            rows[k] = [s[0], s[:3].mean(), s[:8].mean(), s.mean(), *(much[:2] / len(s)), *much[1:]]
        out.append(rows)
    return np.vstack(out)


def _telling_words(texts: list[bytes], toxic: np.ndarray, forms: int) -> list[bytes]:
    """Words from toxic texts whose beginnings are far commoner there than chance allows, rarest kinds first."""
    words = [_WORD.findall(t) for t in texts]
    stems = [Counter(w[:_STEM] for w in found) for found in words]
    best: Counter = Counter()
    for least in (1, 3):  # once at all, or again and again
        having = Counter(s for of in stems for s, n in of.items() if n >= least)
        for s, n in Counter(s for of, bad in zip(stems, toxic) if bad for s, n in of.items() if n >= least).items():
            expected = having[s] * toxic.mean()
            best[s] = max(best[s], (n - expected) / np.sqrt(1 + expected))
    bar = max(best.values(), default=0) / 3
    kinds: dict[bytes, dict[bytes, None]] = {s: {} for s, score in reversed(best.most_common()) if score > bar}
    for found, bad in zip(words, toxic):
        for w in found if bad else ():
            if w[:_STEM] in kinds:
                kinds[w[:_STEM]][b" " + w + b" "] = None
    return [w for of in kinds.values() for w in list(of)[:forms]]


def _learn(texts: pa.Array, toxic: np.ndarray, pieces: int = 60_000, forms: int = 8) -> ToxicityModel:
    lowered = [t.encode().lower() for t in texts.to_pylist()]
    clean = [t[k : k + 48] for t, bad in zip(lowered, toxic) if not bad for k in range(0, len(t), 48)]
    order = np.random.default_rng(1).permutation(len(clean))[:pieces]
    sample = [clean[k] for k in order]
    try:
        content = zstandard.train_dictionary(4096, sample).as_bytes()[-3600:]
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
        content = b"".join(sample)[:3600]
    added = b"".join(_telling_words(lowered, toxic, forms))
    # As many bytes of plain text, so that both dictionaries are equally long.
    filler = b"".join(sample)[: len(added)].ljust(len(added))
    ordinary, special = filler + content, added + content
    thresholds = fit_trees(savings(texts, ordinary, special), toxic, trees=60, depth=3)
    return ToxicityModel(ordinary, special, thresholds)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    use: Column,
    most: int = 6_000,
    longest: int = 50_000,
    pieces: int = 60_000,
    forms: int = 8,
) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``most`` labelled ``docs`` that ``use`` admits.

    The other limits bound what the training holds in memory: texts above ``longest`` bytes are not
    learnt from, the ordinary dictionary is trained on at most ``pieces`` short pieces of text, and
    the toxic one has at most ``forms`` forms of a word. None of them limits what is scored.
    """
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    rows = labelled_texts(short, labels, "toxic", use, most).toArrow()
    return _learn(rows["text"].combine_chunks(), rows["label"].to_numpy(), pieces, forms)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; null is scored as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.thresholds.score(savings(texts, model.ordinary, model.toxic)))

    return score(text)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every one of ``documents``; a quarter of the labelled ones is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept_back = held_out(F.col("doc_id"), 4, 2)
    model = fit_toxicity(docs, labels, ~kept_back)
    scored = docs.select("doc_id", kept_back.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
