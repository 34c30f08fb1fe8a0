"""Text quality, learnt from labels: boosted trees over statistics of whole texts.

The statistics say what a text is made of (kinds of characters, length of words) and how
often it repeats itself (words, runs of words, lines). None names a word, so they carry
over to languages and topics that the labels don't cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.boosted_trees import Trees, fit_trees
from crawlsift.llm.labelled import labelled_texts
from crawlsift.llm.shingles import text_chunks, word_hashes

_KINDS = np.zeros((6, 256), np.int64)  # upper case, lower case, beyond ASCII, digits, white space, sentence marks
for _kind, _of in enumerate((range(65, 91), range(97, 123), range(128, 256), range(48, 58), (9, 10, 11, 12, 13, 32), b".,;:?!'\"-")):
    _KINDS[_kind, list(_of)] = 1


def _repetition(words: np.ndarray) -> list[float]:
    """Share of distinct words, of the commonest word, and of distinct runs of three words."""
    if not len(words):
        return [0.0, 0.0, 0.0]
    _, counts = np.unique(words, return_counts=True)
    runs = words[:-2] + 3 * words[1:-1] + 7 * words[2:] if len(words) > 2 else words[:1]
    return [len(counts) / len(words), counts.max() / len(words), len(np.unique(runs)) / len(runs)]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; zeros for null and empty texts."""
    out = []
    for _, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        size = np.diff(offsets)
        kinds = np.stack([np.diff(np.r_[0, np.cumsum(kind[data])][offsets]) for kind in _KINDS], axis=1)
        lines = np.diff(np.r_[0, np.cumsum(data == 10)][offsets])
        count = np.diff(at)
        letters = kinds[:, :3].sum(axis=1)
        other = size - kinds.sum(axis=1)
        numbers = np.column_stack(
            [kinds / np.maximum(size, 1)[:, None], other / np.maximum(size, 1), letters / np.maximum(count, 1),
             other / np.maximum(count, 1), np.log1p(count), (lines + (size > 0)) / np.maximum(count, 1)]
        )
        repeated = [_repetition(words[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        out.append(np.hstack([numbers, np.array(repeated)]))
    return np.vstack(out) if out else np.zeros((0, 14))


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column, most: int = 20_000) -> Trees:
    """Learn ``labels.quality`` from at most ``most`` labelled ``docs`` that ``use`` admits."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    rows = labelled_texts(docs, labels, "quality", use, most).select(statistics("text").alias("x"), "label").collect()
    return fit_trees(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def quality_score(text: Column, model: Trees) -> Column:
    """How likely a text has good quality, from 0 to 1; null is scored as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every one of ``documents``; a third of the labelled ones is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept_back = held_out(F.col("doc_id"), 3, 1)
    model = fit_quality(docs, labels, ~kept_back)
    scored = docs.select("doc_id", kept_back.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
