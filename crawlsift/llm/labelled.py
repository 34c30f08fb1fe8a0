"""Labelled training texts of bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, use: Column, most: int) -> DataFrame:
    """(text, label) of at most ``most`` documents with a known ``label``, drawn at random by id.

    ``use`` is a condition over ``labels``; ids that it excludes are never learnt from. Null texts are empty.
    """
    known = labels.where(use & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")  # ``most`` short rows
