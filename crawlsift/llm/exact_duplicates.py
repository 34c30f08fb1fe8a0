"""Exact duplicates by a tree of merges over sorted runs of text digests.

Every input partition makes one run: its distinct digests in order, each with how
many texts had it and the best of them. Runs are then exchanged in rounds. In each
round 16 neighbouring runs meet, cut by digest so that all tasks take part, and
sorted merging leaves one run of them. So no task ever meets more than 16 entries
of a digest, however many copies a text has, and the last round leaves one entry
for each text of the corpus.

A digest entry is a SHA-256 with the normalised text's length and a second,
independent hash. Entries merge only where all three agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.session import stored

_FAN_IN = 16
_WHITE_SPACE = " \t\n\x0b\f\r"
_SAME = ["digest", "bytes", "check"]


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs and line ends; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def _merged(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the runs that ``run`` puts together: counts add up, the greatest entry stays."""
    return runs.groupBy(run.alias("run"), *_SAME).agg(F.sum("copies").alias("copies"), F.max("best").alias("best"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id`` (the document of
    the group that stays: the one with the most characters, then the smallest id),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` of the text without white space.
    Other columns of ``docs`` are ignored.

    Null counts as an empty text. Rows that repeat an id count separately but stay
    or go together. A row without an id loses to any row with one as long.
    """
    plain = F.col("plain")
    # Negated, so that one maximum prefers long texts and then small ids.
    best = F.struct(F.length("text").alias("chars"), (-F.col("id")).alias("id"))
    entries = stored(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("id", best.alias("best"), without_white_space(F.col("text")).alias("plain"))
        .select(
            "id",
            "best",
            F.sha2(plain, 256).alias("digest"),
            F.octet_length(plain).alias("bytes"),
            F.xxhash64(plain).alias("check"),
            F.spark_partition_id().alias("run"),
        )
    )
    runs = _merged(entries.withColumn("copies", F.lit(1)), F.col("run"))
    last = entries.agg(F.max("run")).first()[0] or 0
    while last:
        runs = _merged(runs, F.floor(F.col("run") / _FAN_IN))
        last //= _FAN_IN
    groups = stored(runs.select(*_SAME, "copies", (-F.col("best.id")).alias("keep_id")))
    return entries.join(groups, _SAME).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
