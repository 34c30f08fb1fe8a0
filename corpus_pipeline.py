"""From raw documents to training shards: five stages, each over all that the one before it kept.

A stage is a function of (spark, docs, folder), where ``folder`` holds the labels and the
benchmark. All but the last return the columns of ``documents``. Each stage's result is
written as Parquet and read again, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.contamination import passages_in
from crawlsift.llm.mixtures import WORD, letter_share, mix_sources
from crawlsift.llm.near_duplicates import near_duplicates
from crawlsift.llm.quality import fit_quality, quality_score
from crawlsift.llm.shards import shuffle_into_shards
from crawlsift.session import stored

SHARDS = 24


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group that is 80% alike in five-word runs."""
    copies = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = passages_in(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(F.size(found) == 0)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's share of the mix asks for; a document may come up to three times."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("row"))  # so that no column of docs is replaced
    text = F.col("row.text")
    mixed = mix_sources(packed, weight=letter_share(text), size=F.regexp_count(text, F.lit(WORD)))
    return mixed.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all rows into shards of equal row counts."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``: the rows of the training set with their ``shard`` and ``slot``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
