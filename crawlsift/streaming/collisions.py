"""Links that several crawl files share, announced while files stream in.

Two append-only tables grow by one part per micro-batch, and no earlier part is written again:

- ``holders``: which path held which link, and when the first such row of the batch arrived.
- ``announced``: a link's files at the moment it became shared, each link once.

A batch repeated after a stop writes its own parts anew from the parts before them, so it
announces the same links again and none twice. Nothing is kept in a task: a link that a large
part of all files share is reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsift.functions import text as tx
from crawlsift.sources.crawl import decode_rows
from crawlsift.streaming import tables as vt

HOLDERS = "link string, path string, held_at timestamp"
ANNOUNCED = "link string, path string, held_at timestamp"


def _earliest(holders: DataFrame) -> DataFrame:
    return holders.groupBy("link", "path").agg(F.min("held_at").alias("held_at"))


def streaming_link_collisions(
    stream: DataFrame, *, holders_table: str, announced_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep both tables current; rows without a readable text or a first line are ignored."""
    rows = decode_rows(stream, keep=["ingested_at"])
    held = rows.select(tx.first_line("text").alias("link"), "path", F.col("ingested_at").alias("held_at")).where("link is not null")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        vt.write_version(_earliest(batch), holders_table, batch_id)
        new = spark.read.schema(HOLDERS).parquet(vt.version_path(holders_table, batch_id))
        known = vt.read_all(spark, announced_table, ANNOUNCED, before=batch_id).select("link").distinct()
        open_links = new.select("link").distinct().join(known, "link", "left_anti")
        # What earlier batches hold is read for the links of this one that aren't announced yet.
        so_far = vt.read_all(spark, holders_table, HOLDERS, before=batch_id + 1).join(open_links, "link", "left_semi")
        shared = so_far.groupBy("link").agg(F.min("path").alias("low"), F.max("path").alias("high")).where("low < high")
        vt.write_version(_earliest(so_far.join(shared.select("link"), "link", "left_semi")), announced_table, batch_id)

    writer = held.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def shared_links(spark: SparkSession, holders_table: str) -> DataFrame:
    """``(link, n_files, shared_at)`` of every link that two or more paths hold.

    ``shared_at`` is when the second of them first held it. The order of arrival doesn't matter.
    """
    holders = _earliest(vt.read_all(spark, holders_table, HOLDERS))
    counts = holders.groupBy("link").agg(F.count("*").alias("n_files")).where("n_files > 1")
    # Spark keeps two rows a link on each task before it shuffles them.
    order = Window.partitionBy("link").orderBy("held_at", "path")
    second = holders.withColumn("place", F.row_number().over(order)).where("place <= 2").where("place = 2")
    return counts.join(second.select("link", F.col("held_at").alias("shared_at")), "link")
