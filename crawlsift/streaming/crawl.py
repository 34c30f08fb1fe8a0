"""Standing searches and running word counts over crawl rows as they arrive.

The input is the crawl feed read as a stream (new Parquet files in a landing
folder, oldest first). Every query keeps its progress in a checkpoint folder,
so a restart resumes where it stopped without counting a file twice:

- Word counts remember every counted ``fetch_id``, so a re-delivery never counts
  again and a file counts however late it lands. That state holds one number
  per fetch.
- Where the latest delivery of a path must win (standing searches), each
  micro-batch is merged with the stored table of matching files; the streaming
  state keeps no per-file entries, so it does not grow with the crawl.
- Counts and matching files are kept in tables that a micro-batch changes in part (see
  ``streaming.keyed``); a replayed batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsift.functions import text as tx
from crawlsift.operators import search as so
from crawlsift.operators import words as wo
from crawlsift.operators.multisearch import keyword_matches
from crawlsift.plans.batch import link_scores
from crawlsift.sources.crawl import FETCH_ORDER, decode_rows
from crawlsift.streaming import tables as vt
from crawlsift.streaming.keyed import KeyedTable

CRAWL_SCHEMA = (
    "fetch_id bigint, path string, host string, fetched_at timestamp, ingested_at timestamp, "
    "http_status int, content binary"
)
# Files arriving later than this after their fetch are too late for daily counts.
LATE_LIMIT_HOURS = 48


def crawl_stream(spark: SparkSession, folder: str, *, files_per_batch: int | None = None) -> DataFrame:
    """The crawl feed as a stream of rows from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(CRAWL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def delivery_hits(stream: DataFrame, keyword: str | None) -> DataFrame:
    """Per delivery: ``path``, its fetch order, ``hits`` and ``link``."""
    rows = so.with_hits_and_link(decode_rows(stream), keyword)
    return rows.select("path", *FETCH_ORDER, "hits", F.when(F.col("hits") > 0, F.col("link")).alias("link"))


# Deliveries that don't match are written too, since they remove their path.
FILE_HITS = KeyedTable(
    "path string, fetched_at timestamp, fetch_id bigint, hits bigint, link string", ["path"], FETCH_ORDER, "hits > 0"
)
RANKED_SCHEMA = "position int, link string, score bigint"


def streaming_keyword_search(
    stream: DataFrame,
    keyword: str | None,
    *,
    files_table: str,
    result_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``result_table`` (ranked ``position, link, score``) current per batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        FILE_HITS.write(batch, files_table, batch_id)
        files = FILE_HITS.read(spark, files_table, before=batch_id + 1)
        ranked = so.rank_results(so.collapse_links(so.add_path_bonus(files, keyword)))
        vt.write_version(ranked.select("position", "link", "score"), result_table, batch_id)

    writer = delivery_hits(stream, keyword).writeStream.outputMode("append").foreachBatch(apply)
    return _start(writer, checkpoint, available_now)


WORD_COUNTS = KeyedTable("word string, count bigint", ["word"])


def streaming_word_count(
    stream: DataFrame, *, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the running totals of all words in ``table``, to be read with ``WORD_COUNTS.read``."""
    files = decode_rows(stream.dropDuplicates(["fetch_id"]))
    counts = wo.word_count(files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        WORD_COUNTS.write(batch, table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply)
    return _start(writer, checkpoint, available_now)


DAILY_COUNTS = KeyedTable("fetch_day date, word string, count bigint", ["fetch_day", "word"])


def is_late(hours: int = LATE_LIMIT_HOURS):
    return F.col("ingested_at") > F.col("fetched_at") + F.expr(f"INTERVAL {hours} HOURS")


def daily_word_count_stream(
    stream: DataFrame,
    *,
    table: str,
    late_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per fetch-day token counts; rows later than 48 h after their fetch are set aside.

    Returns the counting query and the query that appends the late rows to
    ``late_table``. Whether a row is late only depends on its own two times, so
    the order in which files land doesn't change the counts.
    """
    files = decode_rows(stream.where(~is_late()).dropDuplicates(["fetch_id"]))
    counts = wo.word_count(files.withColumn("fetch_day", tx.utc_date("fetched_at")), by=["fetch_day"])
    counts = counts.select("fetch_day", "word", "count")

    def apply(batch: DataFrame, batch_id: int) -> None:
        DAILY_COUNTS.write(batch, table, batch_id)

    counting = _start(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint + "/counts", available_now)
    late = stream.where(is_late()).select("fetch_id", "path", "host", "fetched_at", "ingested_at")
    late_writer = late.writeStream.format("parquet").option("path", late_table).outputMode("append")
    late_query = _start(late_writer, checkpoint + "/late", available_now)
    return counting, late_query


def streaming_keyword_hits(
    stream: DataFrame, keyword: str | None, *, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one ``path:::///hits`` line per matching file to ``output``.

    The first matching delivery of a path is written; the path is then
    remembered in the query's state, so copies and later re-deliveries add
    nothing, also across restarts (Spark's file sink commits each batch once).
    """
    rows = so.with_hits_and_link(decode_rows(stream), keyword).where(F.col("hits") > 0)
    first = rows.dropDuplicates(["path"])
    lines = first.select(F.concat("path", F.lit(":::///"), F.col("hits").cast("string")).alias("value"))
    writer = lines.writeStream.format("text").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now)


BATCH_FILES = KeyedTable(
    "path string, fetched_at timestamp, fetch_id bigint, link string, matches array<struct<kid:int,hits:bigint>>",
    ["path"],
    FETCH_ORDER,
    "size(matches) > 0",
)
BATCH_RANKED_SCHEMA = "keyword string, position int, link string, score bigint"
ALERT_SCHEMA = "keyword string, link string, position int, score bigint, batch_id bigint"


def _batch_ranked(files: DataFrame, kw_table: DataFrame) -> DataFrame:
    """Every keyword's ranked links. Rows are sorted by its number, which takes less than the keyword, and get that at the end."""
    scores = link_scores(files.select("path", "link", "matches"), kw_table, by="kid")
    ranked = so.rank_results(scores, group=["kid"])
    return ranked.join(F.broadcast(kw_table), "kid").select("keyword", "position", "link", "score")


def streaming_batch_search(
    stream: DataFrame,
    kw_table: DataFrame,
    keywords: list[str],
    *,
    files_table: str,
    result_table: str,
    checkpoint: str,
    alerts_table: str | None = None,
    top: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Every keyword as a standing search; ranked links per keyword after each batch.

    With ``alerts_table``, a row ``(keyword, link, position, score, batch_id)``
    is appended the first time a link enters a keyword's top ``top``.
    """
    rows = decode_rows(stream).select("path", *FETCH_ORDER, "text")
    matched = keyword_matches(rows, keywords)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        BATCH_FILES.write(batch, files_table, batch_id)
        files = BATCH_FILES.read(spark, files_table, before=batch_id + 1)
        ranked = _batch_ranked(files, kw_table)
        vt.write_version(ranked, result_table, batch_id)
        if alerts_table is not None:
            ranked = vt.read_latest(spark, result_table, BATCH_RANKED_SCHEMA)
            seen = vt.read_all(spark, alerts_table, ALERT_SCHEMA, before=batch_id)
            entered = ranked.where(F.col("position") <= top).join(
                seen.select("keyword", "link"), ["keyword", "link"], "left_anti"
            )
            fresh = entered.select("keyword", "link", "position", "score", F.lit(batch_id).cast("bigint").alias("batch_id"))
            vt.write_version(fresh, alerts_table, batch_id)

    writer = matched.writeStream.outputMode("append").foreachBatch(apply)
    return _start(writer, checkpoint, available_now)
