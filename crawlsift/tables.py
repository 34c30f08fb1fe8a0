"""Jobs over a folder of crawl tables, one function per job.

Each function takes a Spark session and the folder holding the Parquet tables
(``crawl_pages``, ``search_terms``, ``search_runs``, ``hit_lines``,
``count_lines``) plus the job's own parameters, and returns the job's result as
a DataFrame. Jobs that also store output take an ``output`` folder; when none is
given they use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import sys
import uuid
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators import search as so
from crawlsift.operators import words as wo
from crawlsift.plans import batch as bp
from crawlsift.plans import catalog as cat
from crawlsift.plans import index as ix
from crawlsift.plans import runs as rp
from crawlsift.plans import search as sp
from crawlsift.plans import spelling
from crawlsift.plans import substrings as sub
from crawlsift.plans import words as wp
from crawlsift.plans.estimates import approx_distinct_words as _approx_distinct_words
from crawlsift.plans.estimates import approx_match_count as _approx_match_count
from crawlsift.plans.estimates import approx_top_words as _approx_top_words
from crawlsift.plans.estimates import frequent_words as _frequent_words
from crawlsift.session import ensure_checkpoint_dir
from crawlsift.sinks import text as sink
from crawlsift.sinks.folders import set_aside
from crawlsift.sources import lines as ln
from crawlsift.sources import stored as st
from crawlsift.sources.crawl import FETCH_ORDER, crawl_files, decode_rows, latest_per_path

DEFAULT_KEYWORD = "the"
DEFAULT_DELIMITER = "\n\n"
DEFAULT_LIMIT = 200
DEFAULT_WINDOW = ("2026-11-08 00:00:00", "2026-11-15 00:00:00")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crawl(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl table: one row per delivered file."""
    return table(spark, folder, "crawl_pages")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's stored output, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


# Keyword search -----------------------------------------------------------


def keyword_search(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Ranked ``(position, link, score)`` for one keyword, straight from the crawl table."""
    return sp.keyword_search(crawl(spark, folder), keyword)


def search_report(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """``(position, line)``: the ``link / score`` report lines."""
    return sp.search_report(crawl(spark, folder), keyword)


def keyword_hits(
    spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD, output: str | None = None
) -> DataFrame:
    """``(path, hits)`` per matching file, stored as ``path:::///hits`` lines."""
    hits = sp.file_hits(crawl(spark, folder), keyword).select("path", "hits")
    out = output or scratch_folder(spark, "keyword-hits")
    sink.write_hits(hits, out, inputs=[f"{folder.rstrip('/')}/crawl_pages.parquet"])
    return st.read_stored_hits(spark, out)


def grep_lines(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """``(path, line)`` for every matching line occurrence.

    Each delivered row keeps only its matching lines (no shuffle); the latest
    delivery per path is chosen on those small arrays, then exploded.
    """
    if keyword is None:
        return spark.createDataFrame([], "path string, line string")
    rows = decode_rows(crawl(spark, folder))
    kw = F.lit(keyword)
    matching = F.when(
        tx.contains_keyword("text", keyword), F.filter(tx.split_lines("text"), lambda x: x.contains(kw))
    ).otherwise(F.array().cast("array<string>"))
    per_row = rows.select("path", *FETCH_ORDER, matching.alias("lines"))
    per_file = latest_per_path(per_row, ["lines"])
    return per_file.select("path", F.explode("lines").alias("line"))


def keyword_hits_by_host(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """``(host, n_files, hits)`` over files with at least one matching line."""
    hits = sp.file_hits(crawl(spark, folder), keyword, keep=["host"])
    return hits.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("hits").cast("bigint").alias("hits")
    )


def host_search_report(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """``(host, position, link, score)``: each host's files ranked for a keyword.

    The keyword search's rules, with links collapsed and ranked within each
    host; the ranking splits a host holding a large share of the crawl over
    many tasks.
    """
    if keyword is None:
        return spark.createDataFrame([], "host string, position int, link string, score bigint")
    hits = sp.file_hits(crawl(spark, folder), keyword, keep=["host"])
    results = so.collapse_links(so.add_path_bonus(hits, keyword), group=["host"])
    return so.rank_results(results, group=["host"]).select("host", "position", "link", "score")


def keyword_search_window(
    spark: SparkSession,
    folder: str,
    keyword: str | None = DEFAULT_KEYWORD,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
) -> DataFrame:
    """Ranked links over files fetched in ``[start, end)`` (UTC)."""
    return sp.keyword_search(crawl(spark, folder), keyword, rows_filter=sp.fetched_between(start, end))


def keyword_search_max_length(
    spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Ranked links where only lines under the size limit can match."""

    def count(text):
        return tx.matching_count(ln.kept_lines_array(limit), keyword)

    return sp.keyword_search(crawl(spark, folder), keyword, count_lines=count, keep_bytes=True)


def keyword_search_records(
    spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD, delimiter: str = DEFAULT_DELIMITER
) -> DataFrame:
    """Ranked links where the unit that matches is a delimited record."""
    tx.split_records(F.lit(""), delimiter)  # validates the delimiter up front

    def count(text):
        return tx.matching_count(tx.split_records(text, delimiter), keyword)

    return sp.keyword_search(crawl(spark, folder), keyword, count_lines=count)


def batch_keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """``(keyword, position, link, score)`` for every submitted keyword."""
    return bp.batch_keyword_search(spark, table(spark, folder, "search_terms"), crawl(spark, folder))


def batch_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(term_id, keyword, match_count)`` for every search request."""
    return bp.batch_match_counts(spark, table(spark, folder, "search_terms"), crawl(spark, folder))


# Other text tables ---------------------------------------------------------

# A page is its URL on the first line, then its HTML; a document's path is its
# id, zero-padded to eight digits, under "doc/".
PAGE_PATH = "url"
DOC_PATH_WIDTH = 8


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table as ``(path, text)`` files: link line, then the page's HTML.

    A page missing its URL or its HTML has no text, so it matches nothing.
    """
    pages = table(spark, folder, "pages")
    return pages.select(F.col("url").alias("path"), F.concat(F.col("url"), F.lit("\n"), F.col("html")).alias("text"))


def doc_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as ``(path, text)`` files, one per document."""
    docs = table(spark, folder, "documents")
    path = F.concat(F.lit("doc/"), F.lpad(F.col("doc_id").cast("string"), DOC_PATH_WIDTH, "0"))
    return docs.select(path.alias("path"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def pages_keyword_search(spark: SparkSession, folder: str, keyword: str | None = "the") -> DataFrame:
    """Ranked links of the ``pages`` table for a keyword."""
    return sp.search_texts(page_files(spark, folder), keyword)


def documents_keyword_search(spark: SparkSession, folder: str, keyword: str | None = "tion") -> DataFrame:
    """Ranked first lines of the ``documents`` table for a keyword."""
    return sp.search_texts(doc_files(spark, folder), keyword)


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies over the ``documents`` table."""
    return wo.word_count(doc_files(spark, folder))


# DuckDB statements over the ``pages`` and ``documents`` tables giving the same
# rows as the three jobs above (their default keywords inlined); tests compare
# the jobs with them.
_SEARCH_SQL = r"""
WITH files AS ({files}),
lines AS (
  SELECT path, unnest(string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM files WHERE body <> ''),
hits AS (SELECT path, count(*) AS hits FROM lines WHERE contains(line, '{kw}') GROUP BY path),
scored AS (
  SELECT f.path, regexp_extract(f.body, '^[^\r\n]*') AS link,
         h.hits + CASE WHEN contains('{kw}', f.path) THEN 5 ELSE 0 END AS score
  FROM hits h JOIN files f ON f.path = h.path),
links AS (SELECT link, CAST(arg_max(score, path) AS BIGINT) AS score FROM scored GROUP BY link)
SELECT CAST(row_number() OVER (ORDER BY score DESC, link) AS INTEGER) AS position, link, score FROM links
"""
PAGES_KEYWORD_SEARCH_SQL = _SEARCH_SQL.format(
    files="SELECT url AS path, url || chr(10) || html AS body FROM pages", kw="the"
)
DOCUMENTS_KEYWORD_SEARCH_SQL = _SEARCH_SQL.format(
    files="SELECT 'doc/' || lpad(CAST(doc_id AS VARCHAR), 8, '0') AS path, text AS body FROM documents", kw="tion"
)
DOCUMENTS_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""


# Lines and records --------------------------------------------------------


def path_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line)`` for every line of every file."""
    return ln.path_keyed_lines(crawl_files(crawl(spark, folder)))


def scan_delimiter(spark: SparkSession, folder: str, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """``(path, record)``: files cut at a literal delimiter."""
    tx.split_records(F.lit(""), delimiter)
    return ln.delimited_records(crawl_files(crawl(spark, folder)), delimiter)


def scan_max_length(spark: SparkSession, folder: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``(path, line)`` for lines whose size with line end is below ``limit``."""
    return ln.lines_under_limit(crawl_files(crawl(spark, folder), keep_bytes=True), limit)


# Catalog tables -----------------------------------------------------------


def page_links(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(path, link)`` per readable file, written as a table keyed by path."""
    out = output or scratch_folder(spark, "page-links")
    cat.page_links(crawl(spark, folder), out)
    return spark.read.parquet(out)


def link_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """``(link, n_files, winning_path)`` for links shared by several files."""
    return cat.link_collisions(crawl(spark, folder))


def decoded_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decoded page texts with links, written partitioned by fetch day."""
    out = output or scratch_folder(spark, "decoded-pages")
    cat.decoded_pages(crawl(spark, folder), out)
    return spark.read.parquet(out).select("path", "host", "fetched_at", "link", "text", "n_lines")


def crawl_file_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(path, reason, deliveries)`` for skipped or lossy files, written as quarantine."""
    out = output or scratch_folder(spark, "crawl-audit")
    cat.crawl_file_audit(crawl(spark, folder), out)
    return spark.read.parquet(out)


def ingest_crawl_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each fetch once, landed in a table partitioned by ``fetch_day``."""
    out = output or scratch_folder(spark, "crawl-landed")
    cat.ingest_crawl_pages(crawl(spark, folder), out)
    landed = spark.read.parquet(out)
    return landed.select(
        "fetch_id", "path", "host", "fetched_at", "ingested_at", "http_status", "content", "fetch_day"
    )


# Word counts --------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, count)``: token frequencies over every file of the crawl."""
    return wp.word_count(crawl(spark, folder))


def word_count_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, word, count)``: token frequencies per crawled host."""
    return wp.word_count_by_host(crawl(spark, folder))


def daily_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(fetch_day, word, count)``: token frequencies per UTC fetch day."""
    return wp.daily_word_count(crawl(spark, folder))


def page_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, word, count)``: token frequencies per crawl file."""
    return wp.page_word_counts(crawl(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``(position, word, count)``: the ``k`` most frequent tokens."""
    return wp.top_words(crawl(spark, folder), k)


def word_count_max_length(spark: SparkSession, folder: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``(word, count)`` over lines whose size with line end is below ``limit``."""
    return wp.word_count_max_length(crawl(spark, folder), limit)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_words)``: estimated number of distinct tokens."""
    return _approx_distinct_words(crawl(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``(word, est_count)``: the most frequent tokens with their counts."""
    return _approx_top_words(crawl(spark, folder), k)


def frequent_words(spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``(word, est_count)``: the tokens that make up at least ``support`` of the crawl, by a sketch."""
    return _frequent_words(crawl(spark, folder), support, error)


def approx_match_count(spark: SparkSession, folder: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """``(est_links)``: estimated number of distinct links matching ``keyword``."""
    return _approx_match_count(crawl(spark, folder), keyword)


def _clear(spark: SparkSession, folder: str, output: str) -> None:
    """Make way for ``output``, unless it overlaps the tables in ``folder``."""
    sink.check_no_overlap(spark, output, [folder])
    set_aside(spark, output)


# Stored outputs -----------------------------------------------------------


def read_stored_hits(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``(file, path, hits)`` from stored hit lines; malformed lines are quarantined."""
    parsed = st.parse_hit_lines(table(spark, folder, "hit_lines"))
    out = quarantine or scratch_folder(spark, "hit-lines-quarantine")
    _clear(spark, folder, out)
    st.malformed(parsed).write.mode("errorifexists").parquet(out)
    return st.well_formed(parsed, "file", "path", "hits")


def read_stored_word_counts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``(file, word, count)`` from stored count lines; malformed lines are quarantined."""
    parsed = st.parse_count_lines(table(spark, folder, "count_lines"))
    out = quarantine or scratch_folder(spark, "count-lines-quarantine")
    _clear(spark, folder, out)
    st.malformed(parsed).write.mode("errorifexists").parquet(out)
    return st.well_formed(parsed, "file", "word", "count")


def merge_word_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """New running totals: stored word counts plus the crawl's, stored as text."""
    parsed = st.parse_count_lines(table(spark, folder, "count_lines"))
    stored = st.well_formed(parsed, "word", "count")
    ensure_checkpoint_dir(spark)
    # Computed once, for the stored lines and for the caller.
    merged = wo.merge_counts(stored, wp.word_count(crawl(spark, folder))).checkpoint()
    out = output or scratch_folder(spark, "word-counts")
    sink.check_no_overlap(spark, out, [folder])
    _clear(spark, folder, out + "-quarantine")
    st.malformed(parsed).write.mode("errorifexists").parquet(out + "-quarantine")
    sink.write_word_counts(merged, out)
    return merged.select("word", "count")


# Search runs --------------------------------------------------------------


def _runs(spark, folder):
    return (
        table(spark, folder, "search_runs"),
        table(spark, folder, "search_terms"),
        table(spark, folder, "hit_lines"),
        crawl(spark, folder),
    )


def stored_search_report(
    spark: SparkSession, folder: str, output: str | None = None, report: TextIO | None = None
) -> DataFrame:
    """Each finished run's ranked report, rebuilt from its stored hit files.

    Malformed stored lines (with their file) go to ``<output>/quarantine`` and
    stored paths naming no crawl file to ``<output>/unknown_paths``. Each
    run's report lines and match count are printed to ``report``, by default the terminal.
    """
    runs, terms, hit_lines, crawl_df = _runs(spark, folder)
    out = output or scratch_folder(spark, "stored-report")
    finished = rp.run_keywords(runs, terms, finished=True)
    # Looked up once (only the named files are decoded) and shared by the
    # unknown-path list and the report.
    links = rp.links_for_stored_paths(finished, hit_lines, crawl_df).cache()
    for name, df in [
        ("quarantine", rp.stored_run_quarantine(runs, terms, hit_lines)),
        ("unknown_paths", rp.unknown_stored_paths(finished, hit_lines, links)),
    ]:
        _clear(spark, folder, f"{out}/{name}")
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    scores = rp.stored_scores(finished, hit_lines, links)
    ranked = so.rank_results(scores, group=["run_id"]).select("run_id", "position", "link", "score")
    rp.print_run_reports(ranked, report or sys.stdout)
    return ranked


def stored_run_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, match_count, malformed)`` per finished run."""
    return rp.stored_run_match_counts(*_runs(spark, folder))


def stale_run_check(spark: SparkSession, folder: str) -> DataFrame:
    """Where a finished run's stored report and a fresh search disagree."""
    return rp.stale_run_check(spark, *_runs(spark, folder))


def search_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, previous_run_id, link, change)``: links new or gone since the keyword's previous finished run."""
    return rp.search_run_changes(*_runs(spark, folder))


# Stored index ------------------------------------------------------------


def search_index(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """``(word, path, lines)``: the crawl's word index, brought up to date at ``root`` and read back."""
    root = root or scratch_folder(spark, "search-index")
    ix.update_index(crawl(spark, folder), root)
    return ix.read_index(spark, root)


def relevance_search(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """``(keyword, link, score)``: the most relevant links for every submitted keyword, from the word index."""
    root = root or scratch_folder(spark, "search-index")
    ix.update_index(crawl(spark, folder), root)
    return ix.relevance_search(spark, root, table(spark, folder, "search_terms"))


def telling_words_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, word, count, score)``: the words that set each site apart from the rest of the crawl."""
    return wp.telling_words_by_host(crawl(spark, folder))


def substring_index(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """``(trigram, path)``: the crawl's index of three-character sequences, brought up to date at ``root`` and read back."""
    root = root or scratch_folder(spark, "substring-index")
    sub.update_index(crawl(spark, folder), root)
    return sub.read_index(spark, root)


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, suggestion, edits, count)``: words of the crawl for searched words that it doesn't hold."""
    return spelling.spelling_suggestions(table(spark, folder, "search_terms"), wp.word_count(crawl(spark, folder)))
