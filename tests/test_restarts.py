"""Jobs stopped part way and repeated; outputs that would overwrite inputs; keyword lists in several parts.

All rows are made up for the tests.
"""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlsift.functions import text as tx

CRAWL = (
    "fetch_id bigint, path string, host string, fetched_at timestamp, ingested_at timestamp, "
    "http_status int, content binary"
)


def crawl_rows(spark, texts):
    rows = [(i, f"/c/{i}.txt", "h", str(t)) for i, t in enumerate(texts)]
    day = F.lit("2026-11-05").cast("timestamp")
    return spark.createDataFrame(rows, "fetch_id bigint, path string, host string, t string").select(
        "fetch_id", "path", "host", day.alias("fetched_at"), day.alias("ingested_at"), F.lit(200).alias("http_status"),
        F.col("t").cast("binary").alias("content"),
    )


@pytest.mark.parametrize("text, records", [("a\n\n\n", ["a", "\n"]), ("\n\n", [""]), ("a\n\n", ["a"]), ("", []), ("a", ["a"])])
def test_delimiters_are_taken_from_left_to_right(spark, text, records):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.split_records("t", "\n\n")).first()[0] == records


def many_runs(spark, finished):
    """Forty runs of one keyword and three of others, which are finished or not."""
    return spark.sql(
        "SELECT id AS run_id, if(id < 40, 0, id) AS term_id, concat('out/', id) AS output_dir, "
        f"timestamp'2026-11-01' AS started_at, CAST({finished} AS timestamp) AS finished_at FROM range(43)"
    )


TERMS = "SELECT * FROM VALUES (0L, 'a'), (40L, 'b'), (41L, 'none'), (42L, CAST(NULL AS string)) AS t(term_id, keyword)"
