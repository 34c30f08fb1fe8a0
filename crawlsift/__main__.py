"""Command line: the two crawl jobs over a folder tree of files.

    python -m crawlsift search <input> <output> <keyword>
    python -m crawlsift wordcount <input> <output>

``search`` stores ``path:::///hits`` lines in ``<output>``, then prints one
``link / score`` line per ranked link, the match count and the search time. ``wordcount`` stores
``word<TAB>count`` lines in ``<output>``. Both replace earlier output (moved
aside) and refuse an output folder that overlaps the input. With ``--delimiter``
records end there instead of at line ends; ``--max-line-bytes`` leaves out records
of that size or more.
"""

from __future__ import annotations

import argparse
import sys
import time
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from crawlsift.plans import jobs
from crawlsift.session import local_session


def run(argv: list[str] | None = None, *, spark: SparkSession | None = None, out: TextIO | None = None) -> DataFrame:
    """Run the job that the arguments name, print its report and return its result."""
    parser = argparse.ArgumentParser(prog="crawlsift")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("search", help="rank links of files whose lines contain a keyword")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("keyword")
    w = sub.add_parser("wordcount", help="count whitespace-separated tokens")
    w.add_argument("input")
    w.add_argument("output")
    for job in (s, w):
        job.add_argument("--delimiter", help="literal text that ends a record")
        job.add_argument("--max-line-bytes", type=int, help="leave out records of this size or more")
    parser.add_argument("--cores", type=int, default=0, help="run locally on this many cores")
    args = parser.parse_args(argv)

    out = out or sys.stdout
    if spark is None and args.cores:
        spark = local_session(args.cores)
    elif spark is None:
        spark = SparkSession.builder.appName("crawlsift").config("spark.ui.enabled", "false").getOrCreate()
    reader = {"delimiter": args.delimiter, "max_line_bytes": args.max_line_bytes}
    if args.command == "search":
        began = time.monotonic()
        ranked = jobs.keyword_search_job(spark, args.input, args.output, args.keyword, **reader)
        took = time.monotonic() - began
        jobs.print_report(ranked, out)
        print(f"Search time: {1000 * took:.0f} ms", file=out)
        return ranked
    return jobs.word_count_job(spark, args.input, args.output, **reader)


def main(argv: list[str] | None = None) -> int:
    run(argv)
    return 0


if __name__ == "__main__":
    sys.exit(main())
