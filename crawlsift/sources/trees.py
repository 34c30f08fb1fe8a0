"""Folder trees of many small files, listed and read by the tasks.

Spark's file sources bring an entry for every file to the driver, which is too much for
millions of files. Here tasks list the folders, one level after the other, and read the files
that they found; the driver only sees their number and total size. That takes a folder
which every machine has mounted.

Left to Spark's sources are large files, which they cut into splits, files of codecs other
than gzip, and paths that aren't mounted folders.
"""

from __future__ import annotations

import gzip
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds a file of up to this size as a whole.
SMALL_BYTES = 16 * 1024 * 1024
# Tasks get about this many bytes and files each, and pass on the contents in portions.
_TASK_BYTES, _TASK_FILES = 128 * 1024 * 1024, 20_000
_PORTION_BYTES, _PORTION_ROWS = 8 * 1024 * 1024, 10_000

_SCHEME = "file:"
_BOM = b"\xef\xbb\xbf"


def _is_skipped(name: str, folder: bool) -> bool:
    """Names that Spark's sources skip, and files that start with '_' or '.'."""
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and not (folder and "=" in name))


def _entries(recursive: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(path, size)`` of what the folders hold; folders have no size."""
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            paths, sizes = [], []
            with os.scandir(folder.removeprefix(_SCHEME)) as entries:
                for entry in entries:
                    inner = entry.is_dir()
                    if _is_skipped(entry.name, inner) or (inner and not recursive and "=" not in entry.name):
                        continue
                    try:
                        sizes.append(None if inner else entry.stat().st_size)
                    except FileNotFoundError:  # taken away since the folder was opened
                        continue
                    paths.append(f"{folder.rstrip('/')}/{entry.name}")
                    if len(paths) == _PORTION_ROWS:
                        yield pa.record_batch([pa.array(paths), pa.array(sizes, pa.int64())], ["path", "size"])
                        paths, sizes = [], []
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    return run


def _mounted(spark: SparkSession, path: str) -> str | None:
    """The path with its scheme if it is a folder of the local file system, else null."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = fs.makeQualified(hpath).toString()
    return full if full.startswith(f"{_SCHEME}/") and os.path.isdir(full.removeprefix(_SCHEME)) else None


def _other_codecs(spark: SparkSession) -> str:
    """A pattern for names of compressed files other than gzip."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory.getCodecClasses(conf)
    ends = {jvm.org.apache.hadoop.util.ReflectionUtils.newInstance(c, conf).getDefaultExtension() for c in codecs}
    return f"({'|'.join(re.escape(e) for e in sorted(ends - {'.gz'}))})$"


def small_files(spark: SparkSession, paths: str | list[str], *, recursive: bool = True) -> tuple[DataFrame | None, list[str]]:
    """Small files under ``paths`` as ``(path, size)``, dealt evenly over tasks; and the paths left to Spark's sources.

    Empty files are left out, as Spark's sources do.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    folders = {p: _mounted(spark, p) for p in paths}
    others = [p for p in paths if folders[p] is None]
    roots = [(f,) for f in folders.values() if f is not None]
    if not roots:
        return None, others
    tasks = spark.sparkContext.defaultParallelism
    level, levels = spark.createDataFrame(roots, "path string"), []
    while not levels or not level.isEmpty():
        found = stored(level.repartition(tasks).mapInArrow(_entries(recursive), "path string, size bigint"))
        levels.append(found.where("size is not null"))
        level = found.where("size is null").select("path")
    files = reduce(DataFrame.union, levels).where(F.col("size") > 0)
    small = (F.col("size") <= SMALL_BYTES) & ~F.col("path").rlike(_other_codecs(spark))
    # Spark's sources take these characters for a pattern.
    others += [re.sub(r"([\\{}\[\]*?])", r"\\\1", r["path"]) for r in files.where(~small).select("path").collect()]
    total = files.where(small).agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    tasks = max(tasks, total["n"] // _TASK_FILES, total["size"] // _TASK_BYTES)
    return files.where(small).repartition(tasks), others


def _read(files: DataFrame, name: str, kind: str, take: Callable[[str, bytes], object]) -> DataFrame:
    """``path`` and what ``take`` makes of each file's path and bytes."""
    arrow = pa.list_(pa.binary()) if kind == "array<binary>" else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, values, held = [], [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path.removeprefix(_SCHEME), "rb") as file:
                data = file.read()
            paths.append(path)
            values.append(take(path, data))
            held += len(data)
            if held >= _PORTION_BYTES or len(paths) == _PORTION_ROWS:
                yield pa.record_batch([pa.array(paths), pa.array(values, arrow)], ["path", name])
                paths, values, held = [], [], 0
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(values, arrow)], ["path", name])

    return files.mapInArrow(run, f"path string, {name} {kind}")


def read_bytes(files: DataFrame) -> DataFrame:
    """``(path, content)``: the files as they are."""
    return _read(files, "content", "binary", lambda path, data: data)


def read_lines(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """``(path, lines)``: the undecoded lines of each file, or its records if a delimiter ends them.

    Files are gunzipped and lose a byte-order mark at their start, as in Spark's line reader.
    """
    end = None if delimiter is None else delimiter.encode("utf-8")

    def take(path: str, data: bytes) -> list[bytes]:
        text = (gzip.decompress(data) if path.endswith(".gz") else data).removeprefix(_BOM)
        if end is None:
            return text.splitlines()
        records = text.split(end)
        return records if records[-1] else records[:-1]

    return _read(files, "lines", "array<binary>", take)
