"""Replacing a job's output folder without deleting anything.

A job that replaces its earlier output first moves that output aside, to a
sibling folder named ``<folder>.replaced-<UTC time>-<id>``, and then writes into
the now empty path. Earlier results stay on storage until their owner removes
them; the job itself never deletes a folder it was given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def set_aside(spark: SparkSession, path: str) -> str | None:
    """Move an existing ``path`` to a fresh sibling name; returns that name."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    target = f"{path.rstrip('/')}.replaced-{stamp}-{uuid.uuid4().hex[:8]}"
    if not fs.rename(hpath, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {path} aside to {target}")
    return target


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Make ``source`` (a folder this job wrote) the content of ``target``.

    Earlier content of ``target`` is set aside first.
    """
    set_aside(spark, target)
    fs, dst, jvm = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), dst):
        raise OSError(f"could not move {source} to {target}")
