"""Whitening of embeddings: projections on the main components of their covariance, each of variance one.

The covariance matrix V is never built. A pass over the data multiplies it with a block of k
vectors Q, as the sum of Xc'(Xc Q) over the rows, Xc being the centred data. Each round is

1. a Chebyshev filter: a polynomial of V, one pass a degree, that stays small on the
   unwanted part of the spectrum and grows fast above it;
2. QR, which makes the filtered block orthonormal again;
3. Rayleigh-Ritz: the eigenvectors of the small matrix Q'VQ turn Q into estimates.

It ends once V q and e q agree for every wanted estimate to nearly double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.session import stored

_SCALE, _SHIFT = 64, 1_000_000
_DEGREE, _ROUNDS, _PRECISION = 16, 40, 1e-13


def integer_vectors(embedding: Column) -> Column:
    """Entries c as integers floor(64 c) + 1000000; null if the vector or an entry is null or not finite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(embedding, lambda c: F.floor(_SCALE * c.cast("double")) + _SHIFT)
    return F.when(finite & (F.size(embedding) > 0), whole.cast("array<bigint>"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(fit: DataFrame, width: int, part) -> np.ndarray:
    """The sum of the matrices ``part(rows)``, of ``width`` columns, over all rows of ``fit``.

    Each partition adds up its own, and Spark adds these row by row.
    """
    schema = ", ".join(["i int", *[f"c{k} double" for k in range(width)]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            columns = [np.arange(len(total), dtype=np.int32), *total.T]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["i", *[f"c{k}" for k in range(width)]])

    rows = fit.mapInArrow(add, schema).groupBy("i").agg(*[F.sum(f"c{k}").alias(f"c{k}") for k in range(width)])
    found = np.array(rows.collect(), float)
    return found[np.argsort(found[:, 0]), 1:]


def main_components(fit: DataFrame, n: int, sums: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Components (a column each), their eigenvalues by size, the trace of V, and the largest error of whitening.

    ``fit`` has one column of integer vectors: ``n`` rows that add up to ``sums``.
    """
    mean, size = sums / n, len(sums)

    def times(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q) / n

        return _summed(fit, q.shape[1], part)

    trace = _summed(fit, 1, lambda x: np.square(x - mean).sum(axis=0)[:, None] / n).sum()
    # A wider block converges faster: the unwanted part starts below its last estimate.
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((size, min(size, 3 * wanted))))
    product = times(q)
    for _ in range(_ROUNDS):
        values, turn = np.linalg.eigh(q.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        apart = np.linalg.norm(product - q * values, axis=0)[:wanted]
        if size == q.shape[1] or apart.max() <= _PRECISION * max(values[0], 1e-300):
            break
        # V has no eigenvalue below 0, so the unwanted ones lie between 0 and the last estimate.
        half = max(values[-1], 1e-12 * values[0], 1e-300) / 2
        # The values are scaled by the polynomial at the largest one, so that they can't overflow.
        scale = half / (values[0] - half)
        before, now, rate = q, (product - half * q) * scale / half, scale
        for _ in range(_DEGREE - 1):
            following = 1 / (2 / scale - rate)
            before, now = now, 2 * following / half * (times(now) - half * now) - rate * following * before
            rate = following
        q, _ = np.linalg.qr(now)
        product = times(q)
    held = values[:wanted] > 1e-10 * max(values[0], 1e-300)
    q, values = q[:, :wanted][:, held], values[:wanted][held]
    white = (q.T @ times(q)) / np.sqrt(np.outer(values, values)) if len(values) else np.zeros((0, 0))
    return q, values, trace, float(np.abs(white - np.eye(len(values))).max(initial=0))


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", wanted: int = 16) -> DataFrame:
    """Project vectors on the ``wanted`` main components of their covariance, scaled to variance one.

    Returns, for each vector and component, ``id_col``, ``component`` (from 1, by falling
    variance), ``n`` (different vectors), ``deviation`` (sum of the squares of n x - S, where S sums the
    different vectors; null beyond the range of a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (largest entry by which the covariance of the results differs
    from the identity).

    Vectors are fitted as integers, 64 steps a unit, and each different one counts once. Null and empty
    vectors, and those with null or non-finite entries, have no rows; nor have those of another
    length than most. Rows that repeat an id have results each. Components without variance are
    left out, so equal vectors and an empty table give no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), integer_vectors(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    rows = stored(rows)
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], f"{id_col} {rows.schema['id'].dataType.simpleString()}, {columns}")
    rows = rows.where(F.size("x") == size["size"])
    fit = stored(rows.select("x").distinct())
    n = fit.count()
    entries = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    sums = np.array([r["total"] for r in sorted(entries)], np.int64)
    q, values, trace, error = main_components(fit, n, sums, min(wanted, len(sums)))
    onto, mean = q / np.sqrt(values), sums / n

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def projected(x: pa.Array) -> pa.Array:
        entries = _matrix(x)
        apart = n * entries - sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63
        deviation = pa.array(np.square(apart).sum(axis=1), mask=~fits)
        out = (entries - mean) @ onto
        offsets = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))], ["deviation", "whitened"])

    explained = F.array(*[F.lit(float(e / trace)) for e in values]).cast("array<double>")
    found = rows.select("id", projected("x").alias("p")).select("id", "p.deviation", F.posexplode("p.whitened").alias("k", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """``embeddings`` on the 16 main components of their covariance."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
