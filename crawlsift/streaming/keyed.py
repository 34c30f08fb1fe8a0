"""Tables with one row per key that micro-batches change without writing the whole table again.

Keys are hashed into 16 slots. A batch writes its own rows as changes, and one slot as a
whole: the slots take turns. Beside its own rows, a batch so writes a sixteenth of the
table, and a reader merges the changes of 16 batches at most.

Each batch is a version folder of ``streaming.tables``. A batch repeated after a stop
starts from the versions before it and writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.streaming import tables as vt

SLOTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """The rows of ``schema`` with the greatest ``order`` for their ``keys``.

    ``order`` names columns of the table, or ``v``, the batch that a row came with. A key
    whose newest row fails the condition ``keep`` is not in the table.
    """

    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ("v",)
    keep: str = "true"

    @property
    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(SLOTS)).cast("int")

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = T.StructType.fromDDL(self.schema).names
        order = F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        values = [F.max_by(F.col(c), order).alias(f"_{c}") for c in columns if c not in self.keys]
        found = rows.groupBy(*self.keys).agg(*values)
        return found.select(*[c if c in self.keys else F.col(f"_{c}").alias(c) for c in columns])

    def _rows(self, spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
        """Every slot's last whole copy and the changes after it, with ``v`` and ``whole``."""
        schema = f"{self.schema}, v bigint, whole int"
        recent = versions[-SLOTS:]
        if not recent:
            return spark.createDataFrame([], schema)
        starts = [recent[0]] * SLOTS
        for place, version in enumerate(recent, len(versions) - len(recent)):
            starts[place % SLOTS] = version
        paths = [vt.version_path(root, v) for v in recent]
        rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        return rows.where(F.col("v") >= F.array(*[F.lit(v) for v in starts])[self._slot])

    def read(self, spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
        """The table after all complete batches, or after those below ``before``."""
        versions = [v for v in vt.complete_versions(spark, root) if before is None or v < before]
        return self._newest(self._rows(spark, root, versions)).where(self.keep)

    def write(self, batch: DataFrame, root: str, version: int) -> None:
        """Add the rows of ``batch``, which is evaluated once."""
        spark = batch.sparkSession
        versions = [v for v in vt.complete_versions(spark, root) if v < version]
        turn = self._slot == len(versions) % SLOTS
        # The slot was last written as a whole by the oldest version read here, if by any.
        copy = F.col("v") == (versions[-SLOTS:] or [0])[0]
        due = self._rows(spark, root, versions).where(((F.col("whole") == 0) | copy) & turn).drop("whole")
        new = batch.withColumn("v", F.lit(version).cast("bigint")).select(due.columns)
        merged = self._newest(due.union(new)).where(~turn | F.expr(self.keep))
        vt.write_version(merged.withColumn("whole", turn.cast("int")), root, version, by=["whole"])
