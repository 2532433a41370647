"""A keyed change log with periodic snapshots, for state kept between micro-batches.

Every batch writes its own ``deltas/epoch=N`` partition (overwrite, so a
re-run batch replaces its partial output). The state before batch N is the
newest snapshot taken before N merged with the deltas written after it, so a
batch reads a bounded amount of history. Every ``snapshot_every`` batches a
snapshot of the merged state is written to ``snapshots/epoch=N``. Merging
is an associative and commutative aggregate (a sum, or a max of ordered
structs), so the state does not depend on batching or arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_if_present


class Changelog:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[], list[Column]],
        snapshot_every: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge = merge
        self.snapshot_every = snapshot_every

    def _read(self, kind: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/{kind}")

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        """Stores batch ``epoch``'s deltas and returns them as stored."""
        target = f"{self.path}/deltas/epoch={epoch}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def state_before(self, epoch: int) -> DataFrame | None:
        """Merged state of every batch before ``epoch`` (None when there is none)."""
        snapshots = self._read("snapshots")
        since = -1
        parts = []
        if snapshots is not None:
            latest = snapshots.filter(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
            if latest is not None:
                since = latest
                parts.append(snapshots.filter(F.col("epoch") == latest).drop("epoch"))
        deltas = self._read("deltas")
        if deltas is not None:
            parts.append(deltas.filter((F.col("epoch") > since) & (F.col("epoch") < epoch)).drop("epoch"))
        if not parts:
            return None
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union.groupBy(*self.keys).agg(*self.merge())

    def state(self) -> DataFrame | None:
        """Merged state of every stored batch."""
        return self.state_before(2**62)

    def maybe_snapshot(self, epoch: int) -> None:
        """Writes a snapshot after every ``snapshot_every``-th batch."""
        if self.snapshot_every and (epoch + 1) % self.snapshot_every == 0:
            merged = self.state_before(epoch + 1)
            if merged is not None:
                merged.write.mode("overwrite").parquet(f"{self.path}/snapshots/epoch={epoch}")
