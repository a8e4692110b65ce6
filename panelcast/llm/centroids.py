"""Exact k-means on integer vectors that looks at few of them in full.

Each vector also has an approximation: one byte per dimension, which names the cell of
its value.  For every centroid, a lookup table holds the least and greatest part that a
cell can add to the distance, so 64 lookups bound the distances of a vector.  Full
vectors leave the table only where the bounds of two centroids overlap, or where a
vector has changed its cluster and moves its components from one sum to another.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch

DIMENSIONS, CELLS = 64, 256
#: Components are rounded down to this share of one.
SCALE = 1024
#: Components are held within this bound, so that a squared distance fits a long.
LARGEST = 2**27
#: Vectors whose quantiles become the borders of the cells.
SAMPLE = 4096
#: Vectors that one step measures at once.
BLOCK = 4096


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """Float vectors as integers, one row each."""
    return np.clip(np.floor(SCALE * np.vstack(vectors).astype(float)), -LARGEST, LARGEST).astype(np.int64)


def unpack(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i4").reshape(-1, DIMENSIONS).astype(np.int64)


class Cells:
    """Borders of the cells: cell i of a dimension holds the values from its i-th border up to the next."""

    def __init__(self, sample: np.ndarray):
        self.borders = np.ceil(np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0)).astype(np.int64)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.borders[:, d], vectors[:, d], side="right")
                         for d in range(DIMENSIONS)], 1).astype(np.uint8)

    def tables(self, centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest addition to each centroid's distance by dimension, cell and centroid.

        The distance to the mean of the centroids is left out of all of them: what remains
        is linear in the vector, and its bounds are far closer together.
        """
        least = np.vstack([low, self.borders]).T[:, :, None].astype(float)
        most = np.vstack([self.borders - 1, high]).T[:, :, None].astype(float)
        middle = centroids.mean(0)
        slope = -2 * (centroids - middle).T[:, None, :]
        level = (centroids**2 - middle**2).T[:, None, :]
        ends = slope * least + level, slope * most + level
        return np.minimum(*ends), np.maximum(*ends)


def candidates(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each vector, which centroids may be the nearest by its cells alone."""
    found = []
    for first in range(0, len(cells), BLOCK):
        block = cells[first:first + BLOCK]
        least, most = (sum(table[d][block[:, d]] for d in range(DIMENSIONS)) for table in tables)
        room = 1e-9 * (np.abs(least).max() + np.abs(most).max()) + 1e-6  # for rounding
        found.append(least <= most.min(1, keepdims=True) + room)
    return np.concatenate(found) if found else np.zeros((0, tables[0].shape[2]), bool)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def nearest(possible: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the smaller number of equally near ones."""
    found = possible.argmax(1)
    open_ = np.flatnonzero(possible.sum(1) > 1)
    found[open_] = distances(vectors[open_], centroids).argmin(1)
    return found


def as_bits(possible: np.ndarray) -> np.ndarray:
    return possible @ (1 << np.arange(possible.shape[1], dtype=np.int64))


def as_flags(bits: pd.Series, count: int) -> np.ndarray:
    return (bits.to_numpy()[:, None] >> np.arange(count)) & 1 == 1


class Clustering:
    """The vectors in a table of their own, and the sums of each cluster."""

    def __init__(self, vectors: DataFrame, count: int, seed: int):
        self.scratch = Scratch(vectors.sparkSession, "clusters")
        value = F.col("embedding")
        whole = vectors.select("vec_id", value).filter(
            (F.size(value) == DIMENSIONS)
            & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        # At most SAMPLE vectors reach the driver.
        sample = whole.orderBy(order.asc_nulls_last(), value).limit(SAMPLE).toPandas()
        self.count = min(count, len(sample))
        if not self.count:
            return
        numbers = whole_numbers(sample["embedding"])
        self.centroids = numbers[:self.count]
        self.cells = cells = Cells(numbers)

        @F.pandas_udf("struct<cells:binary, vector:binary>")
        def packed(vectors: pd.Series) -> pd.DataFrame:
            own = whole_numbers(vectors) if len(vectors) else np.zeros((0, DIMENSIONS), np.int64)
            return pd.DataFrame({"cells": [c.tobytes() for c in cells.of(own)],
                                 "vector": [v.tobytes() for v in own.astype("<i4")]})

        self.table = self.scratch.write(
            whole.select("vec_id", packed.asNondeterministic()(value).alias("own")).select("vec_id", "own.*"), "vectors")
        self._add_up()

    def _add_up(self) -> None:
        """At first every vector belongs to cluster 0."""
        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    own = unpack(batch["vector"])
                    yield pd.DataFrame({"part": np.arange(DIMENSIONS + 2), "total": _totals(own),
                                        "low": [*own.min(0), 0, 0], "high": [*own.max(0), 0, 0]})

        parts = (self.table.select("vector").mapInPandas(summed, "part int, total decimal(38,0), low long, high long")
                 .groupBy("part").agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
                 .orderBy("part").toPandas())
        #: Per cluster: the sum of each component, the sum of all squares, and the number of vectors.
        self.sums = [[0] * (DIMENSIONS + 2) for _ in range(self.count)]
        self.sums[0] = [int(t) for t in parts["total"]]
        self.low, self.high = (parts[c].to_numpy(np.int64)[:DIMENSIONS] for c in ("low", "high"))
        self.before: np.ndarray | None = None

    def assign(self) -> None:
        """Bring the sums up to date with the present centroids."""
        count, before, now = self.count, self.before, self.centroids
        tables = [None if c is None else self.cells.tables(c, self.low, self.high) for c in (before, now)]

        @F.pandas_udf("struct<before:long, now:long>")
        def seen(cells: pd.Series) -> pd.DataFrame:
            own = np.frombuffer(b"".join(cells), np.uint8).reshape(-1, DIMENSIONS)
            return pd.DataFrame({name: np.ones(len(own), np.int64) if t is None else as_bits(candidates(own, t))
                                 for name, t in zip(("before", "now"), tables)})

        def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                own = unpack(batch["vector"])
                old = nearest(as_flags(batch["before"], count), own, now if before is None else before)
                new = nearest(as_flags(batch["now"], count), own, now)
                for cluster in range(count):
                    change = [a - b for a, b in zip(_totals(own[(new == cluster) & (old != cluster)]),
                                                    _totals(own[(old == cluster) & (new != cluster)]))]
                    yield pd.DataFrame({"cluster": cluster, "part": np.arange(DIMENSIONS + 2), "total": change})

        bits = self.table.select(seen.asNondeterministic()("cells").alias("seen"), "vector").select("seen.*", "vector")
        unsure = (F.col("before") != F.col("now")) | (F.bit_count("now") > 1)
        changes = (bits.filter(unsure).mapInPandas(moved, "cluster int, part int, total decimal(38,0)")
                   .groupBy("cluster", "part").agg(F.sum("total").alias("total")))
        for row in changes.collect():  # clusters times components
            self.sums[row["cluster"]][row["part"]] += int(row["total"])
        self.before = now

    def move(self) -> None:
        """Each centroid becomes the mean of its vectors, rounded down; without vectors it stays."""
        self.centroids = np.array([[t // own[-1] for t in own[:DIMENSIONS]] if own[-1] else list(c)
                                   for own, c in zip(self.sums, self.centroids.tolist())], np.int64)

    def inertia(self) -> list[int]:
        """Squared distances summed over each cluster, from its sums."""
        return [own[-2] - 2 * sum(a * b for a, b in zip(own, c)) + own[-1] * sum(x * x for x in c)
                for own, c in zip(self.sums, self.centroids.tolist())]

    def members(self) -> DataFrame:
        """`vec_id`, `cluster` and squared `distance` of every vector."""
        now, tables = self.centroids, self.cells.tables(self.centroids, self.low, self.high)

        @F.pandas_udf("struct<cluster:int, distance:long>")
        def measured(cells: pd.Series, vectors: pd.Series) -> pd.DataFrame:
            own = unpack(vectors)
            seen = np.frombuffer(b"".join(cells), np.uint8).reshape(-1, DIMENSIONS)
            cluster = nearest(candidates(seen, tables), own, now)
            return pd.DataFrame({"cluster": cluster, "distance": ((own - now[cluster]) ** 2).sum(1)})

        return self.table.select("vec_id", measured.asNondeterministic()("cells", "vector").alias("own")).select(
            "vec_id", "own.*")


def _totals(vectors: np.ndarray) -> list[Decimal]:
    """Sum of each component, sum of all squares, and number of vectors, as exact numbers."""
    squares = sum(map(int, (vectors**2).sum(1)))
    return [Decimal(int(x)) for x in (*vectors.sum(0), squares, len(vectors))]


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign each vector to the nearest of `count` centroids after `rounds` rounds of k-means.

    Components x become floor(1024 x), and all further numbers are exact.  The first centroids
    are the vectors whose "seed:vec_id" has the smallest SHA-256.  Returns `vec_id`, `cluster`,
    squared `distance`, `cluster_inertia` and `inertia` (distances summed over the cluster and
    over all) and `centroid` (components of the final centroid).

    Vectors that are null, have another length than 64, or hold a null or non-finite component
    are left out.  Components beyond 131072 count as that bound.  Repeated rows count each;
    a null vec_id is kept, and never becomes a centroid while others remain.  With fewer
    vectors than `count` each starts a cluster; without any the result is empty.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = Clustering(vectors, count, seed)
    if not found.count:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    for _ in range(rounds):
        found.assign()
        found.move()
    found.assign()
    inertia = found.inertia()
    # One row for each cluster.
    clusters = F.array(*[F.struct(F.lit(own).cast("long").alias("cluster_inertia"),
                                  F.array(*[F.lit(x).cast("long") for x in c]).alias("centroid"))
                         for own, c in zip(inertia, found.centroids.tolist())])
    table = spark.range(1).select(F.posexplode(clusters).alias("cluster", "own")).select("cluster", "own.*")
    return (found.members().join(F.broadcast(table), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia",
                    F.lit(sum(inertia)).cast("long").alias("inertia"), "centroid"))
