"""Centroid clustering of integer vectors by bit planes.

A vector of 64 whole numbers is kept as one unsigned 64-bit word for each binary digit: bit k
of word i is digit i of component k. The dot product of two vectors is the sum over all pairs
of words of the number of common bits, weighted by the two digits' values. All
distances are therefore exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import stored
from timefeat.sources import tables

COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64


def usable(vector: Column) -> Column:
    """Whether *vector* has 64 components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == COMPONENTS) & finite, F.lit(False))


def bit_planes(vectors: np.ndarray, digits: int) -> np.ndarray:
    """The words of each row of *vectors* (n x 64 integers), lowest digit first, in two's complement."""
    planes = np.empty((len(vectors), digits), np.uint64)
    for i in range(digits):
        bits = (vectors >> i & 1).astype(np.uint8)
        planes[:, i] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def digit_values(digits: int) -> np.ndarray:
    """Value of each digit; the highest one carries the sign."""
    values = np.left_shift(np.int64(1), np.arange(digits, dtype=np.int64))
    values[-1] = -values[-1]
    return values


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of each row of *a* with each row of *b*, both as bit planes."""
    values = digit_values(a.shape[1])
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(a.T):
        for j, y in enumerate(b.T):
            out += values[i : i + 1] * values[j] * np.bitwise_count(x[:, None] & y).astype(np.int64)
    return out


def squared_lengths(planes: np.ndarray) -> np.ndarray:
    """Dot product of each row with itself."""
    values = digit_values(planes.shape[1])
    common = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype(np.int64)
    return np.einsum("nij,i,j->n", common, values, values)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each row; of equally near ones the first."""
    distances = squared_lengths(planes)[:, None] + squared_lengths(centroids) - 2 * dot_products(planes, centroids)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of all rows, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    return digit_values(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64).reshape(-1, COMPONENTS)


def _rows(batch: pa.RecordBatch, column: str, width: int, kind) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind, copy=False)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _packed(vectors: DataFrame, digits: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            planes = bit_planes(_rows(batch, "vector", COMPONENTS, np.int64), digits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(planes.view(np.int64))], names=["vec_id", "planes"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, planes array<long>")


def _moved(packed: DataFrame, centroids: np.ndarray, digits: int) -> np.ndarray:
    """The centroids after one round; each task adds up its own vectors and returns one row for each cluster."""
    planes_of = bit_planes(centroids, digits)
    k = len(centroids)

    def run(batches):
        count, total = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for batch in batches:
            planes = _rows(batch, "planes", digits, np.int64).view(np.uint64)
            cluster, _ = nearest(planes, planes_of)
            for c in np.unique(cluster):
                mine = planes[cluster == c]
                count[c] += len(mine)
                total[c] += component_sums(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), _lists(total)], names=["cluster", "n", "total"])

    parts = packed.select("planes").mapInArrow(run, "cluster long, n long, total array<long>")
    totals = F.array(*[F.sum(F.col("total")[i]) for i in range(COMPONENTS)])
    moved = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("total")).filter("n > 0").collect():
        moved[r.cluster] = [x // r.n for x in r.total]
    return moved


def _assigned(packed: DataFrame, centroids: np.ndarray, digits: int) -> DataFrame:
    planes_of = bit_planes(centroids, digits)

    def run(batches):
        for batch in batches:
            cluster, distance = nearest(_rows(batch, "planes", digits, np.int64).view(np.uint64), planes_of)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return packed.mapInArrow(run, f"vec_id {packed.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "1", id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Cluster of every usable vector, after *rounds* of moving the centroids to the means of their vectors.

    Components become whole 64ths, rounded down; so do the means. The vectors whose ids have the smallest
    SHA-256 together with *seed* are the first centroids. Returns (vec_id, cluster, distance, cluster_inertia,
    inertia, centroid, centroid_sha256): squared distances, their sums over the cluster and over all, and the final centroid.

    Vectors without exactly 64 finite components are left out. Repeated rows each count. Null ids
    are kept, but become first centroids only when there are too few others. With fewer vectors than
    *clusters* there are fewer clusters; an empty table gives no rows. Squared distances must fit in 64 bits. Other columns are not read.
    """
    whole = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    kept = vectors.filter(usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))
    first = kept.withColumn("h", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)).orderBy(F.asc_nulls_last("h"), "vector")
    centroids = np.array([r.vector for r in first.limit(clusters).collect()], np.int64).reshape(-1, COMPONENTS)
    ends = kept.agg(F.max(F.array_max("vector")).alias("high"), F.min(F.array_min("vector")).alias("low")).first()
    digits = 1 + max((ends.high or 0).bit_length(), (-1 - (ends.low or 0)).bit_length())
    packed = stored(_packed(kept, digits), "bit-planes")
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(packed, centroids, digits)
    assigned = stored(_assigned(packed, centroids, digits), "clusters")
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    found = [(k, sums[k], sum(sums.values()), c, sha(c)) for k, c in enumerate(centroids.tolist()) if k in sums]
    of_cluster = vectors.sparkSession.createDataFrame(
        found, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", *of_cluster.columns[1:])


def cluster_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids."""
    return cluster_vectors(tables.read(spark, folder, "embeddings"))
