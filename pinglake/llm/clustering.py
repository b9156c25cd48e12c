"""Clustering vectors around centroids, a block of neighbours at a time.

Vectors are put in the order of a Hilbert curve, so that neighbours in that
order are close to each other, and cut into blocks. The curve runs through the
space that the first centroids span, as only there it matters where a vector
lies. Each block has a box: the least and greatest value of each component.
Often the box alone shows that a centroid is further than another from
everything inside it. Vectors are only compared with the centroids left.

All numbers are whole, so that results are exact and the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pinglake.llm.tables import written
from pinglake.llm.workers import ship_package

#: Vectors in a block.
BLOCK = 256
#: Components become whole multiples of 1 / SCALE ...
SCALE = 1024
#: ... of at most this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Up to this size, sums of products are exact in floating-point numbers, which are faster.
LARGEST_FAST = 1 << 20


def complete(embedding: Column, dimensions: int) -> Column:
    """Whether a vector has so many components, and all of them are finite numbers."""
    return (F.size(embedding) == dimensions) & F.forall(embedding, lambda x: F.abs(x) < float("inf"))


def whole_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Complete vectors in whole numbers, a row for each."""
    with np.errstate(over="ignore"):
        whole = np.floor(embeddings.flatten().to_numpy() * SCALE)
    return np.clip(whole, -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimensions)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells given by whole coordinates of so
    many bits each (a row for each cell)."""
    axes, n = cells.T.astype(np.int64).copy(), cells.shape[1]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            # Turn or mirror the smaller cubes inside each half of the axis.
            upper = axis & bit != 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(upper, bit - 1, swapped)
            axis ^= swapped
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(axes[-1] & bit != 0, bit - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> b & 1
    return keys


def curve_places(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Places on a Hilbert curve through the space that the centroids span. An
    axis runs from the first centroid through each of the others, seven at most."""
    axes = (centroids[1:8] - centroids[0]).astype(np.float64)
    axes = axes[(axes != 0).any(axis=1)]
    if not len(axes):
        return np.zeros(len(vectors), np.int64)
    bits = min(62 // len(axes), 20)
    along = (vectors - centroids[0]) @ axes.T / (axes ** 2).sum(axis=1)  # 0 at the first centroid, 1 at the other
    return hilbert_keys(np.clip((along + 1) / 3 * (1 << bits), 0, (1 << bits) - 1).astype(np.int64), bits)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that may be nearest to something in a box.

    The one nearest to the middle is held against each other one. Along every
    component, the difference of their squared distances is greatest at one end
    of the box, so its greatest value in the whole box is known.
    """
    pivot = centroids[(((low + high) // 2 - centroids) ** 2).sum(axis=1).argmin()]
    slopes = 2 * (centroids - pivot)
    lead = (np.where(slopes > 0, high, low) * slopes + pivot ** 2 - centroids ** 2).sum(axis=1)
    return np.flatnonzero(lead >= 0)


def nearest(block: Block, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of several) and its squared distance."""
    among = candidates(block.low, block.high, centroids)
    near, chosen = centroids[among], np.zeros(len(block.vectors), np.int64)
    if len(among) > 1:
        fast = max(block.high.max(), -block.low.min(), np.abs(near).max()) <= LARGEST_FAST
        kind = np.float64 if fast else np.int64
        # The vector's own square is the same for all centroids.
        chosen = ((near ** 2).sum(axis=1) - 2 * (block.vectors.astype(kind) @ near.T.astype(kind))).argmin(axis=1)
    return among[chosen], ((block.vectors - near[chosen]) ** 2).sum(axis=1)


@dataclass
class Block:
    """Neighbouring vectors with their ids, their box and their sum."""
    ids: pa.Array
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def read_blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Block]:
    for batch in batches:
        for ids, vectors, facts in zip(batch["vec_ids"], batch["vectors"], batch["facts"]):
            yield Block(ids.values, np.frombuffer(vectors.as_buffer(), "<i4").reshape(-1, dimensions).astype(np.int64),
                        *np.frombuffer(facts.as_buffer(), "<i8").reshape(3, dimensions))


def vector_blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Store complete vectors in blocks of neighbours: ``vec_ids``, ``vectors``
    and ``facts`` (the box and the sum)."""
    dimensions = centroids.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_vectors(batch["embedding"], dimensions)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * dimensions), len(whole), [None, pa.py_buffer(whole.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(curve_places(whole, centroids)), packed.cast(pa.binary())],
                                             ["vec_id", "place", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                packed = b"".join(rows["vector"].to_pylist())
                block = np.frombuffer(packed, "<i4").reshape(-1, dimensions)
                facts = np.stack([block.min(axis=0), block.max(axis=0), block.sum(axis=0, dtype=np.int64)]).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([rows["vec_id"]], pa.list_(pa.int64())), pa.array([packed]), pa.array([facts.tobytes()])],
                                                 ["vec_ids", "vectors", "facts"])

    placed = vectors.mapInArrow(place, "vec_id long, place long, vector binary")
    # The id spreads equal vectors over several ranges.
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return written(ordered.mapInArrow(pack, "vec_ids array<long>, vectors binary, facts binary"), "vector-blocks")


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down. A
    centroid without vectors stays."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for block in read_blocks(batches, dimensions):
            among = candidates(block.low, block.high, centroids)
            if len(among) == 1:
                sums[among[0]] += block.total
                counts[among[0]] += len(block.ids)
                continue
            cluster, _ = nearest(block, centroids)
            for c in np.unique(cluster):
                sums[c] += block.vectors[cluster == c].sum(axis=0)
                counts[c] += (cluster == c).sum()
        columns = [np.repeat(np.arange(k), dimensions), np.tile(np.arange(dimensions), k), sums.ravel(), np.repeat(counts, dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "n"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    totals = (blocks.mapInArrow(add_up, "cluster long, component long, total long, n long")
              .groupBy("cluster", "component").agg(exact("total"), exact("n")))
    new = centroids.copy()
    for cluster, component, total, n in totals.where("n > 0").collect():  # one row for each number in the centroids
        new[cluster, component] = int(total) // int(n)
    return new


def first_centroids(vectors: DataFrame, k: int, dimensions: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id")), 256).asc_nulls_last()
    chosen = vectors.orderBy(order, "embedding").limit(k).toArrow()
    return whole_vectors(chosen["embedding"].combine_chunks(), dimensions)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``k`` centroids, starting from random vectors.

    ``vectors`` has ``vec_id`` and ``embedding``. Those with another number of
    components, or with missing or infinite ones, are left out. Returns
    ``vec_id``, ``cluster`` and ``distance`` (squared, in steps of 1 / 1024) of
    all others, and the centroids. Repeated ids are vectors of their own. With
    fewer than ``k`` vectors there are as many centroids; components beyond
    131,072 count as that.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(complete(F.col("embedding"), dimensions))
    centroids = first_centroids(vectors, k, dimensions, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    blocks = vector_blocks(vectors, centroids)
    for _ in range(rounds):
        before, centroids = centroids, moved(blocks, centroids)
        if (before == centroids).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimensions):
            cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([block.ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return written(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters"), centroids


def clustering_report(vectors: DataFrame, **parameters: int) -> DataFrame:
    """One row per vector: its cluster and distance, the distances summed over
    the cluster and over all, and a checksum of the cluster's centroid."""
    assigned, centroids = cluster_vectors(vectors, **parameters)
    sums = {c: int(total) for c, total in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    facts = [(c, sums.get(c), sum(sums.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest()) for c, centroid in enumerate(centroids.tolist())]
    clusters = assigned.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", *assigned.columns[1:], *clusters.columns[1:])
