"""Lloyd's k-means on integer vectors, sharded by dimension.

The vectors are stored once, in blocks of rows with one column per shard, so a task that computes distances reads a
single shard's columns and needs only that shard's slice of the centroids. In each iteration:

1. Partial squared distances are computed between every tile (one shard of a block) and its centroid slice.
2. ``reduceByKey`` sums a block's partial distances, and each vector is assigned to its nearest centroid.
3. Each shard's tiles are summed per cluster, and the sums are used to update that shard's centroid slice.

Tiles are shuffled with their partial distances, so they are co-located with their assignments and an iteration needs
one shuffle. Sending the assignments back would need a second one and a join per shard, each with a task per partition.

All arithmetic is exact, so the result is independent of sharding, block size and partitioning. An iteration depends
only on the stored vectors and the centroid slices, so it can be recomputed if an executor is lost.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import tasks
from seamline.scratch import release, stage, stage_with_metrics
from seamline.tasks import Batches, map_partitions

# Limit on the total number of centroid components, since centroids are collected to the driver and broadcast.
MAX_CENTROID_COMPONENTS = 1 << 22

# Number of task results merged at a time in treeReduce.
FAN_IN = 16


@dataclass(frozen=True)
class KMeansConfig:
    """The initial centroids are the ``n_clusters`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``."""

    n_clusters: int = 40
    rounds: int = 5
    seed: int = 2


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. They affect performance only, never the result.

    ``width`` is the number of dimensions per shard. ``block_cells`` and ``task_cells`` limit the number of
    components or distances per block and per task.
    """

    width: int = 32
    block_cells: int = 1 << 18
    task_cells: int = 1 << 23


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    ``members`` holds each ``vec_id`` with its ``cluster`` and squared ``distance``.
    ``clusters`` holds each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    embeddings: DataFrame, n_dimensions: int, scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component of ``embedding`` as ``floor(scale * x)``.

    Rows are dropped if the embedding is null, has the wrong length, or has a null, NaN or infinite component.
    """
    is_valid = f"size(embedding) = {n_dimensions} AND forall(embedding, x -> abs(x) < double('inf'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.where(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", vector_expr
    )


def cluster(
    vectors: DataFrame,
    n_dimensions: int,
    config: KMeansConfig = KMeansConfig(),
    sharding: ShardingConfig = ShardingConfig(),
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``vector``, as returned by ``quantize_embeddings``.

    Each centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is empty. Vectors are
    reassigned after the last iteration, and distance ties go to the lowest cluster id. With fewer vectors than
    clusters there is one centroid per vector. Vectors that are null, contain a null or have the wrong length are
    dropped. Duplicate rows are counted and assigned individually; during initialization, null ids sort last and equal
    ids are ordered by vector. Other columns are ignored, and empty input gives empty results. Components too large for
    exact distances raise ``ValueError``, and inertia is null on overflow. Results are staged.

    ``start`` warm-starts from the ``clusters`` of an earlier result; with zero iterations the vectors are only
    assigned. All of its clusters are returned, even for empty input.
    """
    if not 0 < config.n_clusters * n_dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"the centroids must have between 1 and {MAX_CENTROID_COMPONENTS} components in all"
        )
    spark = vectors.sparkSession
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    vectors = vectors.where(
        f"size(vector) = {n_dimensions} AND forall(vector, x -> x IS NOT NULL)"
    )
    start_centroids = (
        None
        if start is None
        else _load_centroids(start, n_dimensions, config.n_clusters)
    )
    cuts = list(range(sharding.width, n_dimensions, sharding.width))
    row_cells = max(n_dimensions, config.n_clusters)
    blocks, n_rows = _store_blocks(
        vectors, n_dimensions, cuts, max(sharding.block_cells // row_cells, 1)
    )
    n_partitions = max(
        math.ceil(n_rows * row_cells / sharding.task_cells),
        spark.sparkContext.defaultParallelism // 2,
        1,
    )
    shards = [
        _load_shard_tiles(blocks, shard, n_partitions) for shard in range(len(cuts) + 1)
    ]

    centroids = (
        _init_centroids(vectors, n_rows, n_dimensions, config)
        if start_centroids is None
        else start_centroids
    )
    for _ in range(config.rounds if n_rows else 0):
        prev_centroids = centroids
        centroids = np.hstack(_moved_slices(spark, shards, np.hsplit(centroids, cuts)))
        if np.array_equal(prev_centroids, centroids):
            break
    members = _assign_clusters(blocks, shards, np.hsplit(centroids, cuts))
    for tiles in shards:
        tiles.unpersist()
    release(blocks)
    return ClusteringResult(members, stage(_describe_clusters(members, centroids)))


def _nearest(
    shards: Sequence[RDD], broadcasts: Sequence[Broadcast], with_tiles: bool = False
) -> RDD:
    """Return each block's nearest centroid indices, squared distances and, optionally, its tiles keyed by shard."""
    partial_distances = [
        tiles.mapValues(partial(_partial_distances, shard, broadcast, with_tiles))
        for shard, (tiles, broadcast) in enumerate(zip(shards, broadcasts))
    ]
    distances = (
        shards[0]
        .context.union(partial_distances)
        .reduceByKey(_add_distances, max(shards[0].getNumPartitions(), 1))
    )
    return distances.map(_assign_nearest_centroids)


def _moved_slices(
    spark: SparkSession, shards: Sequence[RDD], centroids: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Run one iteration and return the updated centroid slices, cleaning up its broadcasts and shuffle files."""
    broadcasts = list(map(spark.sparkContext.broadcast, centroids))
    n_partitions = shards[0].getNumPartitions()
    block_totals = _nearest(shards, broadcasts, with_tiles=True).map(
        partial(_compute_cluster_totals, [c.shape for c in centroids])
    )
    totals = block_totals.treeReduce(
        _add_totals, depth=math.ceil(math.log(n_partitions + 1, FAN_IN))
    )

    def update_slice(shard: int) -> np.ndarray:
        sums = totals[shard][:, :-1]
        counts = totals[shard][:, -1:]
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids[shard])

    updated_slices = list(map(update_slice, range(len(shards))))
    block_totals.cleanShuffleDependencies()
    for broadcast in broadcasts:
        broadcast.destroy()
    return updated_slices


def _assign_clusters(
    blocks: DataFrame, shards: Sequence[RDD], centroids: Sequence[np.ndarray]
) -> DataFrame:
    spark = blocks.sparkSession
    nearest = _nearest(shards, list(map(spark.sparkContext.broadcast, centroids)))
    rows = nearest.map(lambda found: (found[0], found[1].tolist(), found[2].tolist()))
    assignments = spark.createDataFrame(
        rows, "block long, cluster array<int>, distance array<long>", verifySchema=False
    )
    assignments_with_ids = blocks.selectExpr("block", "ids AS vec_id").join(
        assignments, "block"
    )
    return stage(
        assignments_with_ids.selectExpr("inline(arrays_zip(vec_id, cluster, distance))")
    )


def _load_shard_tiles(blocks: DataFrame, shard: int, n_partitions: int) -> RDD:
    """Return a persisted RDD of one shard's tiles keyed by block. Lost partitions are reread from ``blocks``."""
    rows = (
        blocks.select("block", F.size("ids"), f"shard_{shard}")
        .repartition(n_partitions)
        .rdd
    )
    return rows.map(lambda row: (row[0], row[1:])).persist(StorageLevel.MEMORY_AND_DISK)


def _store_blocks(
    vectors: DataFrame, n_dimensions: int, cuts: list[int], block_rows: int
) -> tuple[DataFrame, int]:
    schema = "ids array<long>, reach double" + "".join(
        f", shard_{shard} binary" for shard in range(len(cuts) + 1)
    )
    packed = map_partitions(
        vectors.select("vec_id", "vector"),
        partial(_pack_blocks, n_dimensions, cuts, block_rows),
        schema,
    )
    blocks, metrics = stage_with_metrics(
        packed.withColumn("block", F.monotonically_increasing_id()),
        n_rows="nvl(sum(size(ids)), 0)",
        reach="nvl(max(reach), 0)",
    )
    _check_distance_overflow(metrics["reach"], n_dimensions)
    return blocks, metrics["n_rows"]


def _check_distance_overflow(reach: float, n_dimensions: int) -> None:
    if n_dimensions * (2 * reach) ** 2 >= 2**63:
        raise ValueError(
            f"a component of size {reach:g} would overflow the distances; use a lower scale"
        )


def _pack_blocks(
    n_dimensions: int, cuts: list[int], block_rows: int, batches: Batches
) -> Batches:
    for batch in tasks.iter_slices(batches, "vector", block_rows * n_dimensions):
        matrix = (
            batch["vector"].flatten().to_numpy().reshape(batch.num_rows, n_dimensions)
        )
        tiles = {
            f"shard_{shard}": [_downcast_ints(tile).tobytes()]
            for shard, tile in enumerate(np.hsplit(matrix, cuts))
        }
        ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["vec_id"])
        yield pa.record_batch(
            {"ids": ids, "reach": [np.abs(matrix, dtype=float).max()], **tiles}
        )


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer type that holds all values."""
    return values.astype(np.min_scalar_type(min(values.min(), ~values.max(), -1)))


def _unpack_tile(tile: tuple[int, bytes], width: int) -> np.ndarray:
    n_rows, buffer = tile
    return (
        np.frombuffer(buffer, f"i{len(buffer) // (n_rows * width)}")
        .reshape(n_rows, width)
        .astype(np.int64)
    )


def _init_centroids(
    vectors: DataFrame, n_rows: int, n_dimensions: int, config: KMeansConfig
) -> np.ndarray:
    """Select the vectors with the smallest hashes, trying an estimated threshold first so few tasks return rows."""
    hashed = vectors.select(
        F.sha2(F.concat(F.lit(f"{config.seed}:"), "vec_id"), 256).alias("draw"),
        "vector",
    )
    threshold = min(2**64 * (2 * config.n_clusters + 32) // max(n_rows, 1), 2**64 - 1)
    for candidates in (hashed.where(F.col("draw") <= f"{threshold:016x}"), hashed):
        sample = candidates.orderBy(F.asc_nulls_last("draw"), "vector").take(
            config.n_clusters
        )
        if len(sample) == min(config.n_clusters, n_rows):
            break
    return np.array([row.vector for row in sample], np.int64).reshape(-1, n_dimensions)


def _load_centroids(
    clusters: DataFrame, n_dimensions: int, n_clusters: int
) -> np.ndarray:
    is_valid = (
        f"size(centroid) = {n_dimensions} AND forall(centroid, x -> x IS NOT NULL)"
    )
    validated = clusters.selectExpr(
        "cluster", f"if({is_valid}, centroid, NULL) AS centroid"
    )
    rows = validated.orderBy("cluster").take(n_clusters + 1)
    if [row.cluster for row in rows] != list(range(n_clusters)) or not all(
        row.centroid for row in rows
    ):
        raise ValueError(
            f"the start needs the clusters 0 to {n_clusters - 1}, each with {n_dimensions} components"
        )
    centroids = np.array([row.centroid for row in rows], np.int64)
    _check_distance_overflow(np.abs(centroids, dtype=float).max(), n_dimensions)
    return centroids


def _partial_distances(
    shard: int, own: Broadcast, with_tile: bool, tile: tuple[int, bytes]
) -> tuple[np.ndarray, dict]:
    centroids = own.value
    matrix = _unpack_tile(tile, centroids.shape[1])
    squared_norms = np.square(matrix).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return _downcast_ints(squared_norms - 2 * (matrix @ centroids.T)), (
        {shard: tile} if with_tile else {}
    )


def _add_distances(
    ours: tuple[np.ndarray, dict], theirs: tuple[np.ndarray, dict]
) -> tuple[np.ndarray, dict]:
    return np.add(ours[0], theirs[0], dtype=np.int64), ours[1] | theirs[1]


def _assign_nearest_centroids(
    summed: tuple,
) -> tuple[int, np.ndarray, np.ndarray, dict]:
    block, (distances, tiles) = summed
    return block, _downcast_ints(distances.argmin(axis=1)), distances.min(axis=1), tiles


def _compute_cluster_totals(
    slice_shapes: Sequence[tuple[int, int]], found: tuple
) -> list[np.ndarray]:
    """Return per-cluster column sums for each tile of a block, with the row count as the last column."""
    _, labels, _, tiles = found
    totals = [
        np.zeros((n_clusters, width + 1), np.int64)
        for n_clusters, width in slice_shapes
    ]
    for shard, (_, width) in enumerate(slice_shapes):
        np.add.at(
            totals[shard],
            labels,
            np.pad(
                _unpack_tile(tiles[shard], width), [(0, 0), (0, 1)], constant_values=1
            ),
        )
    return totals


def _add_totals(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, ours, theirs))


def _describe_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_df = members.sparkSession.createDataFrame(
        enumerate(centroids.tolist()), "cluster int, centroid array<long>"
    )
    stats_df = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    return centroids_df.join(stats_df, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "nvl(size, 0) AS size",
        "if(size IS NULL, 0, inertia) AS inertia",
    )
