import hashlib
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from seamline.llm import clustering, queries
from seamline.llm.clustering import (
    KMeansConfig,
    ShardingConfig,
    cluster,
    quantize_embeddings,
)
from tests.comparison import rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_kmeans(data, config):
    """Return each row's (id, cluster, squared distance) and the centroids, using exact Python integer arithmetic."""
    shuffled_rows = sorted(
        data,
        key=lambda row: (row[0] is None, digest(f"{config.seed}:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in shuffled_rows[: config.n_clusters]]
    for remaining_iterations in range(config.rounds, -1, -1):
        assignments = [
            min(
                (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
                for i, centroid in enumerate(centroids)
            )
            for _, vector in data
        ]
        for cluster_id in range(len(centroids) if remaining_iterations else 0):
            if cluster_vectors := [
                vector
                for (_, vector), (_, label) in zip(data, assignments)
                if label == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(column) // len(cluster_vectors)
                    for column in zip(*cluster_vectors)
                ]
    return [
        (vec_id, cluster_id, distance)
        for (vec_id, _), (distance, cluster_id) in zip(data, assignments)
    ], centroids


def assert_matches_brute_force(result, data, config):
    members, centroids = brute_force_kmeans(data, config)
    assert sorted(rows(result.members), key=repr) == sorted(members, key=repr)
    distances_by_cluster = [
        [distance for _, label, distance in members if label == i]
        for i in range(len(centroids))
    ]
    assert rows(result.clusters) == [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]


@pytest.mark.parametrize(
    ("reach", "sharding"),
    [
        (2, ShardingConfig(3, block_cells=100)),
        (300, ShardingConfig()),
        (10**7, ShardingConfig(5, 700, 600)),
    ],
)
def test_any_sharding_matches_brute_force(spark, reach, sharding):
    """A small coordinate range produces many ties; a large one produces distances that doubles cannot sum exactly."""
    rng = random.Random(reach)
    config = KMeansConfig(n_clusters=9, rounds=3)
    data = [(i, [rng.randint(-reach, reach) for _ in range(7)]) for i in range(300)]
    data += [(i, data[0][1]) for i in range(300, 450)]
    assert_matches_brute_force(
        cluster(spark.createDataFrame(data, VECTORS_SCHEMA), 7, config, sharding),
        data,
        config,
    )


def test_iterations_recover_from_lost_cache_and_shuffle_data(spark, monkeypatch):
    rng = random.Random(0)
    config = KMeansConfig(n_clusters=4, rounds=2)
    update_centroids = clustering._moved_slices
    data = [(i, [rng.randint(-99, 99) for _ in range(4)]) for i in range(100)]

    def update_and_simulate_executor_loss(spark, shards, centroids):
        updated_slices = update_centroids(spark, shards, centroids)
        for shard_rdd in shards:
            shard_rdd.unpersist(blocking=True).cleanShuffleDependencies(blocking=True)
        return updated_slices

    monkeypatch.setattr(clustering, "_moved_slices", update_and_simulate_executor_loss)
    assert_matches_brute_force(
        cluster(
            spark.createDataFrame(data, VECTORS_SCHEMA), 4, config, ShardingConfig(2)
        ),
        data,
        config,
    )


def test_shuffles_once_per_pass(spark, monkeypatch):
    rng = random.Random(1)
    config = KMeansConfig(n_clusters=4, rounds=2)
    partition_by = RDD.partitionBy
    shuffled_rdds = []
    data = [(i, [rng.randint(-99, 99) for _ in range(6)]) for i in range(100)]
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: shuffled_rdds.append(rdd) or partition_by(rdd, *args),
    )
    assert_matches_brute_force(
        cluster(
            spark.createDataFrame(data, VECTORS_SCHEMA), 6, config, ShardingConfig(2)
        ),
        data,
        config,
    )
    assert len(shuffled_rdds) == config.rounds + 1


def test_warm_start_resumes_training_and_assigns_new_vectors(spark):
    rng = random.Random(3)
    data = [(i, [rng.randint(-99, 99) for _ in range(4)]) for i in range(200)]
    vectors_df = spark.createDataFrame(data, VECTORS_SCHEMA)
    resumed_result = cluster(
        vectors_df,
        4,
        KMeansConfig(5, rounds=1),
        start=cluster(vectors_df, 4, KMeansConfig(5, rounds=1)).clusters,
    )
    assert_matches_brute_force(resumed_result, data, KMeansConfig(5, rounds=2))

    near_centroids_df = resumed_result.clusters.selectExpr(
        "cluster AS vec_id", "transform(centroid, x -> x + 1) AS vector"
    )
    assignment_result = cluster(
        near_centroids_df, 4, KMeansConfig(5, rounds=0), start=resumed_result.clusters
    )
    assert rows(assignment_result.members) == [(i, i, 4) for i in range(5)]
    empty_result = cluster(
        near_centroids_df.limit(0), 4, KMeansConfig(5), start=assignment_result.clusters
    )
    assert rows(empty_result.clusters) == [
        (*row[:2], 0, 0) for row in rows(resumed_result.clusters)
    ]


@pytest.mark.parametrize(
    "second",
    [[], [(2, [1])], [(1, [None])], [(1, [1, 1])], [(1, [1])] * 2, [(1, [2**40])]],
)
def test_rejects_invalid_initial_centroids(spark, second):
    initial_centroids_df = spark.createDataFrame(
        [(0, [0]), *second], "cluster int, centroid array<long>"
    )
    with pytest.raises(ValueError, match="the start needs|overflow"):
        cluster(
            spark.createDataFrame([(1, [1])], VECTORS_SCHEMA),
            1,
            KMeansConfig(2),
            start=initial_centroids_df,
        )


def test_embedding_clusters_query_matches_brute_force(spark, sample_folder):
    embedding_rows = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    data = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embedding_rows
    ]
    members, centroids = brute_force_kmeans(
        data, KMeansConfig(n_clusters=40, rounds=5, seed=2)
    )
    inertia = [
        sum(distance for _, label, distance in members if label == i) for i in range(40)
    ]
    cluster_stats = [
        (inertia[i], sum(inertia), digest(",".join(map(str, centroids[i]))))
        for i in range(40)
    ]
    assert rows(queries.embedding_clusters(spark, sample_folder)) == sorted(
        (*row, *cluster_stats[row[1]]) for row in members
    )


def test_quantize_drops_malformed_and_non_finite_embeddings(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    data = [
        (None, [-0.001, 0.999]),
        (1, [-0.0, 1000.0]),
        *enumerate(invalid_embeddings, start=2),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(data, "vec_id int, embedding array<float>")
    )
    vectors_df = quantize_embeddings(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS x"), 2
    )
    assert rows(vectors_df) == [(None, [-1, 255]), (1, [0, 256_000])]


def test_small_input_with_duplicates_and_null_ids_leaves_empty_clusters(spark):
    data = [
        (1, [5, -3]),
        (1, [5, -3]),
        (1, [0, 0]),
        (None, [9, 9]),
        (None, [-9, 9]),
        (2**63 - 1, [5, -3]),
    ]
    vectors_df = spark.createDataFrame(
        [*data, (None, None), (3, [1, None]), (4, [1])], VECTORS_SCHEMA
    )
    result = cluster(
        with_conflicting_columns(vectors_df).selectExpr(
            "*", "0 AS cluster", "0 AS ids"
        ),
        2,
    )
    assert_matches_brute_force(result, data, KMeansConfig())
    assert sorted(row.size for row in result.clusters.collect()) == [0, 0, 1, 1, 1, 3]


def test_handles_empty_input_and_rejects_distance_overflow(spark):
    result = cluster(spark.createDataFrame([], VECTORS_SCHEMA), 64)
    assert rows(result.members) == rows(result.clusters) == []
    with pytest.raises(ValueError, match="overflow"):
        cluster(spark.createDataFrame([(1, [0, -(2**63)])], VECTORS_SCHEMA), 2)
