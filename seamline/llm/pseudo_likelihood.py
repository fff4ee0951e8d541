"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

Tokens are byte-level subwords. They encode any text losslessly, so the network predicts every part of every text
and there are no out-of-vocabulary words. The model is trained on the corpus.

1. All documents are encoded once and their tokens counted. The counts determine the network's output layer.
2. Each document is assigned to a *round* and a *worker* by text hash. The number of each depends on corpus size.
   In a round, every worker trains a copy of the network on masked tokens from its documents, in hash order, and
   the updates are merged by a fixed tree reduction. The model is thus independent of file layout and partitioning.
3. A document's score is the sum of the log-probabilities of all its tokens, each given its context.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.bpe import broadcast_vocabulary
from seamline.llm.byte_pairs import Vocabulary
from seamline.llm.documents import whole_text
from seamline.llm.ragged import Ragged
from seamline.llm.subwords import id_type, encode_subwords
from seamline.llm.tasks import SHUFFLE_CLEANUP_CONF, iter_slices
from seamline.llm.window_network import Network
from seamline.scratch import release, stage
from seamline.session import configured
from seamline.tasks import Batches, map_partitions

# Encoding and scoring run once per distinct word or token in a slice, so large slices are cheaper.
SLICE_BYTES = 8 << 20

# Bytes of token ids that a worker buffers before shuffling its training examples.
SHUFFLE_BUFFER_BYTES = 2 << 20

# The number of worker updates summed per reduction step, and how many workers' worth of tokens each file stores.
FAN_IN = 16
WORKERS_PER_FILE = 16

# For the updated parameter ``rows``, ``figures`` holds the squared-gradient increase and the delta weighted by it.
_UPDATE_SCHEMA = "worker int, rows binary, figures binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, log_likelihood double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch masks and predicts a ``mask_rate`` fraction of the tokens in every distinct text.

    The network is broadcast and has ``2 * width`` parameters per vocabulary token. A worker reads about
    ``worker_bytes`` of text between merges, or more once both ``max_rounds`` and ``max_workers`` are reached.
    """

    radius: int = 2
    width: int = 16
    mask_rate: float = 0.15
    epochs: int = 1
    batch_size: int = 512
    learning_rate: float = 0.5
    worker_bytes: int = 2 << 20
    min_rounds: int = 8
    max_rounds: int = 512
    max_workers: int = 8192
    seed: int = 0

    def schedule(self, n_bytes: int) -> tuple[int, int]:
        """Return the number of rounds and workers. Both scale with the square root of the corpus size."""
        n_shards = max(math.ceil(n_bytes / self.worker_bytes), 1)
        n_rounds = min(
            max(math.isqrt(n_shards), self.min_rounds), n_shards, self.max_rounds
        )
        return n_rounds, min(math.ceil(n_shards / n_rounds), self.max_workers)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: Network


def train(
    docs: DataFrame, vocabulary: Vocabulary, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the ``text`` column. The result is independent of row order and partitioning.

    Null and empty texts have no effect. Duplicate texts and rows all add to the token counts but are trained on once.
    Texts are never truncated, and other columns are ignored. Without any text, all tokens are equally likely.
    """
    encoded, network = _encode_and_train(
        docs.select(F.lit(None).alias("doc_id"), "text"), vocabulary, training
    )
    release(encoded)
    return LanguageModel(vocabulary, network)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` in nats and ``pseudo_perplexity`` per row.

    A null or empty text has log-likelihood 0 and null perplexity. Identical texts score the same, up to rounding.
    Ids may be null or duplicated, and duplicate rows each get a result. Texts are never truncated, other columns
    are ignored, and empty input gives an empty result. No shuffle is required.
    """
    return _score_encoded(_encode_documents(docs, model.vocabulary), model.network)


def train_and_score(
    docs: DataFrame, vocabulary: Vocabulary, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Combine ``train`` and ``score`` on the same rows, encoding them only once. The result is staged."""
    encoded, network = _encode_and_train(docs, vocabulary, training)
    scores = stage(_score_encoded(encoded, network))
    release(encoded)
    return scores


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(whole_text()).alias("draw"),
        whole_text(),
    )
    encode = partial(_encode_batches, broadcast_vocabulary(docs, vocabulary))
    return map_partitions(texts, encode, "doc_id long, draw long, tokens binary")


def _encode_batches(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in iter_slices(batches, size=SLICE_BYTES):
        token_ids = encode_subwords(batch["text"], vocabulary.value)
        yield batch.drop_columns("text").append_column("tokens", token_ids.to_binary())


def _encode_and_train(
    docs: DataFrame, vocabulary: Vocabulary, training: TrainingConfig
) -> tuple[DataFrame, Network]:
    n_rounds, n_workers = training.schedule(
        docs.agg(F.sum(F.octet_length(whole_text()))).first()[0] or 0
    )
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        encoded = _stage_by_round(
            _encode_documents(docs, vocabulary), n_rounds, n_workers
        )
        network = Network.untrained(
            _count_tokens(encoded, vocabulary.size),
            training.radius,
            training.width,
            training.seed,
        )
        squared_grads = np.ones(len(network.parameters), np.float32)
        for step in range(training.epochs * n_rounds):
            round_docs = encoded.where(F.col("round") == step % n_rounds).select(
                "draw", "worker", "tokens"
            )
            row_indices, update_values = _train_round(
                round_docs, n_workers, network, squared_grads, training, step
            )
            network.parameters[row_indices] += (
                update_values[:, 1:] / update_values[:, :1]
            )
            squared_grads[row_indices] += update_values[:, 0] / n_workers
    return encoded, network


def _stage_by_round(encoded: DataFrame, n_rounds: int, n_workers: int) -> DataFrame:
    sharded = encoded.selectExpr(
        "*",
        f"int(pmod(draw >> 32, {n_workers})) AS worker",
        f"int(pmod(draw & {2**32 - 1}, {n_rounds})) AS round",
    )
    # Without this shuffle, every task would write a small file for every round.
    n_files = math.ceil(n_workers / WORKERS_PER_FILE)
    file_id = F.expr(
        f"round * {n_files} + pmod(hash(doc_id, spark_partition_id()), {n_files})"
    )
    return stage(
        sharded.repartitionById(n_rounds * n_files, file_id), partition_by=["round"]
    )


def _count_tokens(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in iter_slices(batches, "tokens"):
            counts += np.bincount(
                Ragged.from_binary(batch["tokens"], id_type(vocab_size)).values,
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    token_counts = (
        map_partitions(encoded.select("tokens"), count_partition, "token long, n long")
        .groupBy("token")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        token_counts[0].to_numpy(), token_counts[1].to_numpy(), vocab_size
    )


def _train_round(
    round_docs: DataFrame,
    n_workers: int,
    network: Network,
    squared_grads: np.ndarray,
    training: TrainingConfig,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one training round and sum the worker updates. Texts are deduplicated first to avoid worker skew."""
    shared = round_docs.sparkSession.sparkContext.broadcast((network, squared_grads))
    sharded = (
        round_docs.dropDuplicates(["draw"])
        .repartitionById(n_workers, "worker")
        .sortWithinPartitions("worker", "draw")
    )
    updates = map_partitions(
        sharded, partial(_train_workers, shared, training, step), _UPDATE_SCHEMA
    )
    while n_workers > FAN_IN:
        n_workers = math.ceil(n_workers / FAN_IN)
        group = F.expr(f"int(worker DIV {FAN_IN})")
        grouped = updates.repartitionById(n_workers, group).sortWithinPartitions(
            "worker"
        )
        updates = map_partitions(
            grouped,
            partial(_reduce_worker_updates, network.parameters.shape),
            _UPDATE_SCHEMA,
        )
    total = _sum_updates(
        updates.toArrow().sort_by("worker").to_pylist(), network.parameters.shape
    )
    shared.destroy()
    return total


def _train_workers(
    shared: Broadcast, training: TrainingConfig, step: int, batches: Batches
) -> Batches:
    """Train each worker, weighting its row deltas by their squared-gradient increase so rare tokens are not diluted."""
    initial_network, initial_squared_grads = shared.value
    for worker, docs in groupby(_rows(batches, "tokens"), itemgetter("worker")):
        network = initial_network.with_parameters(initial_network.parameters.copy())
        squared_grads = initial_squared_grads.copy()
        rng = np.random.default_rng([training.seed, step, worker])
        for buffer in _buffer_texts(doc["tokens"] for doc in docs):
            padded, positions = network.windows(
                Ragged.from_binary(buffer, id_type(network.n_symbols))
            )
            masked = rng.permutation(
                positions[rng.random(len(positions), np.float32) < training.mask_rate]
            )
            for start in range(0, len(masked), training.batch_size):
                network.learn(
                    padded,
                    masked[start : start + training.batch_size],
                    training.learning_rate,
                    squared_grads,
                )
        row_indices = np.flatnonzero(squared_grads > initial_squared_grads)
        weights = (squared_grads - initial_squared_grads)[row_indices, None]
        yield _build_update_batch(
            worker,
            row_indices,
            np.hstack(
                [
                    weights,
                    weights
                    * (
                        network.parameters[row_indices]
                        - initial_network.parameters[row_indices]
                    ),
                ]
            ),
        )


def _buffer_texts(texts: Iterable[bytes]) -> Iterator[pa.BinaryArray]:
    """Yield buffers of about ``SHUFFLE_BUFFER_BYTES``. Unlike Arrow batches, their boundaries depend only on the texts."""
    buffer, n_bytes = [], 0
    for text in texts:
        buffer.append(text)
        if (n_bytes := n_bytes + len(text)) >= SHUFFLE_BUFFER_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, n_bytes = [], 0
    yield pa.array(buffer, pa.binary())


def _reduce_worker_updates(shape: tuple[int, int], batches: Batches) -> Batches:
    for group, updates in groupby(
        _rows(batches, "figures"), lambda update: update["worker"] // FAN_IN
    ):
        yield _build_update_batch(group, *_sum_updates(updates, shape))


def _sum_updates(
    updates: Iterable[dict], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    n_rows, width = shape
    total = np.zeros((n_rows, 1 + width), np.float32)
    for update in updates:
        total[np.frombuffer(update["rows"], np.int32)] += np.frombuffer(
            update["figures"], (np.float32, 1 + width)
        )
    row_indices = np.flatnonzero(total[:, 0])
    return row_indices, total[row_indices]


def _build_update_batch(
    worker: int, row_indices: np.ndarray, update_values: np.ndarray
) -> pa.RecordBatch:
    columns = (
        pa.array([worker], pa.int32()),
        [row_indices.astype(np.int32).tobytes()],
        [update_values.tobytes()],
    )
    return pa.record_batch(list(columns), ["worker", "rows", "figures"])


def _rows(batches: Batches, large_column: str) -> Iterator[dict]:
    return (
        row for batch in iter_slices(batches, large_column) for row in batch.to_pylist()
    )


def _score_encoded(encoded: DataFrame, network: Network) -> DataFrame:
    shared = encoded.sparkSession.sparkContext.broadcast(network)
    scored = map_partitions(
        encoded.select("doc_id", "tokens"),
        partial(_score_texts, shared),
        _SCORES_SCHEMA,
    )
    return scored.selectExpr(
        "*", "exp(try_divide(-log_likelihood, n_tokens)) AS pseudo_perplexity"
    )


def _score_texts(shared: Broadcast, batches: Batches) -> Batches:
    network = shared.value
    for batch in iter_slices(batches, "tokens", SLICE_BYTES // 2):
        tokens = Ragged.from_binary(batch["tokens"], id_type(network.n_symbols))
        log_likelihoods = tokens.sums(
            network.log_probabilities(*network.windows(tokens))
        )
        yield pa.record_batch(
            [batch["doc_id"], tokens.lengths, log_likelihoods],
            ["doc_id", "n_tokens", "log_likelihood"],
        )
