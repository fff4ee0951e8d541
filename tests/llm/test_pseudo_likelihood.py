import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seamline.llm.pseudo_likelihood import (
    FAN_IN,
    TrainingConfig,
    score,
    train,
    train_and_score,
)
from seamline.llm.queries import load_standard_vocabulary
from seamline.llm.ragged import Ragged
from seamline.llm.subwords import encode_subwords
from seamline.llm.window_network import MIN_SYMBOL_FREQUENCY, Network
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture
def network():
    untrained = Network.untrained(
        np.array([5.0, 1, 0, 9, 2, 2]), radius=2, width=4, seed=0
    )
    noise = np.random.default_rng(1).normal(0, 0.4, untrained.parameters.shape)
    return untrained.with_parameters(noise.astype(np.float32))


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def encode_texts(texts, vocabulary):
    return (
        encode_subwords(
            pa.array([text or "" for text in texts], pa.string()), vocabulary
        )
        .to_lists()
        .to_pylist()
    )


def reference_log_likelihood(network, token_ids):
    """Compute the pseudo-log-likelihood in pure Python, walking each token's hierarchical softmax path."""
    n_inputs = 2 * network.radius * network.width
    pad_id = network.n_symbols
    weights = network.parameters[pad_id + 1 :][:n_inputs].tolist()
    padded = [pad_id] * network.radius + token_ids + [pad_id] * network.radius
    total = 0.0
    for position, token in enumerate(token_ids):
        window = padded[position : position + 2 * network.radius + 1]
        del window[network.radius]
        inputs = [
            x for neighbour in window for x in network.parameters[neighbour].tolist()
        ]
        pre_activations = [
            sum(x * row[unit] for x, row in zip(inputs, weights))
            for unit in range(1, network.width)
        ]
        hidden = [1.0, *(max(-1.0, min(1.0, value)) for value in pre_activations)]
        for node, is_first_child in (
            divmod(branch, 2) for branch in network.turns[token].tolist()
        ):
            log_odds = sum(
                h * w
                for h, w in zip(
                    hidden, network.parameters[pad_id + 1 + n_inputs + node].tolist()
                )
            )
            total -= math.log1p(math.exp(-log_odds if is_first_child else log_odds))
    return total


def compute_log_probabilities(network, *sequences):
    return network.log_probabilities(
        *network.windows(
            Ragged.of(np.concatenate(sequences), list(map(len, sequences)))
        )
    )


def test_probabilities_at_a_position_sum_to_one(network):
    assert sum(
        math.exp(compute_log_probabilities(network, [0, 3, symbol, 1])[2])
        for symbol in range(6)
    ) == pytest.approx(1)


def test_context_is_bidirectional_and_does_not_cross_sequences(network):
    tokens = [0, 1, 2, 3, 4, 5, 0]
    affects_prediction = [
        compute_log_probabilities(network, [*tokens[:i], 3, *tokens[i + 1 :]])[3]
        != compute_log_probabilities(network, tokens)[3]
        for i in range(7)
    ]
    assert affects_prediction == [False, True, True, False, True, True, False]
    assert compute_log_probabilities(network, [1, 2], tokens)[2:] == pytest.approx(
        compute_log_probabilities(network, tokens)
    )


def test_training_step_matches_numerical_gradient(network):
    tokens = [0, 3, 3, 1, 4, 3, 5]
    numerical_gradient = np.zeros(network.parameters.shape)
    for index in np.ndindex(numerical_gradient.shape):
        perturbation = np.zeros_like(numerical_gradient)
        perturbation[index] = 1e-5
        plus, minus = (
            compute_log_probabilities(
                network.with_parameters(network.parameters + delta), tokens
            ).sum()
            for delta in (perturbation, -perturbation)
        )
        numerical_gradient[index] = (plus - minus) / 2e-5
    before = network.parameters.copy()
    network.learn(
        *network.windows(Ragged.of(np.array(tokens), [7])),
        1e4,
        np.full(len(before), 1e8, np.float32),
    )
    assert network.parameters - before == pytest.approx(numerical_gradient, abs=1e-3)


@settings(max_examples=200)
@given(
    st.lists(
        st.text()
        | st.text("ab \n.1é", max_size=300)
        | st.integers(40, 150).map("é".__mul__),
        max_size=5,
    )
)
def test_subword_encoding_round_trips(vocabulary, texts):
    decoded = vocabulary.decode(
        pa.array(encode_texts(texts, vocabulary), pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, vocabulary):
    """Every word is one token here, so shuffling the words shuffles all tokens."""
    rng = random.Random(1)
    words = [
        token.decode()
        for token in vocabulary.ranks
        if token[:1] == b" " and token[1:].isalpha()
    ]
    phrases = [rng.sample(words, 4) for _ in range(30)]
    texts = [
        [word for phrase in rng.choices(phrases, k=40) for word in phrase]
        for _ in range(620)
    ]
    texts = list(
        map(
            "".join,
            texts[:20] + [rng.sample(text, 160) for text in texts[:20]] + texts[20:],
        )
    )
    config = TrainingConfig(
        mask_rate=0.5, batch_size=128, worker_bytes=60_000, min_rounds=3
    )
    model = train(
        documents(spark, texts[40:]).repartition(20, "doc_id"), vocabulary, config
    )
    perplexities = [row[3] for row in rows(score(documents(spark, texts[:40]), model))]
    assert 10 * max(perplexities[:20]) < min(perplexities[20:])


def test_model_is_independent_of_partitioning_and_scores_match_reference(
    spark, configure, vocabulary
):
    texts = [generate_text(i, 150) for i in range(120)]
    docs_df = documents(spark, texts + texts[:1] * 60)
    config = TrainingConfig(worker_bytes=4500, max_rounds=2, batch_size=32)
    assert config.schedule(sum(map(len, texts + texts[:1] * 60)))[1] > FAN_IN
    model = train(docs_df.coalesce(1), vocabulary, config)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    repartitioned_model = train(docs_df.repartition(16, "doc_id"), vocabulary, config)
    assert np.array_equal(
        model.network.parameters, repartitioned_model.network.parameters
    )

    eval_texts = [texts[0], generate_text("unseen", 80), "Zürich 東京 \U0001f600", "a"]
    expected = [
        reference_log_likelihood(model.network, ids)
        for ids in encode_texts(eval_texts, vocabulary)
    ]
    assert [
        row[2] for row in rows(score(documents(spark, eval_texts), model))
    ] == pytest.approx(expected, rel=1e-5)


def test_rounds_and_workers_scale_with_corpus_size_within_bounds():
    sizes = [0, 5 << 20, 1 << 30, 100 << 40]
    assert [TrainingConfig().schedule(size) for size in sizes] == [
        (1, 1),
        (3, 1),
        (22, 24),
        (512, 8192),
    ]


def test_untrained_model_predicts_unigram_frequencies(spark, vocabulary):
    texts = [generate_text(i % 25, 200) for i in range(30)]
    counts = Counter(token for ids in encode_texts(texts, vocabulary) for token in ids)
    total = counts.total() * (
        1 + MIN_SYMBOL_FREQUENCY * (vocabulary.size - len(counts))
    )
    actual = [
        row[2]
        for row in rows(
            train_and_score(
                documents(spark, texts), vocabulary, TrainingConfig(epochs=0)
            )
        )
    ]
    expected = [
        sum(math.log(counts[token] / total) for token in ids)
        for ids in encode_texts(texts, vocabulary)
    ]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_edge_case_rows(spark, vocabulary):
    actual = train_and_score(
        make_edge_case_documents(spark),
        vocabulary,
        TrainingConfig(worker_bytes=50_000, max_rounds=2),
    ).collect()
    lengths = map(len, encode_texts([row[1] for row in EDGE_CASE_ROWS], vocabulary))
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], n) for row, n in zip(EDGE_CASE_ROWS, lengths)
    )
    assert all(
        1 < row.pseudo_perplexity < math.inf if row.n_tokens else row[2:] == (0, None)
        for row in actual
    )
    log_likelihood_by_id = {row.doc_id: row.log_likelihood for row in actual}
    assert log_likelihood_by_id[8] == pytest.approx(log_likelihood_by_id[-9])


def test_empty_table(spark, vocabulary):
    model = train(documents(spark, []), vocabulary)
    assert score(documents(spark, []), model).count() == 0
    assert (
        -math.inf
        < score(documents(spark, ["never seen"]), model).first().log_likelihood
        < 0
    )
