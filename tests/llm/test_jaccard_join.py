import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seamline.llm import candidates, jaccard_join
from seamline.llm.components import connected_components
from seamline.llm.jaccard_join import TaskSizes, drop_near_duplicates, similarity_join
from seamline.llm.prefixes import (
    SimilarityConfig,
    choose_matches,
    build_shingle_profiles,
)
from seamline.llm.ragged import Ragged
from seamline.llm.tiles import count_overlaps
from tests.comparison import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

TINY_TASKS = TaskSizes(
    block_bytes=20_000, cell_sets=8, cell_shingles=400, list_postings=3, direct_blocks=1
)


def brute_force_jaccard_join(texts, shingle_width=5, threshold_percent=75):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_width])
            for pos in range(max(len(words) - shingle_width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots, previous_roots = list(range(len(texts))), None
    while roots != previous_roots:
        roots, previous_roots = [
            min(roots[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ], roots
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def generate_near_duplicates(seed):
    """Generate a corpus with chained edits, exact duplicates and many short texts dominated by a shared passage."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, i), rng.choice([1, 4, 5, 6, 12, 60, 150]))
        for i in range(25)
    ]
    texts += [
        f"{generate_text('passage', 40)} {generate_text((seed, 'own', i), rng.randrange(14))}"
        for i in range(60)
    ]
    for _ in range(250):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["Ka", "ka", "LO", "É", "é"], k=rng.randrange(3)
            )
        texts.append(rng.choice(" \n\t").join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), TaskSizes()),
        (SimilarityConfig(), TINY_TASKS),
        (SimilarityConfig(2, 40, max_matches=3), TINY_TASKS),
    ],
)
def test_links_and_components_match_brute_force(spark, similarity, sizes):
    texts = generate_near_duplicates(similarity.percent + sizes.cell_sets)
    result = similarity_join(documents(spark, texts), similarity, sizes)
    assert rows(result) == brute_force_jaccard_join(
        texts, similarity.width, similarity.percent
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_tile_count_scales_linearly_with_group_size(spark, monkeypatch, count_links):
    """In one group, all pairs are near duplicates. In the other, the shared passage is just too short to meet the threshold."""
    base_words = generate_text("group", 200).split()
    texts = generate_near_duplicates(3)[:100] + [
        " ".join([*base_words[:pos], f"edit{pos}", *base_words[pos + 1 :]])
        for pos in range(200)
    ]
    texts += [
        f"{generate_text('long passage', 160)} own{i} {generate_text(i, 39)}"
        for i in range(200)
    ]
    tile_counts = []
    original_map_partitions = jaccard_join.map_partitions

    def map_partitions_spy(tiles, *args):
        tile_counts.append(tiles.where("ours[0].n_shingles = 196").count())
        return original_map_partitions(tiles, *args)

    monkeypatch.setattr(jaccard_join, "map_partitions", map_partitions_spy)
    result = similarity_join(
        documents(spark, texts), sizes=TaskSizes(cell_sets=8), count_links=count_links
    )
    assert rows(result) == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(texts)
    ]
    n_cells = 400 // 8
    assert sum(tile_counts) < 4 * n_cells


def generate_templated_texts(n_texts, n_sentences, header=""):
    """Generate texts of eight sentences from a common pool, so all shingles are shared except those spanning sentences."""
    rng = random.Random(n_texts)
    sentence_pool = [
        generate_text(("sentence", i), rng.randint(16, 30)) for i in range(n_sentences)
    ]
    return [" ".join([header, *rng.sample(sentence_pool, 8)]) for _ in range(n_texts)]


@pytest.mark.parametrize(
    "header", ["", generate_text("header", 300)], ids=["bare", "long header"]
)
def test_prunes_candidates_and_splits_skewed_posting_lists_for_templated_texts(
    spark, monkeypatch, header
):
    n_texts = 4000
    sizes = TaskSizes(list_postings=32)
    metrics = {}
    original_meetings = candidates._meetings
    original_verify = jaccard_join._verify

    def meetings_spy(postings):
        posting_counts = postings.where("facing = 0").groupBy("shingle").count()
        metrics["longest list"] = posting_counts.agg({"count": "max"}).first()[0]
        metrics["largest key"] = (
            postings.groupBy("shingle", "part", "facing")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_meetings(postings)

    def verify_spy(tiles, similarity):
        pair_count_expr = "if(theirs IS NULL, size(ours) * (size(ours) - 1) / 2, size(ours) * size(theirs))"
        metrics["examined"] = tiles.selectExpr(
            f"nvl(sum({pair_count_expr}), 0)"
        ).first()[0]
        return original_verify(tiles, similarity)

    monkeypatch.setattr(candidates, "_meetings", meetings_spy)
    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    texts = generate_templated_texts(n_texts - 1, 300, header)
    result = similarity_join(
        documents(spark, [*texts, f"{texts[7]} and more"]), sizes=sizes
    )
    assert rows(result.where("component_id = 7").select("doc_id", "n_links")) == [
        (7, 1),
        (n_texts - 1, 1),
    ]
    assert metrics["examined"] < n_texts * (n_texts - 1) / 2 / 1000
    assert metrics["largest key"] < 2 * sizes.list_postings < metrics["longest list"]


def test_templated_texts_match_brute_force(spark):
    texts = generate_templated_texts(300, 12)
    expected = brute_force_jaccard_join(texts)
    assert sum(n_links > 0 for *_, n_links in expected) > 20
    assert (
        rows(
            similarity_join(documents(spark, texts), sizes=TaskSizes(list_postings=16))
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u",
        "p q r s t u v",
        "one two",
        "One  Two",
        "one",
    ]
    expected = [
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 2, 2, 0),
        (3, 3, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
    ]
    assert rows(similarity_join(documents(spark, texts))) == expected


def test_prefix_extends_while_savings_exceed_cost():
    frequencies = np.full(100, 8.0)
    assert choose_matches(frequencies, basic_prefix=25, size=100, max_matches=16) == 16
    assert choose_matches(frequencies, basic_prefix=1, size=100, max_matches=16) == 1
    frequencies[28:] = 1e6
    assert choose_matches(frequencies, basic_prefix=25, size=100, max_matches=16) == 4


def test_prefixes_vary_by_document_and_are_omitted_for_unique_documents(spark):
    texts = [*generate_near_duplicates(4), generate_text("alone", 50)]
    profiles = (
        build_shingle_profiles(documents(spark, texts), SimilarityConfig())
        .select("doc_id", "offer.matches")
        .collect()
    )
    assert len({row.matches for row in profiles}) > 3
    assert dict(profiles)[len(texts) - 1] is None


@settings(max_examples=50)
@given(
    *[
        st.lists(
            st.sets(st.integers(-60, 60), min_size=1, max_size=8),
            min_size=1,
            max_size=50,
        )
    ]
    * 2
)
def test_overlaps_are_intersection_sizes(left, right):
    sides = [
        Ragged.of(np.array([x for row in side for x in row]), list(map(len, side)))
        for side in (left, right)
    ]
    assert count_overlaps(*sides).tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    result = rows(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).select("node", "root")
    )
    assert result == [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 1300), 2000]
    ]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = rows(similarity_join(docs).select("doc_id", "component_id", "n_links"))
    assert result[:5] == [
        (None, None, 0),
        (None, None, 0),
        (-9, -9, 1),
        (1, 1, 1),
        (1, 1, 1),
    ]
    assert result[5:] == [
        (8, -9, 1) if n == 8 else (n, n, 0)
        for n in (2, 3, 4, 5, 6, 7, 8, 10, 10, 2**63 - 1)
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in rows(deduplicated)] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        10,
        10,
        2**63 - 1,
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_input_and_blank_texts(spark, texts):
    assert rows(similarity_join(documents(spark, texts))) == [
        (n, 0, n, 0) for n in range(len(texts))
    ]


def test_heavily_duplicated_row_is_split_across_blocks(spark):
    text = generate_text("repeated", 100)
    data = [(7, text)] * 400 + [(3, f"{text} more"), (9, generate_text("other", 100))]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    # A shingle set has one non-null `offer` per block that contains it, so this counts blocks.
    assert (
        build_shingle_profiles(docs, SimilarityConfig(), 20_000)
        .where("doc_id = 7 AND offer IS NOT NULL")
        .count()
        > 10
    )
    joined = similarity_join(docs, sizes=TaskSizes(block_bytes=20_000))
    assert rows(joined) == [(3, 97, 3, 400), *[(7, 96, 3, 400)] * 400, (9, 96, 9, 0)]
