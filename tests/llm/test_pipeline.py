from collections import Counter

import pytest

import corpus_pipeline
from seamline.llm.bpe import decode
from seamline.llm.queries import load_standard_vocabulary
from seamline.scratch import get_scratch_folder
from seamline.tasks import ship_library
from tests.comparison import rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic two-source corpus: 60 clean texts, 20 low-quality texts, an exact duplicate and a near duplicate."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    texts = [generate_text(doc_id, 100) for doc_id in range(60)]
    texts += [
        generate_text(doc_id, 80).upper().replace(" ", "!! ### ")
        for doc_id in range(60, 80)
    ]
    texts += [texts[2], texts[4] + " one more"]
    data = [(doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(data, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_applies_all_stages_and_drops_intermediate_tables(spark, folder):
    ship_library(spark)
    existing_scratch_names = set(get_scratch_folder(spark).names())
    result = decode(
        corpus_pipeline.run(spark, folder), load_standard_vocabulary()
    ).collect()
    assert len(set(get_scratch_folder(spark).names()) - existing_scratch_names) == 1
    copy_counts = Counter(row.doc_id for row in result)
    assert set(range(0, 60, 2)) < set(copy_counts) < set(range(60))
    assert Counter(row.source for row in result) == pytest.approx(
        {"a": 60 * 5 / 7, "b": 60 * 2 / 7}, abs=1
    )
    assert all(
        row.decoded.decode() == generate_text(row.doc_id, 100)
        and row.n_tokens == len(row.token_ids)
        for row in result
    )


A, B, JUNK = (
    generate_text("a", 100),
    generate_text("b", 100),
    generate_text("junk", 80).upper().replace(" ", "!! ### "),
)


@pytest.mark.parametrize(
    ("stage", "given", "expected"),
    [
        (
            corpus_pipeline.keep_good,
            [
                (0, A),
                (0, A),
                (3, B),
                (None, B),
                (60, JUNK),
                (60, JUNK),
                (63, JUNK),
                (7, JUNK),
                (8, None),
                (9, " "),
            ],
            [(None, B), (0, A), (0, A), (3, B)],
        ),
        (
            corpus_pipeline.keep_distinct,
            [
                (5, A),
                (5, A),
                (6, A),
                (None, A),
                (1, B),
                (3, f"{B} "),
                (2, f" {B}"),
                (8, None),
                (9, ""),
            ],
            [(2, f" {B}"), (5, A), (8, None)],
        ),
        (
            corpus_pipeline.keep_dissimilar,
            [
                (5, A),
                (4, f"{A} more"),
                (4, f"{A} more"),
                (None, A),
                (None, A),
                (7, B),
                (6, B),
                (8, None),
                (9, None),
            ],
            [(None, A), (4, f"{A} more"), (6, B), (8, None), (9, None)],
        ),
    ],
    ids=["good", "distinct", "dissimilar"],
)
def test_filter_stage_handles_ties_and_duplicates(
    spark, folder, stage, given, expected
):
    docs = spark.createDataFrame(
        [(*row, "en", "web") for row in given], DOCUMENTS_SCHEMA
    )
    assert rows(stage(spark, docs, folder)) == [(*row, "en", "web") for row in expected]


def test_mixing_and_encoding_handle_ties_and_duplicates(spark, folder):
    """The 14-word budget allocates 10 words to source a and 4 to source b, giving sampling rates of 2.5 and 0.4."""
    data = [(1, "x", "en", "a")] * 2 + [(2, "y", "en", "a")] * 2
    data += [(3, "z", "en", "b")] * 5 + [(4, "z", "en", "b")] * 5
    mixed = corpus_pipeline.mix_sources(
        spark,
        spark.createDataFrame([*data, (5, None, "en", "a")], DOCUMENTS_SCHEMA),
        folder,
    )
    expected = [data[0]] * 5 + [data[2]] * 5 + [data[4]] * 2 + [data[9]] * 2
    assert rows(mixed) == expected
    ranks = load_standard_vocabulary().ranks
    expected_encoded = [
        (doc_id, lang, source, [ranks[text.encode()]], 1)
        for doc_id, text, lang, source in expected
    ]
    assert rows(corpus_pipeline.encode_texts(spark, mixed, folder)) == expected_encoded


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, folder)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert result.count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert set() < set(result.collect()) <= set(docs.collect())
    assert stage(spark, documents(spark, []), folder).count() == 0
