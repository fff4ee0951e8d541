import random
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seamline.llm.bpe import PRETOKENIZE_PATTERN, ChunkingConfig, decode, encode
from seamline.llm.byte_pairs import Vocabulary
from seamline.llm.queries import load_standard_vocabulary
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return reference_encoding.encode_ordinary


@settings(max_examples=200)
@given(
    st.one_of(
        st.text("ae", max_size=130),
        st.text("the ingß日=.\n"),
        st.text("0123456789", max_size=130),
    )
)
def test_short_and_long_pretokens_match_tiktoken(vocabulary, expected_ids, text):
    assert vocabulary.encode(
        pa.array(PRETOKENIZE_PATTERN.findall(text), pa.string())
    ).values.tolist() == expected_ids(text)


def test_all_assigned_unicode_characters_match_tiktoken(vocabulary, expected_ids):
    characters = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    text = "".join(f"{character}'s\n\n" for character in characters)
    assert vocabulary.encode(
        pa.array(PRETOKENIZE_PATTERN.findall(text))
    ).values.tolist() == expected_ids(text)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(5, 5), ChunkingConfig(16, 9), ChunkingConfig(64, 32)]
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, expected_ids, chunking
):
    rng = random.Random(chunking.stride)
    parts = [
        "'",
        "'ll",
        "'re",
        "s",
        "l",
        " ",
        " ",
        "\n",
        "!",
        "7",
        "word",
        "é",
        "\U0001f600",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        "".join(
            rng.choice(parts) * rng.choice([1, 1, 1, 2, 3, 40])
            for _ in range(rng.randrange(40))
        )
        for _ in range(200)
    ]
    actual = rows(encode(documents(spark, texts), vocabulary, chunking=chunking))
    assert actual == [(doc_id, expected_ids(text)) for doc_id, text in enumerate(texts)]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    encoded_df = encode(
        make_edge_case_documents(spark),
        vocabulary,
        keep=["doc_id", "row", "a.b"],
        chunking=ChunkingConfig(200, 20),
    )
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded)
        for row in decode(encoded_df, vocabulary).collect()
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, tuple(expected_ids(text)), text.encode()) for doc_id, text in texts
    )


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [[partial_utf8_id], [], None, [0, vocabulary.size], [-1], [None]]
    decoded_df = decode(
        spark.createDataFrame(
            list(enumerate(token_id_lists)), "n int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        b"\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_empty_table(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0


def test_rejects_invalid_chunking_config_and_vocabulary():
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(100, 2)
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
