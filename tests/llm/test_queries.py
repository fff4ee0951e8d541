"""Test the corpus queries on the sample tables against SQL or Python reference implementations."""

import hashlib
import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from seamline.llm import queries, queries_sql
from seamline.llm.__main__ import main
from seamline.llm.bpe import PRETOKENIZE_PATTERN
from seamline.session import DEFAULTS
from tests.comparison import assert_same_table, rows


@pytest.fixture(scope="module")
def folder(sample_folder, tmp_path_factory):
    """Write a copy of the sample corpus with some null values and duplicate pages, and return its path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    replacements = {
        "documents": "if(doc_id % 23 = 0, NULL, text) AS text, if(doc_id % 2 = 0, NULL, source) AS source",
        "pages": "CASE WHEN page_id % 11 = 0 THEN NULL ELSE first(html) OVER (PARTITION BY page_id % 40) END AS html",
        "labels": "quality AS quality",
    }
    for name, replace_sql in replacements.items():
        table = duckdb.sql(
            f"SELECT * REPLACE ({replace_sql}) FROM '{sample_folder}/{name}.parquet'"
        )
        table.write_parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return sorted(zip(table[0].to_pylist(), table[column].fill_null("").to_pylist()))


@pytest.mark.parametrize(
    "name",
    ["near_copy_groups", "exact_copy_groups", "rule_verdicts", "archive_round_trip"],
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, folder), expected)


def test_token_digests(spark, folder):
    ranks = queries.load_standard_vocabulary().ranks
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = []
    for doc_id, text in read_column_by_id(folder, "documents", "text"):
        ids = reference_tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_digests(spark, folder)) == expected


def test_page_texts(spark, folder):
    expected = []
    for page_id, page in read_column_by_id(folder, "pages", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, text, len(text)))
    assert rows(queries.page_texts(spark, folder).drop("url")) == expected


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.quality_verdicts, queries.fluency_scores]
)
def test_returns_one_row_per_document(spark, folder, query):
    ids = [row[:1] for row in read_column_by_id(folder, "documents", "text")]
    assert rows(query(spark, folder).select("doc_id")) == ids


def test_cli_publishes_query_result(spark, configure, folder, tmp_path, capsys):
    for key, value in DEFAULTS.items():
        configure(key, value)
    main(["page_texts", "--input", folder, "--output", str(tmp_path)])
    assert_same_table(
        spark.read.parquet(capsys.readouterr().out.strip()),
        queries.page_texts(spark, folder),
    )
