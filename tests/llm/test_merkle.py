import random
import re

import pytest
from pyspark.sql import functions as F

from seamline.llm import queries
from seamline.llm.merkle import (
    TreeConfig,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.comparison import get_physical_plan, capture_write_plans, rows
from tests.llm import plain_merkle
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
)

FIELDS = ("doc_id", "text", "lang", "source")


def assert_matches_reference_tree(manifest, data):
    entries = [(row[3], row[0], plain_merkle.hash_leaf(*row)) for row in data]
    expected = plain_merkle.manifest(entries, manifest.shape.fanout)
    result = (
        manifest.proofs().withColumn("digest", proof_digest(F.col("proof"))).collect()
    )
    assert sorted(
        ((*row[:4], list(map(tuple, row.proof))) for row in result), key=repr
    ) == sorted(expected, key=repr)
    assert all(
        row.digest == plain_merkle.digest(*map("".join, row.proof)) for row in result
    )
    assert manifest.root == expected[0][3]
    assert {row.subroot for row in manifest.subroots.collect()} == {
        row[2] for row in expected
    }


@pytest.mark.parametrize(
    ("fanout", "sizes"),
    [
        (16, [1, 2, 15, 16, 17, 256, 257, 600]),
        (2, [1, 2, 3, 5, 9]),
        (16, [1]),
        (16, [17]),
    ],
)
def test_trees_and_proofs_match_reference_implementation(spark, fanout, sizes):
    # The second and third sources would sort in the opposite order by UTF-16 code unit.
    sources = [None, "\U0001f600", "～", "", "a", "B", "é", "b"]
    row_sources = [source for source, size in zip(sources, sizes) for _ in range(size)]
    doc_ids = random.Random(fanout).sample(range(-50, 5000), len(row_sources))
    data = [
        (doc_id, f"tëxt {doc_id}", "en", source)
        for doc_id, source in zip(doc_ids, row_sources)
    ]
    manifest = build_manifest(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA), TreeConfig(FIELDS, fanout=fanout)
    )
    assert_matches_reference_tree(manifest, data)


def test_only_changed_and_unknown_rows_fail_verification(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    data = [(n, f"text {n}", "en", f"site {n % 3}") for n in range(60)]
    manifest = build_manifest(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA), TreeConfig(FIELDS)
    )
    changed = [
        (0, "Text 0", "en", "site 0"),
        (1, "text 1", None, "site 1"),
        (2, "text 2", "en", "site 0"),
    ]
    changed += [(3, "text 3e", "n", "site 0"), (99, "text 4", "en", "site 1")]
    audit = manifest.verify(spark.createDataFrame(changed + data[4:], DOCUMENTS_SCHEMA))
    audit_by_key = {row.key: row for row in audit.collect()}

    assert sorted(key for key, row in audit_by_key.items() if not row.verified) == [
        0,
        1,
        2,
        3,
        99,
    ]
    assert tuple(audit_by_key[99]) == (99, None, None, manifest.root, None, None, False)
    for row in changed[:-1] + data[4:]:
        assert audit_by_key[row[0]].folded_root == plain_merkle.fold(
            plain_merkle.hash_leaf(*row), audit_by_key[row[0]].proof
        )
    assert not any(
        re.search("SinglePartition|Python|Arrow|Cartesian", plan)
        for plan in [*plans, get_physical_plan(audit)]
    )


def test_edge_case_rows(spark):
    internal_columns = (
        "key group leaf position run node proof root one presented".split()
    )
    docs = make_edge_case_documents(spark).select(
        "*", *(F.lit(0).alias(name) for name in internal_columns)
    )
    manifest = build_manifest(docs, TreeConfig(FIELDS, fanout=3))
    assert_matches_reference_tree(manifest, EDGE_CASE_ROWS)
    assert rows(manifest.verify(docs).groupBy("verified").count()) == [
        (True, len(EDGE_CASE_ROWS))
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(documents(spark, []), TreeConfig(FIELDS))
    assert manifest.root is None and rows(manifest.proofs()) == []
    assert rows(manifest.verify(documents(spark, ["a"])).select("key", "verified")) == [
        (0, False)
    ]


def test_every_membership_proof_reconstructs_root(spark, sample_folder):
    proofs = queries.membership_proofs(spark, sample_folder)
    valid_proofs = proofs.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root")
    )
    assert (
        valid_proofs.count()
        == queries.read_table(spark, sample_folder, "documents").count()
    )
