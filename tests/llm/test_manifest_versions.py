"""Tests for manifest versioning, using synthetic edits and tampered manifests."""

from collections import Counter
from dataclasses import replace

import pytest

from seamline import IntegrityError
from seamline.llm.manifest_versions import (
    find_changed_keys,
    open_manifest,
    publish_manifest,
)
from seamline.llm.merkle import TreeConfig, build_manifest
from seamline.scratch import temporary_tables
from tests.comparison import rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS

SHAPE = TreeConfig(("doc_id", "text", "lang", "source"))
BEFORE = [
    *EDGE_CASE_ROWS,
    *((n, f"text {n}", "en", f"site {n % 3}") for n in range(100, 130)),
]
EDITS = [
    (101, "Text 101", "en", "site 2"),
    (104, "text 104", "en", "site 9"),
    (500, "new", None, None),
    EDGE_CASE_ROWS[6],
]
AFTER = [*(row for row in BEFORE[1:] if row[0] not in (5, 6, 101, 104)), *EDITS]


def make_manifest(spark, data):
    return build_manifest(spark.createDataFrame(data, DOCUMENTS_SCHEMA), SHAPE)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish two versions, drop their temporary tables, and return the directory and both root hashes."""
    location = str(tmp_path_factory.mktemp("manifests"))
    with temporary_tables():
        return location, *(
            publish_manifest(make_manifest(spark, data), location).root
            for data in (BEFORE, AFTER)
        )


def test_published_version_verifies_only_its_own_rows(spark, published):
    location, first_root, latest_root = published
    assert (
        open_manifest(spark, location).root,
        open_manifest(spark, location).shape,
    ) == (latest_root, SHAPE)
    audit = open_manifest(spark, location, first_root).verify(
        spark.createDataFrame(AFTER, DOCUMENTS_SCHEMA)
    )
    assert rows(audit.where("NOT verified").select("key")) == [(101,), (104,), (500,)]
    with pytest.raises(IntegrityError, match="no manifest"):
        open_manifest(spark, location, "0" * 64)


def test_tampered_manifest_with_trusted_root_verifies_no_rows(
    spark, published, tmp_path
):
    location, first_root, _ = published
    publish_manifest(
        replace(open_manifest(spark, location), root=first_root), str(tmp_path)
    )
    audit = open_manifest(spark, str(tmp_path), first_root).verify(
        spark.createDataFrame(AFTER, DOCUMENTS_SCHEMA)
    )
    assert audit.where("verified").isEmpty()


def test_changed_keys_match_table_diff(spark, published):
    location, *roots = published
    before, after = (open_manifest(spark, location, root) for root in roots)
    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in [(AFTER, BEFORE), (BEFORE, AFTER)]
    )
    change_types = {
        None: "added",
        1: "removed",
        5: "removed",
        6: "removed",
        101: "changed",
        104: "changed",
        500: "added",
    }
    assert change_types.keys() == (added + removed).keys()
    assert rows(find_changed_keys(before, after)) == [
        (key, added[key], removed[key], change_type)
        for key, change_type in change_types.items()
    ]
    assert rows(find_changed_keys(after, after)) == []
    with pytest.raises(ValueError, match="shapes"):
        find_changed_keys(before, replace(after, shape=replace(SHAPE, fanout=2)))


def test_empty_manifest_can_be_published_and_diffed(spark, published, tmp_path):
    publish_manifest(make_manifest(spark, []), str(tmp_path))
    empty_manifest = open_manifest(spark, str(tmp_path))
    changes = find_changed_keys(empty_manifest, open_manifest(spark, published[0]))
    assert empty_manifest.root is None and rows(
        changes.groupBy("change").sum("n_added")
    ) == [("added", len(AFTER))]
