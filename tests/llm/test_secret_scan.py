"""Test the secret scanner. All credentials in this module are fake."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from seamline.llm.queries import secret_report
from seamline.llm.secret_scan import (
    TrainingConfig,
    features,
    find_candidates,
    scan,
    train_forest,
)
from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def generate_labelled_findings(seed, n):
    """Yield labelled findings in which each negative differs from a secret in only one of value, context and path."""
    rng = random.Random(seed)
    for i in range(n):
        token = (
            "".join(
                rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
            )
            + "7"
        )
        placeholder = "".join(
            rng.choices(["Your", "Token", "Here", "Example", "Value"], k=5)
        )
        yield [
            ("config/prod.env", "api_key = ", token, "", True),
            ("config/prod.env", "api_key = ", placeholder, "", False),
            ("config/prod.env", "checksum = ", token, "", False),
            ("tests/fixtures.py", "api_key = ", token, "", False),
        ][i % 4]


@pytest.fixture(scope="module")
def forest(spark):
    findings_df = spark.createDataFrame(
        [
            *generate_labelled_findings(1, 1200),
            (None,) * 5,
            (None, None, None, None, False),
        ],
        FINDINGS_SCHEMA,
    )
    return train_forest(findings_df, training=TrainingConfig(max_findings=800))


def test_classifies_held_out_findings_by_value_context_and_path(spark, forest):
    held_out = list(generate_labelled_findings(2, 200))
    data = [
        (n, f"{generate_text(n, 9)}\n{prefix}{value} {generate_text(n, 4)}", "en", path)
        for n, (path, prefix, value, *_) in enumerate(held_out)
    ]
    scanned_df = scan(spark.createDataFrame(data, DOCUMENTS_SCHEMA), forest)
    actual = rows(scanned_df.select("doc_id", "value", "is_secret"))
    assert [row[:2] for row in actual] == [
        (n, finding[2]) for n, finding in enumerate(held_out)
    ]
    assert sum(row[2] == finding[4] for row, finding in zip(actual, held_out)) >= 196
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(scanned_df))


def test_candidates_have_exact_spans_and_context(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\n"
        + "bm90IGEga2V5\n" * 4
        + "-----END RSA PRIVATE KEY-----"
    )
    values = [
        "s3_secret_access_key",
        "hunter22",
        "p4ss!",
        "AKIA" + "Q" * 16,
        pem_block,
        *["0123456789abcdef"] * 2,
    ]
    text = "\U0001f600 é {}='{}' at db://me:{}@host\ninternationalisation key: short {}\n{} {} {}".format(
        *values
    )
    candidates = find_candidates(documents(spark, [text])).orderBy("start").collect()
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )
    assert (candidates[1].before, candidates[1].after) == (
        "\U0001f600 é s3_secret_access_key='",
        "' at db://me",
    )
    assert (candidates[2].after, candidates[-1].end) == ("@host", len(text))


def test_quoted_values_are_extracted_in_full(spark):
    values = [
        "correct horse battery staple",
        r"it\'s a \"fine\", day; ok",
        "abcd",
        "x y" * 50_000,
        "left-open",
    ]
    text = 'password = "{}", \'pwd\': \'{}\' token := "{}" key="" key="{}"\nsecret="{} rest\n"'.format(
        *values
    )
    candidates = find_candidates(documents(spark, [text])).orderBy("start").collect()
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )


def test_compiled_forest_matches_fitted_tree_votes(spark, monkeypatch):
    models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    noisy_findings = [
        (*finding[:4], finding[4] != (i % 7 == 0))
        for i, finding in enumerate(generate_labelled_findings(3, 400))
    ]
    forest = train_forest(
        spark.createDataFrame(noisy_findings, FINDINGS_SCHEMA),
        training=TrainingConfig(n_trees=7),
    )

    scored_df = forest.score(
        spark.createDataFrame(list(generate_labelled_findings(4, 60)), FINDINGS_SCHEMA)
    )
    actual = scored_df.select(F.array(*features().values()), "score").collect()
    trees = models[0].trees
    expected_scores = [
        sum(tree.predict(Vectors.dense(x)) for tree in trees) / 7 for x, _ in actual
    ]
    assert [score for _, score in actual] == expected_scores
    assert len({score for _, score in actual}) > 2


def test_report_does_not_leak_secrets(spark, tmp_path):
    data = [
        *EDGE_CASE_ROWS,
        *[(11, "db://me:eyJ7@host", None, None)] * 2,
        (None, f"key={'ghp_' + 'Zq81' * 9}", "en", "web"),
    ]
    with_conflicting_columns(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("", "", "value", "", True)], FINDINGS_SCHEMA).write.parquet(
        str(tmp_path / "findings.parquet")
    )
    assert rows(secret_report(spark, str(tmp_path))) == [
        (None, 4, 44, "ghp_", 1, True),
        (11, 8, 12, None, 1, True),
    ]


def test_features_for_identifier_and_random_string(spark):
    findings_df = spark.createDataFrame(
        [("", "", "getUserName", "", None), ("", "", "a1B2", "", None)], FINDINGS_SCHEMA
    )
    feature_columns = features()
    actual = rows(
        findings_df.select(
            *(
                feature_columns[name]
                for name in ("n_chars", "transition_rate", "dictionary_coverage")
            )
        )
    )
    assert actual == [(4, 3 / 4, 0), (11, 4 / 11, 1)]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([None], 1), ([True], 1), ([False], 0)]
)
def test_training_with_at_most_one_label_class(spark, labels, score):
    forest = train_forest(
        spark.createDataFrame(
            [("", "", "value", "", label) for label in labels], FINDINGS_SCHEMA
        )
    )
    assert scan(documents(spark, ["password=hunter22"]), forest).first().score == score


def test_edge_case_rows(spark, forest):
    long_text = f"{'word ' * 200_000}token=Zq81Lm0Xv7Tb2Rk9"
    data = [
        *EDGE_CASE_ROWS,
        (11, long_text, None, None),
        (11, long_text, None, None),
        (None, "pwd:\t123456", None, None),
    ]
    result_df = scan(
        with_conflicting_columns(spark.createDataFrame(data, DOCUMENTS_SCHEMA)), forest
    )
    assert rows(result_df.select("doc_id", "start", "path")) == [
        (None, 5, None),
        (11, 1_000_006, None),
    ]
    assert result_df.where("score IS NULL").count() == 0


def test_empty_table(spark, forest):
    assert scan(documents(spark, []), forest).count() == 0
