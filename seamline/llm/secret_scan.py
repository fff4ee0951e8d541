"""Secret detection: broad regexes extract candidates, and a random forest filters out false positives.

A *finding* is a candidate ``value``, its document's ``path``, and the context ``before`` and ``after`` it on
the same line. The forest is trained on labelled findings and converted to a single SQL expression, so
scanning uses only built-in Spark functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, as_column
from seamline.llm.documents import with_row_keys, let, whole_text
from seamline.scratch import release, stage_with_metrics

CONTEXT_CHARS = 48

_KEY_NAME = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?)"
_OPERATOR = r"""(?::=|[:=]>?)[ \t]{0,3}["']?"""
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{4,}}+(?={quote})" for quote in "\"'"
)
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+(?:-----END [A-Z ]{0,36}-----)?",
        # Values assigned to credential-like names (up to the closing quote, if any), and passwords in URLs.
        rf"""(?=[:=])(?<={_KEY_NAME}["']?[ \t]{{0,3}}){_OPERATOR}(?:{_QUOTED}|[^\s"',;]{{6,}}+)""",
        r":(?<=://[^\s:/@]{1,64}:)[^\s@/]{4,}+(?=@)",
        # Long tokens that contain a digit or a case change.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z])|A[KS]IA)[\w+/-]++",
    ]
)

# Known prefixes of common API keys, JWTs and private keys.
ISSUER_PREFIX_PATTERN = r"^(?:A[KS]IA(?=[A-Z0-9]{16}$)|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ|-----BEGIN)"

# Minimum key length across issuers. Shorter values with a matching prefix must not leak into the report.
MIN_ISSUED_KEY_CHARS = 20

# Context keywords and path segments that make a candidate more or less likely to be a credential.
CREDENTIAL_WORDS = r"pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?|bearer|authorization|://[^\s:/@]+"
HARMLESS_WORDS = r"commit|revision|sha\d*|md5|hash|checksum|digest|integrity|etag|uuid|(?<![a-z])id|order|version"
SAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|replace|e\.g\."
SAMPLE_PATH_PATTERN = r"(?i)(?:^|[/_.-])(?:tests?|specs?|fixtures?|examples?|samples?|docs?|readme|md|lock|sum)(?:$|[/_.-])"
CONFIG_PATH_PATTERN = r"(?i)(?:^|[/_.-])(?:env|conf|config|settings|secrets?|credentials|deploy|prod|ya?ml|ini)(?:$|[/_.-])"

# Common words in identifiers and placeholders, in alphabetical order.
DICTIONARY = """
    access account admin api app archive auth base bucket build cache change class client cloud code config content
    create data database default demo dev document download dummy enter env error event example factory fake field
    file find folder from get group handler header here home http image index info input insert item key list load
    local login main manager message model module name new none null number object option output page pass password
    path placeholder private prod product project public query read redacted release replace report request
    resource response sample search secret server service session set settings source static storage store string
    system table temp test text this time todo token type update user value version view with word write your
""".split()


@dataclass(frozen=True)
class TrainingConfig:
    """Random forest settings. Training uses at most ``max_findings`` labelled findings, sampled by hash."""

    max_findings: int = 20_000
    n_trees: int = 25
    max_depth: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are SQL expressions over ``features``, returning 1 for a secret and 0 otherwise."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify the finding as a secret."""
        unscored_df = findings.drop("score")
        feature_cols = (
            feature.alias(name) for name, feature in features(self.dictionary).items()
        )
        # Inside aggregate() the trees are interpreted, which avoids exceeding codegen size limits on large forests.
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda acc, vote: acc + vote
        )
        # Emit features from a generator so that a filter on the score does not inline them into every tree split.
        features_df = unscored_df.select(
            F.struct("*").alias("row"), F.inline(F.array(F.struct(*feature_cols)))
        )
        return features_df.select("row.*", (votes / len(self.trees)).alias("score"))


def scan(
    docs: DataFrame,
    forest: Forest,
    path: ColumnOrName = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score the output of ``find_candidates`` and set ``is_secret`` where ``score`` is at least ``threshold``."""
    return forest.score(find_candidates(docs, path)).withColumn(
        "is_secret", F.col("score") >= threshold
    )


def redact_findings(findings: DataFrame) -> DataFrame:
    """Drop all text from the output of ``scan`` except ``issuer``, the public prefix of a service's keys."""
    prefix = F.nullif(F.regexp_extract("value", ISSUER_PREFIX_PATTERN, 0), F.lit(""))
    issuer = F.when(F.length("value") >= MIN_ISSUED_KEY_CHARS, prefix).alias("issuer")
    return findings.select("doc_id", "start", "end", issuer, "score", "is_secret")


def find_candidates(docs: DataFrame, path: ColumnOrName = "source") -> DataFrame:
    """Return each candidate finding with its ``doc_id`` and zero-based code point offsets ``[start, end)``.

    A quoted value extends to its closing quote, including spaces and escaped quotes.

    Null or empty text yields no findings; null paths and IDs are passed through. Duplicate rows are
    reported once. Texts are never truncated, and only the findings are shuffled. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = with_row_keys(docs, path=as_column(path))
    matches = let(
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0), _with_context
    )
    matches_df = (
        texts.select("row_key", "doc_id", "path", F.inline(matches))
        .repartition("row_key")
        .distinct()
    )

    match_window = Window.partitionBy("row_key").orderBy("place")
    end = F.sum(F.col("n_skipped") + F.length("match")).over(match_window)
    operator = F.regexp_extract("match", f"^{_OPERATOR}", 0)
    value = F.substr(F.col("match"), F.length(operator) + 1)
    before = F.concat_ws(
        "", F.lag(F.concat("leading", "match")).over(match_window), "leading", operator
    )
    return matches_df.select(
        "doc_id",
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        "path",
        F.substring_index(F.right(before, F.lit(CONTEXT_CHARS)), "\n", -1).alias(
            "before"
        ),
        value.alias("value"),
        F.substring_index("trailing", "\n", 1).alias("after"),
    )


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    training: TrainingConfig = TrainingConfig(),
) -> Forest:
    """Train a random forest on findings labelled with a boolean ``is_secret``.

    Rows with a null label are dropped; other nulls are treated as empty strings. With no labelled
    findings there is no basis for rejecting a candidate, so the forest classifies all of them as secrets.
    """
    feature_cols = features(dictionary)
    labelled_df = findings.where("is_secret IS NOT NULL").select(
        F.array(*feature_cols.values()).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
        (
            F.shiftrightunsigned(F.xxhash64("path", "before", "value", "after"), 11)
            / 2.0**53
        ).alias("draw"),
    )
    downsampled_df = labelled_df.where(
        F.col("draw") * labelled_df.count() < 2 * training.max_findings
    )
    train_df, label_stats = stage_with_metrics(
        downsampled_df.orderBy("draw", "label").limit(training.max_findings),
        least="min(label)",
        most="max(label)",
    )
    if label_stats["least"] == label_stats["most"]:
        trees = ["0" if label_stats["most"] == 0 else "1"]
    else:
        classifier = RandomForestClassifier(
            numTrees=training.n_trees, maxDepth=training.max_depth, seed=training.seed
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        trees = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(feature_cols))
            for tree in model.trees
        ]
    release(train_df)
    return Forest(tuple(trees), tuple(dictionary))


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Return the feature expressions for a finding, keyed by name and cast to double."""
    value, before, after, path = map(whole_text, ("value", "before", "after", "path"))
    length = F.greatest(F.length(value), F.lit(1))
    context = F.concat_ws(" ", before, after)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_ratio(pattern: str) -> Column:
        return (
            F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
        ) / length

    feature_cols = {
        "n_chars": F.length(value),
        "transition_rate": (
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "syllable_rate": F.regexp_count(
            value, F.lit("[B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z][aeiouy]")
        )
        / length,
        "repeat_rate": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]+"),
        "upper_share": match_ratio("[A-Z]+"),
        "hex_share": match_ratio("[0-9A-Fa-f]+"),
        "separator_share": match_ratio("[_/.-]+"),
        "space_share": match_ratio(" +"),
        "bracket_share": match_ratio(r"[<>(){}\[\]]+"),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "plain_word": value.rlike(r"^\p{L}\p{Ll}*\W?$"),
        "issuer_prefix": value.rlike(ISSUER_PREFIX_PATTERN),
        "sample_path": path.rlike(SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(CONFIG_PATH_PATTERN),
        "quoted": before.rlike("[\"']$"),
        "in_web_address": F.concat(before, F.left(value, F.lit(2))).rlike(
            r"(?i)(?:https?://|www\.)\S*$"
        ),
        "follows_credential_word": before.rlike(rf"(?i)(?:{CREDENTIAL_WORDS})\W*$"),
        "follows_harmless_word": before.rlike(rf"(?i)(?:{HARMLESS_WORDS})\W*$"),
        "near_credential_word": context.rlike(f"(?i){CREDENTIAL_WORDS}"),
        "near_sample_word": context.rlike(f"(?i){SAMPLE_WORDS}"),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}


def _with_context(matches: Column) -> Column:
    """Pair each match with the unmatched text around it, so all offsets come from one pass over the text."""

    def attach_context(gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, i: F.struct(
                i.alias("place"),
                match.alias("match"),
                F.length(gaps[i]).alias("n_skipped"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("leading"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("trailing"),
            ),
        )

    return F.when(
        F.size(matches) > 0, let(F.split("text", CANDIDATE_PATTERN), attach_context)
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a fitted tree's pre-order ``toDebugString`` lines to nested SQL ``if`` expressions."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return str(round(float(line.split()[-1])))
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
