"""Rule-based quality filtering using per-document signals and per-host boilerplate detection.

Uses native Spark expressions only. Lines are shuffled as hashes; the text is shuffled once, and
only if the caller selects the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, as_column
from seamline.llm.documents import WHITE_SPACE, with_row_keys, let, words
from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents, or in
    more than ``max_line_share`` of them and in at least ``min_line_documents``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_line_documents: int = 5
    max_line_documents: int = 100
    max_line_share: float = 0.02
    max_removed_percent: int = 50


def apply_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality signals, ``text`` with boilerplate removed, and ``kept`` flag.

    Signals are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any repeated 8-word
    window). ``base_failed`` flags documents with too few words or too much repetition. ``depleted``
    flags those that lose too many words, or have too few left, after ``n_removed_lines`` lines are dropped.

    Boilerplate matching normalises case, numbers and whitespace. Null text is treated as empty and fails;
    null hosts are grouped together. Duplicate rows count as one document, but each gets an output row.
    Thresholds are inclusive: a count equal to a limit passes. Texts are never truncated. Other columns
    are ignored, and empty input returns an empty result.
    """
    texts = with_row_keys(docs, host=as_column(host))
    signals_df = texts.select(
        "row_key", "doc_id", "text", F.inline(F.array(_compute_signals(F.col("text"))))
    )
    joined_df = signals_df.join(
        _find_boilerplate_lines(texts, limits), "row_key", "left"
    )

    n_words = F.col("n_words")
    n_removed = F.nvl(F.col("n_removed_words"), F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_remaining
    return joined_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.nvl(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        F.nvl(_remove_lines(F.col("text"), F.col("removed")), F.col("text")).alias(
            "text"
        ),
    )


def _find_boilerplate_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line indices and their total word count for each document with boilerplate."""
    normalised = words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = stage(
        texts.select(
            "row_key",
            "host",
            F.posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .where(_has_word(F.col("line")))
        .withColumn("line", normalised)
        .select(
            "row_key",
            "host",
            "place",
            F.xxhash64("line").alias("line"),
            F.size("line").alias("n_words"),
        )
    )
    host_counts = stage(
        lines.groupBy("host").agg(F.count_distinct("row_key").alias("host_documents"))
    )
    n_documents = F.col("n_documents")
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("row_key").alias("n_documents")
    )
    exceeds_max = n_documents > limits.max_line_documents
    meets_min = n_documents >= limits.min_line_documents
    frequent_lines = stage(
        join_skewed(line_counts.where(exceeds_max | meets_min), host_counts, ["host"])
        .where(
            exceeds_max
            | (n_documents > limits.max_line_share * F.col("host_documents"))
        )
        .select("host", "line")
    )
    boilerplate_df = stage(
        join_skewed(lines, frequent_lines, ["host", "line"], "semi")
        .select("row_key", "place", "n_words")
        .distinct()
        .groupBy("row_key")
        .agg(
            F.collect_list("place").alias("removed"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )
    release(lines, host_counts, frequent_lines)
    return boilerplate_df


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def _compute_signals(text: Column) -> Column:
    def build_signals_struct(tokens: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), _has_word), _count_duplicates
            ),
            "n_repeat_words": let(
                _window_hashes(tokens, REPEAT_WINDOW), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    return let(words(text), build_signals_struct)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(tokens: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` words by recursively combining its halves."""
    if width == 1:
        return tokens
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.greatest(F.size(half_hashes) - shift, F.lit(0))
        first = F.slice(half_hashes, 1, n_windows)
        second = F.slice(half_hashes, 1 + shift, n_windows)
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return let(_window_hashes(tokens, width - shift), combine_halves)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == F.get(sorted_windows, i - 1).hash) | (
                window.hash == F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
