"""Column expressions for tokenizing documents, and helpers for applying an operator's decisions to its input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import as_column
from seamline.llm.bloom import MAX_KEYS, with_bloom_test
from seamline.operators.joins import join_skewed, union_by_name
from seamline.scratch import stage_and_clean_up

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A row key has at most 41 characters, so this many keys and their counts stay under 25 MB.
MAX_BROADCAST_KEYS = 250_000


def whole_text(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.nvl(as_column(name).cast("string"), F.lit("")).alias(name)


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside an array lambda Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null row key from the id, text and ``extra_cols``. The id may be null or duplicated."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text", *extra_cols)).alias("row_key")


def with_row_keys(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``row_key``, ``doc_id``, a non-null ``text``, and ``extra_cols`` cast to string."""
    string_cols = [
        column.cast("string").alias(name) for name, column in extra_cols.items()
    ]
    return docs.select(
        row_key(*extra_cols.values()),
        F.col("doc_id").cast("long"),
        whole_text(),
        *string_cols,
    )


def with_copies(
    docs: DataFrame,
    key: Column,
    compute_decisions: Callable[[], DataFrame],
    copies: Column,
) -> DataFrame:
    """Drop or replicate rows of ``docs`` so that each ``key`` appears ``copies`` times. Row values are unchanged.

    ``compute_decisions`` returns one row with a ``row_key`` per input row, and ``copies`` is an aggregate over those.
    Only keys whose row count changes stay staged. Texts are shuffled only if there are too many such keys to
    broadcast. In that case a Bloom filter prefilters the rows, provided the keys fit within its size limit.
    """
    aggregates = F.count("*").alias("n_rows"), copies.alias("copies")
    changes = stage_and_clean_up(
        lambda: compute_decisions()
        .groupBy("row_key")
        .agg(*aggregates)
        .where("copies != n_rows")
    )
    metrics = changes.selectExpr(
        "count(*) AS n_keys", "count_if(copies % n_rows > 0) AS n_uneven"
    ).first()
    # Nest the caller's columns in a struct to avoid name collisions with the operator's columns.
    rows = docs.select(key, F.struct("*").alias("row"))
    parts = []
    if MAX_BROADCAST_KEYS < metrics["n_keys"] <= MAX_KEYS:
        flagged = with_bloom_test(rows, changes, "row_key", metrics["n_keys"])
        rows = flagged.where("may_be_listed")
        parts = [flagged.where("NOT may_be_listed").select("row")]
    if metrics["n_keys"] <= MAX_BROADCAST_KEYS:
        joined = rows.join(F.broadcast(changes), "row_key", "left")
    else:
        joined = join_skewed(rows, changes, ["row_key"], "left")

    joined = joined.fillna({"n_rows": 1, "copies": 1})
    parts.append(_repeat_rows(joined, "if(copies % n_rows = 0, copies DIV n_rows, 0)"))
    if metrics["n_uneven"]:
        # Deduplicate first when the target count is not a multiple of the key's row count.
        parts.append(
            _repeat_rows(
                joined.where("copies % n_rows > 0").dropDuplicates(["row_key"]),
                "copies",
            )
        )
    return union_by_name(*parts).select("row.*")


def _repeat_rows(rows: DataFrame, count_expr: str) -> DataFrame:
    return rows.selectExpr(
        "row", f"explode(array_repeat(0, int({count_expr})))"
    ).select("row")
