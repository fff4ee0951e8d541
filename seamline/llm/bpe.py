"""Byte-level BPE encoding in overlapping chunks, so that one long text is the work of many tasks.

1. A text is cut into chunks that overlap, and each is pre-tokenised on its own. A chunk may begin in
   the middle of a piece, so its first boundaries are only guesses.
2. Neighbours are stitched at the first boundary in their overlap that both found. The pattern never
   looks back, so from there on the later chunk agrees with a reading of the whole text. Neighbours
   without a common boundary lie inside one long piece; they are joined and pre-tokenised again.
3. The pieces between two seams are encoded, and the ids are put back in order.

A text of one chunk has no seams, and is encoded where it is read.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline.functions.names import as_column
from seamline.llm.byte_pairs import Vocabulary
from seamline.llm.documents import whole_text
from seamline.llm.ragged import Ragged
from seamline.llm.tasks import map_slices

# The split pattern that goes with the byte-level rank files.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern reads fewer characters than this beyond a boundary. Those nearer a chunk's end may be false.
LOOKAHEAD_CHARS = 4

# The vocabulary is broadcast. Published ones have a few hundred thousand tokens at most.
MAX_VOCABULARY_SIZE = 1 << 20


@dataclass(frozen=True)
class ChunkingConfig:
    """A chunk starts every ``stride`` characters and runs ``overlap`` characters into the next."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not LOOKAHEAD_CHARS < self.overlap <= self.stride:
            raise ValueError(
                f"the overlap must be above {LOOKAHEAD_CHARS} and at most the stride"
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """For every row: the columns ``keep`` and the ``token_ids`` of its whole text, without special tokens.

    The ids do not depend on ``chunking``. A null or empty text has none. Ids of documents may be null or
    repeat, and repeated rows each get a result. Other columns are ignored, and an empty table gives an
    empty result.
    """
    shared = broadcast_vocabulary(docs, vocabulary)
    texts = docs.select(F.struct(*map(as_column, keep)).alias("row"), whole_text())
    schema = _extend_schema(texts.select("row"), "token_ids array<int>")
    is_long = F.length("text") > chunking.stride + chunking.overlap
    short = map_slices(texts.where(~is_long), partial(_encode_texts, shared), schema)
    long = _encode_in_chunks(texts.where(is_long), shared, chunking)
    return short.unionByName(long).select("row.*", "token_ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``token_ids`` end to end, replacing any column of that name.

    They stay bytes because a run of ids may end within a character. A null list is empty, and a list
    with a null or unknown id gives null.
    """
    names = encoded.drop("decoded").columns
    # Arrow functions cannot take a column with a dot in its name.
    plain = encoded.drop("decoded").toDF(
        *(name if name == "token_ids" else f"c{n}" for n, name in enumerate(names))
    )
    add_bytes = partial(_decode_ids, broadcast_vocabulary(encoded, vocabulary))
    return map_slices(
        plain, add_bytes, _extend_schema(plain, "decoded binary"), "token_ids"
    ).toDF(*names, "decoded")


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Broadcast, chunking: ChunkingConfig
) -> DataFrame:
    texts = texts.select("row", F.sha2("text", 256).alias("digest"), "text")
    chunks = map_slices(
        texts, partial(_split_into_chunks, chunking), _extend_schema(texts, "chunk int")
    )
    # This shuffle spreads a text's chunks over the cluster, and folds repeated rows into one.
    chunks = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("n_rows"))
    boundaries = "lengths array<int>, opening array<int>, closing array<int>"
    split = map_slices(
        chunks,
        partial(_pretokenize_chunks, chunking),
        _extend_schema(chunks, boundaries),
    )

    document = ["row", "digest", "n_rows"]
    in_order = Window.partitionBy(*document).orderBy("chunk")
    segments = (
        split.withColumn(
            "seam",
            F.array_min(F.array_intersect("closing", F.lead("opening").over(in_order))),
        )
        .withColumn("start", F.lag("seam", default=0).over(in_order))
        .withColumn("segment", F.count("start").over(in_order))
        .withColumn(
            "joins_next",
            F.col("seam").isNull() & F.lead("chunk").over(in_order).isNotNull(),
        )
        .withColumn(
            "text", F.expr(f"if(joins_next, left(text, {chunking.stride}), text)")
        )
        .repartition("digest", "row", "segment")
        .groupBy(*document, "segment")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("chunk", "text"))).text, ""
            ).alias("text"),
            F.when(F.count("*") == 1, F.first("lengths")).alias("lengths"),
            F.max("start").alias("start"),
            (F.count("*") * chunking.stride + F.max("seam")).alias("stop"),
        )
    )
    schema = _extend_schema(
        segments.select(*document, "segment"), "token_ids array<int>"
    )
    ids_in_order = F.flatten(
        F.sort_array(F.collect_list(F.struct("segment", "token_ids"))).token_ids
    )
    return (
        map_slices(segments, partial(_encode_segments, vocabulary), schema)
        .groupBy(*document)
        .agg(ids_in_order.alias("token_ids"))
        .select("row", "token_ids", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select("row", "token_ids")
    )


def _split_into_chunks(
    chunking: ChunkingConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    rows, numbers, chunks = zip(
        *(
            (row, number, text[start : start + chunking.stride + chunking.overlap])
            for row, text in enumerate(batch["text"].to_pylist())
            for number, start in enumerate(
                range(0, len(text) - chunking.overlap, chunking.stride)
            )
        )
    )
    cut = (
        batch.drop_columns("text")
        .take(list(rows))
        .append_column("text", pa.array(chunks, pa.string()))
    )
    return cut.append_column("chunk", pa.array(numbers, pa.int32()))


def _pretokenize_chunks(
    chunking: ChunkingConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Add the pieces' lengths, and the boundaries in either overlap, counted from that overlap's start."""
    added = {"lengths": [], "opening": [], "closing": []}
    trusted = chunking.overlap - LOOKAHEAD_CHARS
    for text in batch["text"].to_pylist():
        lengths = _piece_lengths(text)
        cuts = list(accumulate(lengths, initial=0))
        added["lengths"].append(lengths)
        added["opening"].append(
            [cut for cut in cuts[: chunking.overlap] if cut <= trusted]
        )
        last_cuts = [cut - chunking.stride for cut in cuts[-chunking.overlap - 1 :]]
        added["closing"].append([cut for cut in last_cuts if 0 <= cut <= trusted])
    for name, lists in added.items():
        batch = batch.append_column(name, pa.array(lists, pa.list_(pa.int32())))
    return batch


def _piece_lengths(text: str) -> list[int]:
    return list(map(len, PRETOKENIZE_PATTERN.findall(text, concurrent=False)))


def _pieces_between(
    text: str, lengths: list[int] | None, start: int, stop: int | None
) -> list[str]:
    cuts = (
        accumulate(lengths, initial=0)
        if lengths
        else accumulate(_piece_lengths(text[start:]), initial=start)
    )
    stop = len(text) if stop is None else stop
    return [text[first:last] for first, last in pairwise(cuts) if start <= first < stop]


def _encode_segments(vocabulary: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    extent = ["text", "lengths", "start", "stop"]
    pieces = map(_pieces_between, *batch.select(extent).to_pydict().values())
    return batch.drop_columns(extent).append_column(
        "token_ids", _encode_pieces(vocabulary.value, pieces)
    )


def _encode_texts(vocabulary: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    pieces = (
        PRETOKENIZE_PATTERN.findall(text, concurrent=False)
        for text in batch["text"].to_pylist()
    )
    return batch.drop_columns("text").append_column(
        "token_ids", _encode_pieces(vocabulary.value, pieces)
    )


def _encode_pieces(
    vocabulary: Vocabulary, pieces_by_row: Iterable[list[str]]
) -> pa.ListArray:
    pieces, firsts = [], [0]
    for of_row in pieces_by_row:
        pieces += of_row
        firsts.append(len(pieces))
    ids = vocabulary.encode(pa.array(pieces, pa.large_string()))
    return Ragged(ids.values, ids.offsets[firsts]).to_lists()


def _decode_ids(vocabulary: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("decoded", vocabulary.value.decode(batch["token_ids"]))


def broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Send a vocabulary of checked size to the executors of ``df``."""
    if vocabulary.size > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"a vocabulary of {vocabulary.size} tokens is too large to broadcast"
        )
    return df.sparkSession.sparkContext.broadcast(vocabulary)


def _extend_schema(df: DataFrame, added: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(added)])
