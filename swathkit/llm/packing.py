"""Split tokenized documents into pieces, and pack the pieces into sequences with little padding."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.llm.arrays import slice_by_bytes
from swathkit.llm.frames import (
    assign_cumulative_offsets,
    nest_row,
    materialize,
    create_local_df,
    text_or_empty,
    unnest_row,
    limit_arrow_batch_size,
)
from swathkit.llm.pack_patterns import Slot, shortest_pack_first, assign_slots
from swathkit.llm.tokens import Encoder, read_tokenizer

_PIECE_INT_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_PIECE_TYPE = pa.struct(
    {**dict.fromkeys(_PIECE_INT_FIELDS, pa.int64()), "ids": pa.list_(pa.int32())}
)
_SLICE_BYTES = 1 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    *,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document, the CRC-32 of its token ids as
    little-endian 32-bit integers, the document's token count ``doc_tokens`` and, with ``keep_ids``, the token ``ids``.
    The result is materialized to shared storage, so each text is tokenized only once.

    A null or empty text produces only the EOS token. Duplicate rows and rows with a null id each produce their own
    pieces. Other columns are ignored. Empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def split_document(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, np.uint32(eos_id)).astype("<i4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(ids), (
                piece if keep_ids else None
            )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                encoded = zip(
                    batch["id"][chunk].to_pylist(), encoder.encode(batch["text"][chunk])
                )
                pieces = [
                    piece for document in encoded for piece in split_document(*document)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    pieces = texts.mapInArrow(
        tokenize_batches,
        ", ".join(f"{name} bigint" for name in _PIECE_INT_FIELDS) + ", ids array<int>",
    )
    return materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")


def _assign_pool_slots(
    histogram: dict[int, int], capacity: int, pools: int
) -> Iterator[tuple]:
    """Distribute the pieces of each length round-robin across the pools, and yield the slots of each pool."""
    n_sequences = 0
    for pool in range(pools):
        pool_histogram = {
            length: len(range(pool, count, pools))
            for length, count in histogram.items()
        }
        patterns = shortest_pack_first(pool_histogram, capacity)
        for slot in assign_slots(patterns):
            yield pool, *slot._replace(first_sequence=n_sequences + slot.first_sequence)
        n_sequences += patterns.total()


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = 0, pools: int = 1
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Only the ``length`` histogram is collected to the driver, and only the packing patterns are broadcast back; both are
    bounded by ``capacity``. Each piece is matched to a slot by its rank among pieces of the same length. The order is
    shuffled by ``seed`` and made deterministic by ``doc_id`` and ``start``, or by the checksum for pieces with a null
    id. Ranks are computed in slices, so any amount of skew in the lengths is tolerated.

    Duplicate pieces each get their own position. They have consecutive ranks, which are distributed round-robin across
    ``pools`` that are packed independently, so up to ``pools`` copies of a document never share a sequence. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``. Empty input returns an empty result. The
    added columns replace any of the same name.
    """
    rows = nest_row(
        pieces,
        length=F.col("length").cast("bigint"),
        doc_id=F.col("doc_id"),
        start=F.col("start"),
    )
    shuffle_key = F.xxhash64(
        F.lit(seed),
        "doc_id",
        "start",
        F.when(F.isnull("doc_id"), F.col("row.ids_crc32")),
    )
    ranked, totals = assign_cumulative_offsets(
        rows,
        "length",
        F.lit(1),
        shuffle_key,
        ["doc_id", "start", "row.ids_crc32", "row.doc_tokens"],
    )
    histogram = dict(totals.take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")

    schema = ", ".join(f"{name} bigint" for name in ("pool", *Slot._fields))
    slots = create_local_df(
        pieces.sparkSession, _assign_pool_slots(histogram, capacity, pools), schema
    )
    rank = F.expr(f"place div {pools}")
    packed = ranked.withColumn("pool", F.col("place") % pools).join(
        F.broadcast(slots), ["length", "pool"]
    )
    packed = packed.filter((F.col("first_rank") <= rank) & (rank < F.col("end_rank")))
    rank_in_slot = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("repeats")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("repeats") * F.col("length")
    return unnest_row(packed, sequence_id.alias("sequence_id"), offset.alias("offset"))


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` padded to ``capacity`` and the ``lengths`` of its pieces.

    Each group holds at most ``capacity`` token ids, regardless of document length. Duplicate pieces each appear at
    their assigned position. Other columns are ignored. Empty input returns an empty result.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.flatten("pieces.ids")
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), capacity - F.size(ids)))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
