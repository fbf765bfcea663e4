"""Tests for tokenization, sequence packing and the round trip from documents to sequences."""

import math
import os
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swathkit.llm.frames import create_local_df
from swathkit.llm.pack_patterns import shortest_pack_first
from swathkit.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from swathkit.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import make_text
from tests.support.compare import to_tuples


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    fragments = [
        *map(chr, range(256)),
        "'s",
        "'LL",
        " ",
        "  ",
        "é",
        "İ",
        "ΟΔΟΣ",
        " ",
        "漢字",
        "<|endoftext|>",
        "Word",
    ]
    rng = random.Random(0)
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(read_tokenizer(tokenizer_path(name))).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("memory_bytes", [0, 300, 1 << 20])
def test_word_cache_does_not_change_token_ids_of_later_batches(memory_bytes):
    words = [
        *make_text(0, 400).split(),
        "it's",
        "漢字",
        "Café",
        "aaaaaaa",
        "1984",
        "...",
        "x" * 500,
    ]
    rng = random.Random(0)
    batches = [
        [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(5)]
        for _ in range(30)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = Encoder(read_tokenizer(tokenizer_path()), memory_bytes)
    for texts in [[""], *batches, [" ", ""], batches[0]]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    packs = [
        list(Counter(dict(pattern)).elements())
        for pattern in shortest_pack_first(Counter(lengths), 20).elements()
    ]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_packing_plan_size_does_not_grow_with_piece_count():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = shortest_pack_first(histogram, 512)
    assert len(patterns) <= 3 * 512
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.99 * 512 * patterns.total()
    )


def test_pieces_with_null_doc_ids_are_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = (
        "bigint(NULL) AS doc_id",
        "0L AS start",
        "8L AS length",
        "id AS ids_crc32",
        "8L AS doc_tokens",
    )
    packed_df = pack_pieces(spark.range(2000).selectExpr(*columns), 64)
    rows = to_tuples(packed_df.select("sequence_id", "offset", F.spark_partition_id()))
    assert sorted(64 * sequence_id + offset for sequence_id, offset, _ in rows) == list(
        range(0, 16_000, 8)
    )
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 500


def test_pools_assign_duplicate_documents_to_different_sequences(spark):
    rng = random.Random(1)
    rows = [
        (n, 0, min(4096, math.ceil(rng.lognormvariate(6, 1))), n, 0) for n in range(500)
    ] * 2
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    assignments = to_tuples(
        pack_pieces(create_local_df(spark, rows, schema), 4096, pools=2).select(
            "doc_id", "sequence_id"
        )
    )
    assert len(set(assignments)) == len(rows)
    assert (
        max(sequence_id for _, sequence_id in assignments)
        < 1.01 * sum(row[2] for row in rows) / 4096 + 1
    )


def test_every_token_is_packed_exactly_once(spark):
    rows = [(n, make_text(n, n % 40)) for n in range(100)] + [
        (n, "same length") for n in range(100, 200)
    ]
    rows += [
        (200, None),
        (201, "a " * 63),
        (202, "a " * 64),
        (203, make_text(1, 20_000)),
        (None, "no id"),
        *[(204, "twice")] * 2,
    ]
    docs_df = (
        create_local_df(spark, rows, "doc_id bigint, text string")
        .withColumn("length", F.lit("own"))
        .coalesce(2)
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_path(), 2, 64).withColumn(
            "offset", F.lit("own")
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=-1).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    unpacked_ids = [
        sequences[piece.sequence_id].ids[piece.offset : piece.offset + piece.length]
        for piece in pieces
    ]
    assert (
        Counter(
            (piece.doc_id, piece.start, piece.doc_tokens, *ids)
            for piece, ids in zip(pieces, unpacked_ids)
        )
        == expected
    )
    assert [piece.ids_crc32 for piece in pieces] == [
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in unpacked_ids
    ]
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(row.ids) for row in sequences.values()
    } == {64}
    assert sum(row.ids.count(-1) for row in sequences.values()) < 0.01 * 64 * len(
        sequences
    )
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_pieces(packed_df, 32)
