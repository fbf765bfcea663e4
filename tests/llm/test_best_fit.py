"""Test sum-of-squares bin packing against brute force, and the round trip from documents to sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swathkit.llm.best_fit import pack_best_fit
from swathkit.llm.frames import create_local_df
from swathkit.llm.packing import assemble_sequences, tokenize_into_pieces
from swathkit.llm.sum_of_squares import pack, pack_in_best_order, place
from tests.llm.corpus import make_text
from tests.llm.test_packing import tokenizer_path
from tests.support.compare import assert_same_rows, group_by, to_tuples

LENGTHS = st.lists(st.integers(1, 20), min_size=1, max_size=60)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return each sequence's token count from (sequence, offset, length) tuples, asserting that pieces are contiguous."""
    sequence_lengths = []
    for pieces in group_by(sorted(placements), lambda piece: piece[0]).values():
        sequence_lengths.append(0)
        for _, offset, length in pieces:
            assert offset == sequence_lengths[-1]
            sequence_lengths[-1] += length
    return sequence_lengths


@settings(max_examples=300, deadline=None, database=None)
@given(LENGTHS)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps: list[int], bin_index: int, length: int) -> tuple[int, int]:
        new_gaps = [gap - length * (i == bin_index) for i, gap in enumerate(gaps)]
        return (
            sum(
                count**2
                for gap, count in Counter(new_gaps).items()
                if min(lengths) <= gap < 20
            ),
            new_gaps[bin_index],
        )

    gaps = [20]
    for length, bin_index in zip(lengths, place(np.array(lengths), 20).tolist()):
        candidate_costs = (
            placement_cost(gaps, i, length)
            for i, gap in enumerate(gaps)
            if gap >= length
        )
        assert placement_cost(gaps, bin_index, length) == min(candidate_costs)
        gaps[bin_index] -= length
        gaps += [20] * (gaps[-1] < 20)


@settings(max_examples=300, deadline=None, database=None)
@given(LENGTHS.map(np.array))
def test_repacking_respects_capacity_and_adds_no_bins(lengths):
    bin_loads = np.bincount(pack(lengths, 20), lengths)
    assert (
        0 < bin_loads.min()
        and bin_loads.max() <= 20
        and len(bin_loads) <= place(lengths, 20).max() + 1
    )


def test_repacking_consolidates_underfilled_bins_when_one_length_dominates():
    lengths = np.array([1000] * 4000 + [3, 2, 1])
    assert place(lengths, 4096).max() > 1300 and pack(lengths, 4096).max() == 999


@settings(max_examples=300, deadline=None, database=None)
@given(LENGTHS.map(np.array))
def test_best_order_respects_capacity_and_is_no_worse_than_longest_first(lengths):
    bin_loads = np.bincount(pack_in_best_order(lengths, 20), lengths)
    assert (
        0 < bin_loads.min()
        and bin_loads.max() <= 20
        and len(bin_loads) <= pack(np.sort(lengths)[::-1], 20).max() + 1
    )


def test_uniform_lengths_waste_under_one_percent():
    lengths = np.random.default_rng(0).integers(1, 4097, 16_384)
    assert (pack_in_best_order(lengths, 4096).max() + 1) * 4096 < 1.01 * lengths.sum()


def test_packing_wastes_under_one_sequence_per_shard_and_ignores_row_order(spark):
    rng = random.Random(2)
    rows = [
        (i, 0, min(512, math.ceil(rng.lognormvariate(4, 1))), i) for i in range(4000)
    ] + [(7, 0, 90, 7)] * 2000
    pieces = create_local_df(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint"
    )
    packed_df = pack_best_fit(pieces, 512, shard_pieces=1000)
    sequence_lengths = get_sequence_lengths(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    )
    assert (
        max(sequence_lengths) <= 512
        and len(sequence_lengths) <= sum(row[2] for row in rows) / 512 + 6
    )
    assert set(
        to_tuples(packed_df.groupBy(F.col("sequence_id") % 6).count().select("count"))
    ) == {(1000,)}
    assert_same_rows(
        pack_best_fit(pieces.repartition(5), 512, shard_pieces=1000), packed_df
    )


def test_packs_each_token_exactly_once_and_splits_only_long_documents(spark):
    rows = [(i, make_text(i, i % 40)) for i in range(100)]
    rows += [
        (200, None),
        (201, "a " * 63),
        (202, "a " * 64),
        (203, make_text(1, 20_000)),
        (None, ""),
        *[(204, "two")] * 2,
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    pieces = tokenize_into_pieces(docs_df, tokenizer_path(), 1, 64)
    packed_df = pack_best_fit(
        pieces.withColumns(
            dict.fromkeys(("offset", "rank", "room", "row"), F.lit("own"))
        ),
        64,
    )
    sequences = dict(
        to_tuples(
            assemble_sequences(packed_df, 64, pad_id=-1).select("sequence_id", "ids")
        )
    )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, "own", *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert expected == Counter(
        (
            piece.doc_id,
            piece.start,
            piece.rank,
            *sequences[piece.sequence_id][piece.offset :][: piece.length],
        )
        for piece in packed_df.collect()
    )
    assert pack_best_fit(pieces.limit(0), 64).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_best_fit(pieces, 32)
