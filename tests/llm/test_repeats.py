"""Test suffix sorting and substring deduplication against brute-force sorting and counting of all windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from swathkit.llm.frames import create_local_df
from swathkit.llm.repeats import remove_duplicate_substrings
from swathkit.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import documents, replace_words, make_text, words


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        is_removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                is_removed[i : i + length] = True
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(data)), is_removed.tolist().__getitem__
            )
            if removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


def assert_matches_reference(df, length: int, **kwargs) -> None:
    rows = remove_duplicate_substrings(df, length, **kwargs).collect()
    assert len(rows) == df.count()
    actual = [([tuple(span) for span in row.removed], row.kept) for row in rows]
    assert actual == reference_remove_repeats([row.text for row in rows], length)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [64, 77, 96, 200, 333])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\x00a\xff", k=rng.randrange(5, 50)))
    data = bytearray(
        pattern * (5000 // len(pattern)) + b"\x00" * 500 + rng.randbytes(300)
    )
    for offset in rng.sample(range(len(data)), 20):
        data[offset] = rng.randrange(256)
    positions = np.arange(len(data) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), depth).buckets(
            positions, bucket_size=256
        )
    )
    suffix_array, is_tied = map(np.concatenate, zip(*buckets))
    windows = [data[offset : offset + depth] for offset in suffix_array]
    assert (
        len(buckets) > 3
        and sorted(suffix_array) == positions.tolist()
        and windows == sorted(windows)
    )
    assert is_tied.tolist() == [
        previous == window for previous, window in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(200, 4 << 20), (200, 3000), (70, 20_000)]
)
def test_removes_exactly_the_duplicated_bytes(spark, length, shard_bytes):
    passage = make_text("passage", 60, "cc")
    edge = make_text("edge", 60)
    base_words = words("base", 400, "bb")
    texts = [f"{make_text(n, n)}{passage}{make_text(-n, 50 - n)}" for n in range(50)]
    texts += [replace_words(base_words, n, 12) for n in range(8)] + [
        make_text("copy", 80)
    ] * 30
    texts += [
        f"<{edge[:length]}>",
        f"[{edge[:length]}]",
        f"<{edge[-length + 1 :]}>",
        f"[{edge[-length + 1 :]}]",
    ]
    texts += [
        "a" * length,
        "b" * (length + 1),
        "xyz" * 300 + make_text(1, 40, "bb"),
        make_text("twice", 50) * 2,
    ]
    halves = make_text("halves", 200)
    texts += [
        halves[: length - 1],
        halves[length - 1 : 2 * length - 2],
        halves[: length - 1] + "\n" + halves[length - 1 :],
    ]
    texts += [f"{make_text('long', 30_000)} {make_text('long', 11_000)[60_000:]}"]
    assert_matches_reference(documents(spark, texts), length, shard_bytes=shard_bytes)


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    texts = [make_text(n, 60) for n in range(5)]
    rows = [
        (1, None),
        (2, ""),
        (3, texts[0]),
        (3, texts[0]),
        (4, texts[1]),
        (4, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
    ]
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    df = df.withColumns(
        dict.fromkeys(("id", "row", "unique", "kept", "start"), F.lit("own"))
    )
    assert_matches_reference(df, 200)
    with pytest.raises(ValueError, match="at least"):
        remove_duplicate_substrings(df, 20)
