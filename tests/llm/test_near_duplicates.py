"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swathkit.llm.alignment import banded_edit_distance, within_edit_distance
from swathkit.llm.frames import create_local_df
from swathkit.llm.near_duplicates import deduplicate_by_cluster, cluster_near_duplicates
from swathkit.llm.order_minhash import OrderMinHash
from tests.llm.corpus import documents, replace_words, make_text, words
from tests.support.compare import to_tuples


def edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (item != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    word_lists = [text.lower().split() for text in texts]
    vocabularies = [set(word_list) for word_list in word_lists]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_edits = max(len(word_lists[a]), len(word_lists[b])) // 5
        if (
            labels[a] != labels[b]
            and sum(word not in vocabularies[a] for word in word_lists[b]) <= max_edits
        ):
            if edit_distance(word_lists[a], word_lists[b]) <= max_edits:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=70)] * 2)
def test_banded_alignment_matches_full_edit_distance(first, second):
    distance = edit_distance(first, second)
    assert within_edit_distance(np.array(first), np.array(second), distance)
    assert not within_edit_distance(np.array(first), np.array(second), distance - 1)


def test_alignment_band_widens_for_long_shift():
    text = np.arange(1000)
    assert within_edit_distance(
        text, np.roll(text, 90), 180
    ) and not within_edit_distance(text, np.roll(text, 90), 179)


def test_alignment_exits_early_when_max_edits_is_exceeded():
    text = np.arange(1_000_000)
    assert (
        banded_edit_distance(text, np.roll(text, 500_000), margin=16, max_edits=100)
        == 101
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    sketcher = OrderMinHash(n_keys=400)
    parts = [make_text(n, 200) for n in range(6)]
    texts = [
        " ".join(parts),
        replace_words(" ".join(parts).split(), 1, 5),
        " ".join(parts[::-1]),
        " ".join(parts * 2),
    ]
    sketches = sketcher.sketches(*sketcher.words(pa.array(texts)))
    near_duplicate, reordered, doubled = (sketches[1:] == sketches[0]).mean(axis=1)
    assert near_duplicate > 0.8 and reordered < 0.1 and doubled < 0.2
    assert (
        sketcher.sketches(*sketcher.words(pa.array(texts[3:]))) == sketches[3]
    ).all()


def test_clusters_match_brute_force_when_groups_are_split_into_blocks(spark):
    base_words = words("crowd", 120)
    boilerplate = make_text("boilerplate", 70)
    texts = [replace_words(base_words, n, 1 + n % 3) for n in range(90)]
    texts += [replace_words(words(n // 3, 100), n, n % 4) for n in range(60)]
    texts += [f"{boilerplate} {make_text(n, 12)}" for n in range(100, 140)]
    texts += [replace_words(texts[n].split(), -n, 1) for n in range(2, 90, 3)]
    texts += [texts[95].upper()] * 80 + [
        f"{make_text(7, 150)} {make_text(8, 150)}",
        f"{make_text(8, 150)} {make_text(7, 150)}",
    ]
    texts += [f"{boilerplate} {make_text(n, 20)}" for n in range(140, 180)]
    borderline_texts = [
        replace_words(base_words, n, 22 + n % 8) for n in range(200, 248)
    ]
    # Most of these edited copies match only a text that is itself outside the largest cluster of base_words variants.
    texts += borderline_texts + [
        replace_words(text.split(), -n, 10)
        for n, text in enumerate(borderline_texts[::3], 200)
    ]
    expected = brute_force_clusters(texts)
    assert 60 < len({label for _, label in expected}) < 150
    assert (
        sorted(
            to_tuples(
                cluster_near_duplicates(documents(spark, texts), block_words=3000)
            )
        )
        == expected
    )


def test_finds_near_duplicates_among_documents_sharing_a_template(spark):
    def make_page(n: int, n_changed: int = 0) -> str:
        unique_words = (
            f"new{n}x{i}" if i < n_changed else f"own{n}x{i}" for i in range(80)
        )
        return f"{make_text('template', 120)} {' '.join(unique_words)}"

    texts = [
        *map(make_page, range(600)),
        *(make_page(n, 40 + n % 2) for n in range(30)),
    ]
    expected = [*range(600), *(n + 600 * (n % 2) for n in range(30))]
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_words=20_000)
    assert sorted(to_tuples(clusters_df)) == list(enumerate(expected))


def test_matching_depends_only_on_edit_similarity(spark):
    # The texts and edits are synthetic. Editing every fifth word leaves no 5-gram intact.
    def replace_every_fifth_word(original):
        return ["other" if i % 5 == 2 else word for i, word in enumerate(original)]

    def drop_every_fifth_word(original):
        return [word for i, word in enumerate(original) if i % 5 != 2]

    def exceed_edit_limit(original):
        return ["other", *replace_every_fifth_word(original)[1:]]

    def rotate_words(original):
        return original[len(original) // 5 :] + original[: len(original) // 5]

    texts, expected = [], []
    for length in (5, 10, 50, 400):
        for edit, is_match in [
            (replace_every_fifth_word, True),
            (drop_every_fifth_word, True),
            (exceed_edit_limit, False),
            (rotate_words, False),
        ]:
            original = words(len(texts), length)
            expected += [len(texts), len(texts) + (not is_match)]
            texts += [" ".join(original), " ".join(edit(original))]
    assert sorted(to_tuples(cluster_near_duplicates(documents(spark, texts)))) == list(
        enumerate(expected)
    )


def test_texts_with_20_percent_of_words_edited_are_candidate_pairs():
    sketcher = OrderMinHash()
    texts = [
        text
        for n in range(300)
        for text in (make_text(n, 100), replace_words(words(n, 100), n, 20))
    ]
    sketches = sketcher.sketches(*sketcher.words(pa.array(texts)))
    assert ((sketches[::2] == sketches[1::2]).sum(axis=1) >= sketcher.min_shared).all()


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_doc_words = words("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  words"),
        (6, "two other words"),
        (None, "no id"),
    ]
    rows += [
        (7, " ".join(long_doc_words)),
        (8, replace_words(long_doc_words, 1, 200)),
        (9, make_text(9, 50)),
        (9, make_text(9, 50)),
    ]
    rows += [
        (10, make_text(10, 50)),
        (11, make_text(11, 50)),
        (12, make_text(10, 50)),
        (12, make_text(11, 50)),
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"id": F.lit(0), "class_id": F.lit(0)}
    )
    clusters_df = cluster_near_duplicates(docs_df)
    assert sorted(to_tuples(clusters_df)) == list(
        enumerate([1, 1, 1, 4, 4, 6, 7, 7, 9, 10, 10, 10], 1)
    )
    deduplicated_df = deduplicate_by_cluster(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, 1, 4, 6, 7, 9, 10]
    )
