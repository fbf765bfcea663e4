"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swathkit.llm import pii
from swathkit.llm.crf import CONTEXT_OFFSETS, Crf
from swathkit.llm.pii import load_example_sentences, detect_pii, mask_pii, train_tagger
from swathkit.llm.pii_patterns import find_base_spans
from tests.llm.corpus import documents, make_text
from tests.support.compare import to_tuples


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Find email, IP, card and phone spans by applying the pattern definitions directly, without optimization."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(load_example_sentences(spark))


TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "0",
    "25",
    "256",
    "٣",
    "0000",
    "1.2.",
    "b.c",
    "@d.e",
    "4242 4242",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_patterns_match_reference_implementation(text):
    assert list(find_base_spans(text)) == reference_base_spans(text)


def test_crf_decoding_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    weights = rng.standard_normal((len(CONTEXT_OFFSETS), 6, 3))
    weights[:, -1] = 0
    crf = Crf(np.arange(5, dtype=np.uint64), weights, rng.standard_normal((3, 3)))
    lines = [rng.integers(6, size=(length, 2)) for length in (3, 1, 6, 3, 5, 2)]

    def score(line: np.ndarray, labels: tuple[int, ...]) -> float:
        lookups = [
            (table, n + offset, label)
            for offset, table in zip(CONTEXT_OFFSETS, weights)
            for n, label in enumerate(labels)
        ]
        emission_score = sum(
            table[line[n], label].sum()
            for table, n, label in lookups
            if 0 <= n < len(line)
        )
        return emission_score + sum(
            crf.transitions[transition]
            for transition in zip((0, *labels), (*labels, 0))
        )

    expected = [
        max(product(range(3), repeat=len(line)), key=lambda labels: score(line, labels))
        for line in lines
    ]
    actual = crf.decode(
        np.concatenate(lines).astype(np.uint64), np.array([len(line) for line in lines])
    )
    assert actual.tolist() == [label for labels in expected for label in labels]


HELD_OUT_EXAMPLES = {
    "Please ask Mr. Gregor Halloway about the lease.": ("name", "Gregor Halloway"),
    "Grüße an Frau Lehmann und alle anderen.": ("name", "Lehmann"),
    "hi, my name is Sofia Brandt and I need help": ("name", "Sofia Brandt"),
    "Dear Anna, the Royal Opera House opens at 7.": ("name", "Anna"),
    "The report was written by Alice Johnson": ("name", "Alice Johnson"),
    "Robert Ellery opened the fair.": ("name", "Robert Ellery"),
    "Wir trafen Monika Brandner im Zug.": ("name", "Monika Brandner"),
    "Ask for Sophie Marchand, then wait.": ("name", "Sophie Marchand"),
    "They bought 58 Maple Street in the autumn.": ("address", "58 Maple Street"),
    "On se retrouve au 12 rue Bellavoine ce soir.": ("address", "12 rue Bellavoine"),
    "password: Qu1etRiver!9": ("secret", "Qu1etRiver!9"),
    'set token = "77aa01bc93de4f5a6b7c8d9e0f1a2b3c4d5e6f70" first': (
        "secret",
        "77aa01bc93de4f5a6b7c8d9e0f1a2b3c4d5e6f70",
    ),
    "Call 303-555-0101 tomorrow.": ("contact", "303-555-0101"),
    "The number on file is 901-22-7788.": ("identifier", "901-22-7788"),
    "DOB: 11/30/1958": ("birth_date", "11/30/1958"),
}
PII_FREE_TEXTS = [
    "The Grand Canal was dug in 1794. Boats still use it. Some are old.",
    "Der Hund schläft im Garten. Ruhe. Die Katze wartet auf Futter.",
    "Release 2.4 came out on 5 May 2019 and fixed 31 bugs.",
    "WIN!! BIG!! TODAY!! Offer*** ends### soon$$$",
    make_text(1, 3000).title(),
]


def test_tags_held_out_pii_but_not_clean_text(tagger):
    texts = [*HELD_OUT_EXAMPLES, *PII_FREE_TEXTS]
    detected = [
        [(kind, text[start:end]) for kind, start, end, _ in spans]
        for text, spans in zip(texts, tagger.spans(pa.array(texts)))
    ]
    assert (
        sum(
            spans == [span] for spans, span in zip(detected, HELD_OUT_EXAMPLES.values())
        )
        >= len(HELD_OUT_EXAMPLES) - 1
    )
    assert not any(detected[len(HELD_OUT_EXAMPLES) :])


def test_windowed_tagging_matches_whole_line_tagging(tagger, monkeypatch):
    rng = random.Random(0)
    sentences = [
        *HELD_OUT_EXAMPLES,
        *PII_FREE_TEXTS[:4],
        "\n",
        "é" * 700,
        " " * 700,
        "password: " + "Qu1etRiver!9 " * 80,
    ]
    texts = pa.array([" ".join(rng.choices(sentences, k=400)) for _ in range(3)])
    whole_line_spans = tagger.spans(texts)
    monkeypatch.setattr(pii, "_LONG_TEXT_BYTES", 1000)
    monkeypatch.setattr(pii, "_WINDOW_BYTES", 50)
    assert (
        tagger.spans(texts) == whole_line_spans
        and min(map(len, whole_line_spans)) > 100
    )


def test_tags_20_mb_line_with_bounded_memory(tagger):
    passage = f"{make_text(1, 3000)} Please ask Mr. Gregor Halloway about the lease. "
    text = pa.array([passage * 1000])
    tracemalloc.start()
    (spans,) = tagger.spans(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    start = passage.index("Gregor")
    assert spans == [
        ("name", offset, offset + 15, False)
        for offset in range(start, 1000 * len(passage), len(passage))
    ]
    assert text.nbytes > 20e6 and peak_bytes < 5 * text.nbytes


def test_span_offsets_use_code_points_and_masking_preserves_other_text(spark, tagger):
    text = "\U0001f600 é Mrs. Quill wrote\nto 10.0.0.1@mail.example or +4242 4242 4242 today"
    long_text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 @ x@y.example"
    docs_df = documents(
        spark, [text, text, None, "", " \n ", PII_FREE_TEXTS[0], long_text]
    ).withColumn("spans", F.lit("own"))
    spans = [
        [tuple(span) for span in row.spans]
        for row in detect_pii(docs_df, tagger).collect()
    ]
    base_spans = [
        ("email", 24, 45),
        ("ip", 24, 32),
        ("phone", 49, 64),
        ("card", 50, 64),
    ]
    assert (
        spans[0]
        == spans[1]
        == [("name", 9, 14, False), *((*span, True) for span in base_spans)]
    )
    assert spans[2:6] == [[]] * 4 and spans[6][-1] == (
        "email",
        len(long_text) - 11,
        len(long_text),
        True,
    )
    masked_text = "\U0001f600 é Mrs. [NAME] wrote\nto [EMAIL] or [PHONE] today"
    assert to_tuples(mask_pii(docs_df, tagger).select("text"))[1:6] == list(
        zip([masked_text, None, "", " \n ", PII_FREE_TEXTS[0]])
    )
    assert detect_pii(docs_df.limit(0), tagger).isEmpty()


def test_base_patterns_apply_with_empty_training_set(spark):
    tagger = train_tagger(load_example_sentences(spark).limit(0))
    assert tagger.spans(pa.array(["Mr. Quill, q@mail.example"])) == [
        [("email", 11, 25, True)]
    ]
