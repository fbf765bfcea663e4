"""PII detection and masking, using a conditional random field (CRF) over word shapes on top of four regex patterns."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.llm.arrays import Texts, change_mask, slice_by_bytes, start_offsets
from swathkit.llm.crf import OUTSIDE_LABEL, Crf
from swathkit.llm.frames import create_local_df, text_or_empty, limit_arrow_batch_size
from swathkit.llm.pii_patterns import BASE_KINDS, find_base_spans
from swathkit.llm.word_shapes import FEATURES, Tokens

# (kind, start, end, is_base). Offsets are in code points, end is exclusive, and is_base marks a regex match.
Span = tuple[str, int, int, bool]

_SPANS_SPARK_TYPE = (
    "array<struct<kind string, start bigint, end bigint, is_base boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
)
_ANNOTATION_RE = re.compile(r"\{(\w+)\|([^}]*)\}")
# Most corpus words are not in the training data, so apply dropout to the word feature to make the model rely on shapes.
_FEATURE_DROPOUT = np.array([0.6 if feature == "word" else 0.0 for feature in FEATURES])
# Long texts are decoded in windows of about _WINDOW_BYTES, with _CONTEXT_WORDS words of context on each side.
_LONG_TEXT_BYTES = 1 << 16
_WINDOW_BYTES = 1 << 13
_CONTEXT_WORDS = 32
_WINDOWS_PER_BATCH = 64
_REST_OF_WORD = re.compile(rb"\s*+\S*+")
_CONTEXT = re.compile(rb"(?:\s*+\S++){0,%d}+" % _CONTEXT_WORDS)


def load_example_sentences(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: synthetic sentences in ``text`` with their labelled ``spans``."""
    rows = []
    for line in (
        (files(__package__) / "examples" / "personal_data.txt")
        .read_text("utf-8")
        .splitlines()
    ):
        if line and not line.startswith("#"):
            starts = [
                len(_ANNOTATION_RE.sub(r"\2", line[: match.start()]))
                for match in _ANNOTATION_RE.finditer(line)
            ]
            spans = [
                (kind, start, start + len(value))
                for start, (kind, value) in zip(starts, _ANNOTATION_RE.findall(line))
            ]
            rows.append((_ANNOTATION_RE.sub(r"\2", line), spans))
    return create_local_df(
        spark,
        rows,
        "text string, spans array<struct<kind string, start bigint, end bigint>>",
    )


def _to_code_point_offsets(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Convert byte positions to code point offsets relative to the start of each text."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    starts = texts.starts[texts.owners(positions)]
    return (
        positions
        - starts
        - (
            np.searchsorted(continuations, positions)
            - np.searchsorted(continuations, starts)
        )
    )


def _split_into_windows(text: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Split a text at word boundaries into contiguous windows, yielding (left context, window, right context)."""
    start, reversed_text = 0, text[::-1]
    while start < len(text):
        end = _REST_OF_WORD.match(text, start + _WINDOW_BYTES).end()
        yield _CONTEXT.match(reversed_text, len(text) - start)[0][::-1], text[
            start:end
        ], _CONTEXT.match(text, end)[0]
        start = end


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger whose CRF (``field``) uses label ``n`` for ``kinds[n - 1]``. Without a CRF, only the regexes apply."""

    kinds: tuple[str, ...]
    field: Crf | None

    def _tagged(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, label, start, end) for each run of tokens with the same PII label within a line."""
        tokens = Tokens.of(texts)
        labels = self.field.decode(tokens.features, tokens.line_lengths)
        is_first = change_mask(labels)
        is_first[start_offsets(tokens.line_lengths)] = True
        first_idx, last_idx = (
            np.flatnonzero(edge & (labels != OUTSIDE_LABEL))
            for edge in (is_first, np.roll(is_first, -1))
        )
        starts, ends = _to_code_point_offsets(
            texts, np.stack([tokens.starts[first_idx], tokens.ends[last_idx]])
        ).tolist()
        return zip(
            texts.owners(tokens.starts[first_idx]).tolist(),
            labels[first_idx].tolist(),
            starts,
            ends,
        )

    def _tagged_in_windows(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return (label, start, end) for each run in a long text, decoding in windows to bound memory use.

        Viterbi paths converge within a few words, so a window with its context decodes the same as the full line.
        """
        runs = []
        offset = 0
        windows = _split_into_windows(text)
        while batch := list(islice(windows, _WINDOWS_PER_BATCH)):
            left_lens, body_lens = (
                np.array([len(window[part].decode()) for window in batch])
                for part in (0, 1)
            )
            shifts, offset = (
                offset + start_offsets(body_lens) - left_lens,
                offset + body_lens.sum(),
            )
            for i, label, start, end in self._tagged(
                Texts.of(pa.array([b"".join(window) for window in batch]))
            ):
                run_start, run_end = (
                    int(
                        shifts[i]
                        + np.clip(pos, left_lens[i], left_lens[i] + body_lens[i])
                    )
                    for pos in (start, end)
                )
                if run_start < run_end:
                    extends_previous = runs and runs[-1][::2] == (label, run_start)
                    runs.append(
                        (
                            label,
                            runs.pop()[1] if extends_previous else run_start,
                            run_end,
                        )
                    )
        return runs

    def _all_tagged(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        is_long = pc.greater(pc.binary_length(texts), _LONG_TEXT_BYTES)
        yield from self._tagged(Texts.of(pc.if_else(is_long, "", texts)))
        for row in pc.indices_nonzero(is_long).to_pylist():
            yield from (
                (row, *run)
                for run in self._tagged_in_windows(texts[row].as_buffer().to_pybytes())
            )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start, base spans first on ties. CRF spans inside a base span are dropped."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] = [
                (*span, True) for span in find_base_spans(texts[row].as_py())
            ]
        for row, label, start, end in self._all_tagged(texts) if self.field else ():
            spans_by_row[row].append((self.kinds[label - 1], start, end, False))
        return [list(_drop_redundant_spans(spans)) for spans in spans_by_row]


def _drop_redundant_spans(spans: list[Span]) -> Iterator[Span]:
    base_end = 0
    for span in sorted(spans, key=lambda span: span[1]):
        _, _, end, is_base = span
        if is_base or end > base_end:
            yield span
        if is_base:
            base_end = max(base_end, end)


def train_tagger(
    labelled_df: DataFrame, *, max_examples: int = 5000, seed: int = 0
) -> PiiTagger:
    """Train a tagger on up to ``max_examples`` distinct rows with the schema of :func:`load_example_sentences`.

    Each token is labelled with the kind of a span it overlaps. Null texts and spans are skipped. If there are no tokens
    to train on, the tagger uses only the regex patterns. Kinds must not be in ``BASE_KINDS``, as that would distort the
    counts of regex matches.
    """
    examples_df = labelled_df.select("text", "spans").dropna(subset="text").distinct()
    sample = (
        examples_df.orderBy(F.xxhash64(F.lit(seed), "text", "spans"))
        .limit(max_examples)
        .toArrow()
    )
    if not len(sample):
        return PiiTagger((), None)
    texts = Texts.of(sample["text"].combine_chunks())
    tokens = Tokens.of(texts)
    if not len(tokens.starts):
        return PiiTagger((), None)

    annotations = [
        (row, span)
        for row, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or ()
    ]
    annotations = [
        (row, span) for row, span in annotations if span and None not in span.values()
    ]
    kinds = sorted({span["kind"] for _, span in annotations})
    if reserved_kinds := set(kinds) & set(BASE_KINDS):
        raise ValueError(
            f"These kinds belong to the fixed patterns: {', '.join(sorted(reserved_kinds))}."
        )
    token_rows = texts.owners(tokens.starts)
    starts, ends = _to_code_point_offsets(texts, np.stack([tokens.starts, tokens.ends]))
    labels = np.full(len(token_rows), OUTSIDE_LABEL)
    for row, span in annotations:
        labels[
            (token_rows == row) & (starts < span["end"]) & (span["start"] < ends)
        ] = (kinds.index(span["kind"]) + 1)

    return PiiTagger(
        tuple(kinds),
        Crf.fit(
            tokens.features,
            tokens.line_lengths,
            labels,
            dropout=_FEATURE_DROPOUT,
            seed=seed,
        ),
    )


def detect_pii(
    documents: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start`` and exclusive ``end`` in code points, and ``is_base``.

    Base spans come from the regex patterns and are always kept. The CRF adds free-form PII such as names, street
    addresses and credentials. Spans are sorted by start, with ties in ``BASE_KINDS`` order, and may overlap. Null and
    empty texts have no spans, and very long texts are decoded in full using overlapping windows. Rows are processed
    independently, so duplicate rows get the same result and empty input gives empty output. An existing ``spans``
    column is overwritten.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf(_SPANS_SPARK_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for chunk in slice_by_bytes(texts)
                for spans in tagger.spans(texts[chunk])
            ],
            _SPANS_ARROW_TYPE,
        )

    return documents.withColumn(
        "spans", find_spans(F.make_valid_utf8(text_or_empty(text_column)))
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    pieces, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            pieces += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def mask_pii(
    documents: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``, leaving other text as is.

    Overlapping spans are merged into one placeholder with the first span's kind. Null and empty texts are unchanged.
    Texts of any length are masked in full and independently, so duplicate rows get the same result. No rows are dropped
    and no columns are added.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_chunks = []
        for chunk in slice_by_bytes(texts):
            pairs = zip(
                texts[chunk].to_pylist(), tagger.spans(texts[chunk].fill_null(""))
            )
            masked_chunks.append(
                pa.array(
                    [
                        _mask_spans(text, spans) if spans else text
                        for text, spans in pairs
                    ],
                    pa.string(),
                )
            )
        return pa.concat_arrays(masked_chunks)

    return documents.withColumn(
        text_column, mask_texts(F.make_valid_utf8(F.col(text_column).cast("string")))
    )
