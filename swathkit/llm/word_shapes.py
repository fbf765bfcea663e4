"""Vectorized tokenization and word-shape feature extraction for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from swathkit.llm.arrays import Texts, change_mask, hash_spans, mix64


def _build_byte_table(replacements: dict[str, str], defaults: np.ndarray) -> np.ndarray:
    table = defaults.astype(np.uint8)
    for characters, symbol in replacements.items():
        table[list(characters.encode())] = list(symbol.encode())
    return table


_BYTES = np.arange(256)
# Letters and digits map to a character class; punctuation maps to itself. Non-ASCII bytes count as lowercase letters.
_SHAPE_TABLE = _build_byte_table(
    {string.ascii_lowercase: "a", string.ascii_uppercase: "A", string.digits: "9"},
    np.where(_BYTES > 127, ord("a"), _BYTES),
)
_LOWERCASE_TABLE = _build_byte_table(
    {string.ascii_uppercase: string.ascii_lowercase}, _BYTES
)
_IS_CORE_BYTE = np.isin(_BYTES, list(b"aA9+"))
_CHAR_CLASS_BITS = _build_byte_table(
    {symbol: chr(1 << bit) for bit, symbol in enumerate("aA9@.-:")}, np.full(256, 128)
)
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, 19, 31], np.arange(33)
)
# UTF-8 encodes the uppercase letters À to Þ as this lead byte followed by a byte from 0x80 to 0x9E.
_LATIN_LEAD_BYTE = 0xC3

# Cue words that signal nearby PII, grouped by role. The role replaces the word's shape feature, so a few labelled
# sentences generalize to all words with that role, and "Mr." does not affect the weights of other capitalised words.
_CUE_WORDS = {
    "title": "mr mrs ms dr prof herr herrn frau monsieur madame mme mlle sr sra señor señora",
    "greeting": "dear regards sincerely m'appelle llamo",
    "name": "name surname nom nombre",
    "copula": "is was ist est es on am =",
    "street": "street road lane avenue drive boulevard straße",
    "street_first": "rue calle avenida",
    "credential": "token key api_key access_key secret password passwort passwd bearer",
    "phone": "phone tel telefon telephone mobile fax",
    "document": "ssn passport iban number",
    "birth": "born birth dob geboren",
    "given_name": "james john robert michael william david richard joseph thomas charles daniel matthew andrew peter "
    "george edward henry paul tom mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily alice "
    "emma olivia laura julia hannah rachel helen jane hans klaus wolfgang stefan andreas jürgen lukas ursula sabine "
    "monika petra pierre jacques françois philippe nicolas michel marie sophie isabelle nathalie camille josé juan "
    "carlos miguel javier antonio manuel maría carmen lucía isabel mohammed ahmed fatima priya olga ivan",
    "month": "january february march april may june july august september october november december",
}


def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cue word hashes and the role index of each."""
    lines = Texts.of(pa.array(list(_CUE_WORDS.values())))
    starts, ends = lines.words()
    hashes = hash_spans(lines.data, starts, ends)
    return np.sort(hashes), lines.owners(starts)[np.argsort(hashes)].astype(np.uint64)


_CUE_HASHES, _CUE_ROLES = _build_cue_table()

# Column names of Tokens.features.
FEATURES = ("word", "shape", "make", "surroundings")


@dataclass(frozen=True)
class Tokens:
    """Whitespace-delimited tokens. ``starts`` and ``ends`` exclude leading and trailing punctuation.

    The features are the lowercased word, its shape (``Aa-9`` for ``Route-66``), its character classes (``make``, which
    includes the length if the word has a digit), and the surrounding punctuation. Each line is one sequence.
    """

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenize all texts and extract their features, preserving order."""
        symbols = _SHAPE_TABLE[texts.data]
        lead_offsets = np.flatnonzero(texts.data == _LATIN_LEAD_BYTE)
        uppercase_offsets = lead_offsets[texts.data[lead_offsets + 1] < 0x9F]
        symbols[uppercase_offsets] = symbols[uppercase_offsets + 1] = ord("A")

        # The remaining steps operate on runs of identical symbols; a typical word has only one or two.
        run_starts = np.flatnonzero(change_mask(symbols))
        runs = Texts(symbols[run_starts], texts.starts[:0], texts.ends[:0])
        token_starts, token_ends = runs.words()
        core_indices = np.append(
            np.flatnonzero(_IS_CORE_BYTE[runs.data]), len(run_starts)
        )
        cores_before = np.append(0, np.cumsum(_IS_CORE_BYTE[runs.data]))
        has_core = cores_before[token_ends] > cores_before[token_starts]
        core_starts = np.where(
            has_core, core_indices[cores_before[token_starts]], token_starts
        )
        core_ends = np.where(
            has_core, core_indices[cores_before[token_ends] - 1] + 1, token_ends
        )
        starts = run_starts[core_starts]
        ends = run_starts[core_ends]

        bounds = np.column_stack([core_starts, core_ends]).ravel()
        char_classes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[runs.data], bounds)[
            ::2
        ].astype(np.int64)
        has_digit = char_classes & _CHAR_CLASS_BITS[ord("9")] > 0
        leading_punct = runs.data[core_starts - 1].astype(np.int64) * (
            core_starts > token_starts
        )
        trailing_punct = runs.data[core_ends] * (core_ends < token_ends)
        word_hashes = hash_spans(_LOWERCASE_TABLE[texts.data], starts, ends)
        cue_indices = np.minimum(
            np.searchsorted(_CUE_HASHES, word_hashes), len(_CUE_HASHES) - 1
        )
        is_cue = _CUE_HASHES[cue_indices] == word_hashes
        roles = is_cue * (_CUE_ROLES[cue_indices] + 1)
        columns = (
            word_hashes,
            np.where(is_cue, roles, hash_spans(runs.data, core_starts, core_ends)),
            (
                char_classes << 8
                | _LENGTH_CLASSES.take(ends - starts, mode="clip") * has_digit
            )
            * ~is_cue,
            roles.view(np.int64) << 16 | leading_punct << 8 | trailing_punct,
        )
        features = np.column_stack(
            [mix64(column.view(np.uint64) << 2 | i) for i, column in enumerate(columns)]
        )
        line_lengths = np.diff(
            np.searchsorted(token_starts, np.flatnonzero(runs.data == ord("\n"))),
            prepend=0,
        )
        return cls(starts, ends, features, line_lengths[line_lengths > 0])
