"""Batch encoding of texts into token ids, using a ``tokenizers`` definition file."""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swathkit.llm.arrays import Texts, change_mask, concat_ranges
from swathkit.llm.merges import BpeMerges

# Normalizer and pre-tokenizer config of tokenizers that lowercase, drop whitespace and mark word endings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# UTF-8 byte classes for that pattern. The letters from À to ÿ are encoded as 0xC3 plus a second byte, as are × and ÷.
# The apostrophe, "<" (which starts special tokens) and all other characters fall back to the tokenizer.
_SPACE, _LETTER, _DIGIT, _PUNCTUATION, _OTHER = range(5)
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    _LETTER: string.ascii_letters.encode()
    + bytes({0xC3, *range(0x80, 0xC0)} - {0x97, 0xB7}),
    _DIGIT: string.digits.encode(),
    _PUNCTUATION: string.punctuation.encode().translate(None, b"'<"),
}
_BYTE_CLASS_TABLE = bytes(
    next((kind for kind, members in _BYTES_BY_CLASS.items() if byte in members), _OTHER)
    for byte in range(256)
)
_UPPERCASE_BYTES = string.ascii_uppercase.encode() + bytes(range(0x80, 0x9F))
_LOWERCASE_TABLE = bytes.maketrans(
    _UPPERCASE_BYTES, bytes(byte + 32 for byte in _UPPERCASE_BYTES)
)
# Longer words would need too many merge passes, so they also fall back to the tokenizer.
_MERGED_WORD_BYTES = 48
_WORDS_PER_MERGE = 1 << 13
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` definition. It is serialized with the tasks, so executors need no copy of the file."""
    return Path(path).read_text("utf-8")


def _words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokenize texts and return the words, a mask of those eligible for the fast path, and word counts per text.

    Words are lowercased, except that whitespace-delimited spans containing unsupported characters are left intact.
    """
    classes, data = (
        np.frombuffer(bytearray(texts.data).translate(table), np.uint8)
        for table in (_BYTE_CLASS_TABLE, _LOWERCASE_TABLE)
    )
    starts, ends = texts.words()
    fallback_spans = np.unique(
        np.searchsorted(ends, np.flatnonzero(classes == _OTHER), "right")
    )
    fallback_positions = concat_ranges(
        starts[fallback_spans], (ends - starts)[fallback_spans]
    )
    classes[fallback_positions], data[fallback_positions] = (
        _OTHER,
        texts.data[fallback_positions],
    )

    boundaries = np.flatnonzero(change_mask(classes) | (classes == _DIGIT))
    is_word = classes[boundaries] != _SPACE
    boundaries, lengths = (
        boundaries[is_word],
        np.diff(boundaries, append=len(data))[is_word],
    )
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(None, _BYTES_BY_CLASS[_SPACE])),
    ]
    is_fast_path = (classes[boundaries] != _OTHER) & (lengths <= _MERGED_WORD_BYTES)
    word_counts = np.diff(np.searchsorted(boundaries, texts.ends), prepend=0)
    return (
        pa.Array.from_buffers(pa.binary(), len(boundaries), buffers),
        is_fast_path,
        word_counts,
    )


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    A tokenizer that drops whitespace encodes each word independently. In that case each distinct word in a batch is
    encoded once, with fast-path words vectorized, which is many times faster than encoding whole texts. The first words
    seen, which tend to include the frequent ones, are cached for later batches, up to ``memory_bytes`` of words.
    """

    def __init__(self, definition: str, memory_bytes: int = 1 << 20):
        # Imported lazily: only packing needs this library, so the other operators work without it installed.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        encodes_per_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S*", token["content"])
                for token in config["added_tokens"]
            )
        )
        self._merges = (
            BpeMerges(config["model"])
            if encodes_per_word and BpeMerges.can_apply(config["model"])
            else None
        )
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._room = memory_bytes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._merges:
            return [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
        words, is_fast_path, word_counts = _words(Texts.of(texts))
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        needs_fallback = np.zeros(len(distinct_words), bool)
        needs_fallback[word_indices[~is_fast_path]] = True
        ids = self._ids_of_words(distinct_words, needs_fallback)
        lengths = ids.value_lengths().to_numpy()[word_indices]
        flat_ids = ids.values.to_numpy()[
            concat_ranges(ids.offsets.to_numpy()[word_indices], lengths)
        ]
        return np.split(
            flat_ids, np.append(0, np.cumsum(lengths))[np.cumsum(word_counts)[:-1]]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(
        self, words: pa.Array, needs_fallback: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        fast_misses = np.flatnonzero((indices < 0) & ~needs_fallback)
        fallback_misses = np.flatnonzero((indices < 0) & needs_fallback)
        batches = np.split(
            fast_misses, range(_WORDS_PER_MERGE, len(fast_misses), _WORDS_PER_MERGE)
        )
        fast_ids = [self._merges.apply(words.take(batch)) for batch in batches]
        fallback_ids = [
            self._ids_of(word.decode())
            for word in words.take(fallback_misses).to_pylist()
        ]
        ids = pa.concat_arrays(
            [self._known_ids, *fast_ids, pa.array(fallback_ids, _TOKEN_IDS_TYPE)]
        )
        misses = np.append(fast_misses, fallback_misses)
        indices[misses] = np.arange(len(self._known_words), len(ids))
        self._remember(words.take(misses), ids)
        return ids.take(indices)

    def _remember(self, new_words: pa.Array, ids: pa.ListArray) -> None:
        """Cache as many new words as fit. ``ids`` holds the ids of the cached words, then those of the new words."""
        sizes = pc.binary_length(new_words).to_numpy()
        n_to_cache = np.searchsorted(np.cumsum(sizes), self._room, "right")
        self._room -= sizes[:n_to_cache].sum()
        self._known_words = pa.concat_arrays(
            [self._known_words, new_words[:n_to_cache]]
        )
        self._known_ids = ids[: len(self._known_words)]
