"""Vectorized application of a trained byte-pair encoding (BPE) tokenizer's merges to batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa

from swathkit.llm.arrays import Texts, change_mask, to_list_array, concat_ranges

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
]


class BpeMerges:
    """BPE merge table built from the ``model`` section of a ``tokenizers`` file, which must pass :meth:`can_apply`."""

    @staticmethod
    def can_apply(model: dict) -> bool:
        """Return whether the model is plain BPE with both a word-internal and an end-of-word token for every byte."""
        has_unsupported_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model.get("type") != "BPE"
            or has_unsupported_options
            or not (suffix := model.get("end_of_word_suffix"))
        ):
            return False
        return all(
            byte + ending in model["vocab"]
            for byte in _BYTE_TO_UNICODE
            for ending in ("", suffix)
        )

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self._pairs = pd.Index(left << 32 | right)
        self._inner = np.array([vocab[byte] for byte in _BYTE_TO_UNICODE])
        self._final = np.array(
            [vocab[byte + model["end_of_word_suffix"]] for byte in _BYTE_TO_UNICODE]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair.

        Pairs with no merge, including any that cross a word boundary, get -1, which sorts last when viewed as unsigned.
        """
        return self._pairs.get_indexer(left << 32 | right)

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Each pass applies the lowest-rank merge in every unfinished word."""
        if not len(words):
            return pa.array([], pa.list_(pa.uint32()))
        flat = Texts.of(words)
        symbols = self._inner[flat.data]
        symbols[flat.ends - 1] = self._final[flat.data[flat.ends - 1]]
        symbols = symbols[concat_ranges(flat.starts, flat.ends - flat.starts)]
        word_indices = np.repeat(np.arange(len(words)), flat.ends - flat.starts)
        finished = []
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_starts = np.flatnonzero(change_mask(word_indices))
            best_merges = np.minimum.reduceat(
                (ranks << 32 | np.arange(len(ranks))).view(np.uint64), word_starts
            ).view(np.int64)
            is_active = np.repeat(
                best_merges >= 0, np.diff(word_starts, append=len(word_indices))
            )
            finished_positions = np.flatnonzero(~is_active)
            finished.append(
                (word_indices[finished_positions], symbols[finished_positions])
            )
            merge_positions = best_merges[best_merges >= 0] & 0xFFFFFFFF
            symbols[merge_positions], is_active[merge_positions + 1] = (
                self._merged[ranks[merge_positions]],
                False,
            )
            ranks[merge_positions - 1] = self._ranks(
                symbols[merge_positions - 1], symbols[merge_positions]
            )
            ranks[merge_positions] = self._ranks(
                symbols[merge_positions], symbols.take(merge_positions + 2, mode="wrap")
            )
            remaining = np.flatnonzero(is_active)
            word_indices = word_indices[remaining]
            symbols = symbols[remaining]
            ranks = ranks[remaining]
        word_indices, symbols = map(np.concatenate, zip(*finished))
        return to_list_array(
            symbols[np.argsort(word_indices, kind="stable")].astype(np.uint32),
            np.bincount(word_indices),
        )
