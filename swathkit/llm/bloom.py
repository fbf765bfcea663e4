"""A blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.llm.arrays import to_list_array, mix64

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of one block.
_WORD_COLUMNS = [f"word_{n}" for n in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


def _locate_bits(hashes: pa.Array, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index of each key hash and its bit mask for each word in that block."""
    unsigned_hashes = hashes.to_numpy().view(np.uint64)
    bit_indices = (
        mix64(unsigned_hashes)[:, None]
        >> 6 * np.arange(len(_WORD_COLUMNS), dtype=np.uint64)
        & 63
    )
    return (unsigned_hashes % n_blocks).astype(np.int64), (
        np.uint64(1) << bit_indices
    ).view(np.int64)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of strings that allows false positives but no false negatives."""

    blocks: Broadcast

    @classmethod
    def of(
        cls, keys_df: DataFrame, bits_per_key: float, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column. Hitting the ``max_bytes`` cap only raises the false positive rate."""
        n_blocks = max(
            1,
            min(math.ceil(keys_df.count() * bits_per_key / 8), max_bytes)
            // _BLOCK_BYTES,
        )

        @F.arrow_udf(", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS]))
        def compute_bit_masks(hashes: pa.Array) -> pa.Array:
            block_indices, masks = _locate_bits(hashes, n_blocks)
            return pa.StructArray.from_arrays(
                [block_indices, *masks.T], ["block", *_WORD_COLUMNS]
            )

        masks_df = keys_df.select(
            compute_bit_masks(F.xxhash64("key")).alias("bits")
        ).select("bits.*")
        populated_blocks = (
            masks_df.groupBy("block")
            .agg(*(F.bit_or(name).alias(name) for name in _WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((n_blocks, len(_WORD_COLUMNS)), np.int64)
        blocks[populated_blocks["block"].to_numpy()] = np.column_stack(
            [populated_blocks[name].to_numpy() for name in _WORD_COLUMNS]
        )
        return cls(keys_df.sparkSession.sparkContext.broadcast(blocks))

    def possible(self, keys: Column) -> Column:
        """Filter an array column of keys to those the Bloom filter might contain."""
        blocks = self.blocks

        @F.arrow_udf("array<boolean>")
        def probe(hashes: pa.Array) -> pa.Array:
            block_indices, masks = _locate_bits(hashes.flatten(), len(blocks.value))
            return to_list_array(
                (blocks.value[block_indices] & masks).all(axis=1),
                hashes.value_lengths().to_numpy(),
            )

        match_flags = probe(F.transform(keys, lambda key: F.xxhash64(key)))
        return F.array_compact(
            F.zip_with(
                keys, match_flags, lambda key, might_contain: F.when(might_contain, key)
            )
        )
