"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

from collections.abc import Iterable
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.llm.arrays import slice_by_bytes
from swathkit.llm.decision_tree import Tree, fit_tree, predict
from swathkit.llm.example_pages import generate_labelled_pages
from swathkit.llm.frames import create_local_df, text_or_empty, limit_arrow_batch_size
from swathkit.llm.html_blocks import FEATURES, extract_text_blocks


def load_example_pages(spark: SparkSession, n_composed: int = 450) -> DataFrame:
    """Load the built-in labelled dataset of synthetic pages, with columns ``html`` and ``main_text``."""
    return create_local_df(
        spark, generate_labelled_pages(n_composed), "html string, main_text string"
    )


def _extract_blocks_and_features(
    pages: Iterable[str],
) -> tuple[list[list[str]], np.ndarray]:
    """Return the text blocks of each page and a single feature matrix with one row per block."""
    parsed = [extract_text_blocks(page) for page in pages]
    features = np.array([row for _, rows in parsed for row in rows], float).reshape(
        -1, len(FEATURES)
    )
    return [blocks for blocks, _ in parsed], features


def _label_blocks(blocks: list[str], main_text: str) -> np.ndarray:
    """Flag the blocks that are lines of ``main_text``, using sequence alignment because a menu may repeat a heading."""
    labels = np.zeros(len(blocks), bool)
    for start, _, size in SequenceMatcher(
        None, blocks, main_text.split("\n"), autojunk=False
    ).get_matching_blocks():
        labels[start : start + size] = True
    return labels


def train_block_tree(
    labelled_df: DataFrame,
    *,
    max_pages: int = 1000,
    max_depth: int = 12,
    min_leaf: int = 2,
    split_cost: float = 2
) -> Tree:
    """Train a block classifier on at most ``max_pages`` distinct rows with the schema of :func:`load_example_pages`.

    A block is labelled as article content if it is a line of its page's ``main_text``. Rows with a null are skipped.
    If there is no training data, the tree keeps every block.
    """
    distinct_df = labelled_df.select("html", "main_text").dropna().distinct()
    sample = distinct_df.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
    page_blocks, features = _extract_blocks_and_features(row.html for row in sample)
    labels = [
        label
        for blocks, row in zip(page_blocks, sample)
        for label in _label_blocks(blocks, row.main_text)
    ]
    return fit_tree(features, np.array(labels, bool), max_depth, min_leaf, split_cost)


def extract_main_text(
    pages_df: DataFrame,
    tree: Tree,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add ``text_column`` with the blocks that ``tree`` classifies as article content, in page order and one per line.

    The features are the word count and link density of a block and its neighbours, its tag, its position relative to
    the title, and any markup hints, which get no special priority. Null or empty pages and pages without an article
    yield an empty string; truncated pages yield the text that is present. Pages are processed in full, in time linear
    in their length. Rows are classified independently, so duplicates get the same result and empty input gives empty
    output. An existing column named ``text_column`` is replaced.
    """
    limit_arrow_batch_size(pages_df.sparkSession)

    def extract_chunk(html_pages: pa.Array) -> pa.Array:
        page_blocks, features = _extract_blocks_and_features(html_pages.to_pylist())
        predictions = iter(predict(tree, features))
        return pa.array(
            ["\n".join(compress(blocks, predictions)) for blocks in page_blocks],
            pa.string(),
        )

    @F.arrow_udf("string")
    def extract(html_pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_chunk(html_pages[chunk]) for chunk in slice_by_bytes(html_pages)]
        )

    return pages_df.withColumn(
        text_column, extract(F.make_valid_utf8(text_or_empty(html_column)))
    )
