"""Classes of near-duplicate documents, from Order MinHash candidates that an alignment confirms.

Texts with the same sketch key form a *bucket*, whose least id is its *leader*. The buckets of one leader form a
*circle*. Every candidate pair lies in some circle, and a text is in few of them, so texts travel to circles, not to
pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.llm.alignment import within_edit_distance
from swathkit.llm.arrays import (
    to_list_array,
    slice_by_bytes,
    concat_ranges,
    start_offsets,
)
from swathkit.llm.frames import (
    nest_row,
    materialize,
    text_or_empty,
    limit_arrow_batch_size,
    with_struct_fields,
)
from swathkit.llm.order_minhash import OrderMinHash, hash_labelled_shingles
from swathkit.operators.components import connected_components, map_to_components
from swathkit.operators.lookup import Lookup
from swathkit.operators.ranking import first_per_group

# A text weighs this much more than its words when blocks are sized, which bounds the number of texts in a block too.
_TEXT_OVERHEAD = 500
# Keeps a share of exactly the threshold from being lost to rounding.
_ROUNDING_TOLERANCE = 1e-9
# The graph of links is contracted on the cluster until no more than this many are left for one task.
_EDGES_PER_TASK = 10_000


def _compute_sketch(text: Column, sketcher: OrderMinHash, with_words: bool) -> Column:
    """A struct of the text's ``sketch`` and, if wanted, its hashed ``words``."""

    def sketch_portion(texts: pa.Array) -> pa.StructArray:
        words, counts = sketcher.words(texts)
        sketches = to_list_array(
            sketcher.sketches(words, counts).ravel(),
            np.full(len(texts), sketcher.n_keys),
        )
        kept_words = (
            to_list_array(words, counts)
            if with_words
            else pa.nulls(len(texts), pa.list_(pa.int32()))
        )
        return pa.StructArray.from_arrays([sketches, kept_words], ["sketch", "words"])

    @F.arrow_udf("sketch array<bigint>, words array<int>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_portion(texts[portion]) for portion in slice_by_bytes(texts)]
        )

    return sketch(F.make_valid_utf8(text))


def _assign_candidate_groups(sketches: DataFrame, min_shared: int) -> DataFrame:
    """The ``leaders`` of the circles that each text belongs to.

    A text stays out of its ``min_shared - 1`` fullest buckets, which are those of boilerplate. No candidate pair is
    lost by that: the least full of the ``min_shared`` buckets that it shares is kept by both texts.

    A circle whose leader is a candidate of an earlier leader moves, whole, into that one's circle. A group of near
    copies has many leaders, and would otherwise be aligned again under each.
    """
    postings = sketches.select("id", F.explode("sketch").alias("key"))
    buckets = (
        postings.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("id").alias("leader"))
        .filter("size > 1")
    )
    shared = Lookup.of(buckets, ["key"]).join_to(postings, "id")
    by_size = shared.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("size", "key", "leader"))).alias("buckets")
    )
    n_kept = F.size("buckets") - (min_shared - 1)
    kept = by_size.filter(n_kept > 0).select(
        "id", F.explode(F.slice("buckets.leader", 1, n_kept)).alias("leader")
    )
    members = materialize(kept.groupBy("id", "leader").count(), "circles")
    candidates = members.filter(
        (F.col("count") >= min_shared) & (F.col("leader") < F.col("id"))
    )
    moves = Lookup.of(
        candidates.groupBy("id").agg(F.min("leader")).toDF("leader", "earlier"),
        ["leader"],
    )
    leaders = F.collect_set(F.coalesce("earlier", "leader"))
    return (
        moves.join_to(members, "id", "left").groupBy("id").agg(leaders.alias("leaders"))
    )


def _find_spanning_edges(
    block: pa.Table, sketcher: OrderMinHash, min_similarity: float
) -> Iterator[tuple[int, int]]:
    """Compare each ``probe`` of a block with its candidates in other classes, and yield the links that unite two."""
    ids = block["id"].to_numpy()
    classes = block["class_id"].to_numpy().copy()
    sketches = (
        block["sketch"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    word_lists = block["words"].combine_chunks()
    n_words = word_lists.value_lengths().to_numpy().astype(np.int64)
    words = word_lists.flatten().to_numpy()
    distinct, labels = np.unique(
        hash_labelled_shingles(words, n_words, 1)[0], return_inverse=True
    )
    starts = start_offsets(n_words)
    spans = list(map(slice, starts, starts + n_words))
    last_holder = np.full(len(distinct), -1, np.int32)
    is_waiting = np.ones(len(block), bool)

    for probe in np.flatnonzero(block["probe"].to_numpy()):
        is_waiting[probe] = False
        others = np.flatnonzero(is_waiting & (classes != classes[probe]))
        others = others[
            (sketches[others] == sketches[probe]).sum(axis=1) >= sketcher.min_shared
        ]
        if not len(others):
            continue
        last_holder[labels[spans[probe]]] = probe
        is_common = (
            last_holder[labels[concat_ranges(starts[others], n_words[others])]] == probe
        )
        common = np.diff(
            np.searchsorted(np.flatnonzero(is_common), np.cumsum(n_words[others])),
            prepend=0,
        )
        longer = np.maximum(n_words[probe], n_words[others])
        allowed = ((1 - min_similarity + _ROUNDING_TOLERANCE) * longer).astype(np.int64)
        # Each word of the longer text that the other lacks takes an edit, so the alignment would reject the rest.
        is_possible = longer - common <= allowed
        for other, max_edits in zip(others[is_possible], allowed[is_possible].tolist()):
            if classes[other] != classes[probe] and within_edit_distance(
                words[spans[probe]], words[spans[other]], max_edits
            ):
                classes[classes == classes[other]] = classes[probe]
                yield ids[probe], ids[other]


def _block_count(block_words: int, among: Column) -> Column:
    return F.ceil(F.sum(F.when(among, F.col("n_words") + _TEXT_OVERHEAD)) / block_words)


def _block_id(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("leader", "id"), n_blocks)


def _build_ring_blocks(members: DataFrame) -> DataFrame:
    """A small circle is one block. A large one is a ring of overlapping blocks, to unite copies in linear time."""
    own = _block_id("n_blocks")
    blocks = F.when(F.isnull("n_blocks"), F.lit([0])).otherwise(
        F.array(own, (own + 1) % F.col("n_blocks"))
    )
    return members.withColumn("block", F.explode(blocks)).withColumns(
        {"class_id": F.col("id"), "probe": F.lit(True)}
    )


def _build_residual_blocks(
    members: DataFrame, classes: Lookup, block_words: int
) -> DataFrame:
    """The exact rest of the large circles: the texts outside a circle's largest class meet each of its blocks."""
    members = map_to_components(
        members.withColumn("class_id", F.col("id")), classes, "class_id", "leader"
    )
    sizes = members.groupBy("leader", "class_id").count()
    largest = sizes.groupBy("leader").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest")
    )
    members = Lookup.of(largest, ["leader"]).join_to(members, "id")
    is_stray = F.col("class_id") != F.col("largest")
    strays = (
        members.groupBy("leader")
        .agg(_block_count(block_words, is_stray).alias("n_stray_blocks"))
        .dropna()
    )
    members = Lookup.of(strays, ["leader"]).join_to(members, "id")

    def each(n_blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_blocks) - 1))

    probes = members.filter(is_stray).select(
        "*", _block_id("n_stray_blocks").alias("i"), each("n_blocks").alias("j")
    )
    targets = members.select(
        "*", each("n_stray_blocks").alias("i"), _block_id("n_blocks").alias("j")
    )
    both = probes.withColumn("probe", F.lit(True)).unionByName(
        targets.withColumn("probe", F.lit(False))
    )
    return both.withColumn("block", F.col("i") * F.col("n_blocks") + F.col("j"))


def _find_near_duplicate_edges(
    members: DataFrame, find_links: Callable[[pa.Table], Iterator], block_words: int
) -> DataFrame:
    """Links ``a``-``b`` that connect all near duplicates among the members of each circle."""

    def link_block(block: pa.Table) -> pa.Table:
        a, b = np.array(list(find_links(block)), np.int64).reshape(-1, 2).T
        return pa.table(
            {"a": a, "b": b, "is_split": np.full(len(a), block["n_blocks"][0].is_valid)}
        )

    def links_in(blocks: DataFrame) -> DataFrame:
        needed = blocks.select(
            "leader", "block", "n_blocks", "id", "class_id", "probe", "sketch", "words"
        )
        links = needed.groupBy("leader", "block").applyInArrow(
            link_block, "a bigint, b bigint, is_split boolean"
        )
        return materialize(links, "near-duplicate-links")

    n_blocks = _block_count(block_words, F.lit(True)).alias("n_blocks")
    large = Lookup.of(
        members.groupBy("leader").agg(n_blocks).filter("n_blocks > 2"), ["leader"]
    )
    links = links_in(_build_ring_blocks(large.join_to(members, "id", "left")))
    if not large.table.isEmpty():
        so_far = connected_components(links.filter("is_split"), _EDGES_PER_TASK)
        links = links.union(
            links_in(
                _build_residual_blocks(
                    large.join_to(members, "id"), so_far, block_words
                )
            )
        )
    return links.select("a", "b")


def _find_exact_duplicate_edges(rows: DataFrame, originals: DataFrame) -> DataFrame:
    """A link from each exact copy to the least id with its text."""
    copied = Lookup.of(
        originals.filter("copies > 1").select("digest", F.col("id").alias("a")),
        ["digest"],
    )
    return copied.join_to(rows, "id").select("a", F.col("id").alias("b"))


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    min_similarity: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
    block_words: int = 125_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each id, with the least id of its class of near duplicates as ``class_id``.

    Two texts are linked if ``sketcher`` makes them candidates and a banded alignment of their words finds an edit
    similarity of at least ``min_similarity``. So the same paragraphs in another order are no duplicate. Case and
    spacing do not count. Classes are the connected components of all such links. A ``min_similarity`` below 0.8 needs a
    ``sketcher`` with more keys or fewer picks.

    Exact copies are reduced to one before anything is compared. No task holds much more than twice ``block_words``, and
    only links that unite two classes are emitted. No bucket is capped: a candidate pair goes untested only if it is in
    one class already.

    A null text is empty, and all empty or blank texts are one class. Rows that repeat an id are one document, which is
    linked by any of its texts. Rows without an id are left out, other columns are ignored, and an empty table gives no
    rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    text = F.col("text")
    texts = (
        documents.select(F.col(id_column).cast("bigint"), text_or_empty(text_column))
        .toDF("id", "text")
        .dropna()
    )
    digest = F.unhex(F.sha2(text, 256)).substr(1, 16)
    sketch = _compute_sketch(text, sketcher, with_words=False)["sketch"]
    sketched = texts.select("id", digest.alias("digest"), sketch.alias("sketch"))
    rows = materialize(sketched.drop("sketch"), "digests")
    first_copy = (
        F.min("id").alias("id"),
        F.first("sketch").alias("sketch"),
        F.count("*").alias("copies"),
    )
    originals = materialize(sketched.groupBy("digest").agg(*first_copy), "originals")

    suspects = texts.join(
        _assign_candidate_groups(originals, sketcher.min_shared), "id"
    ).dropDuplicates(["id", "text"])
    suspects = with_struct_fields(
        suspects, _compute_sketch(text, sketcher, with_words=True)
    ).drop("text")
    suspects = materialize(suspects.withColumn("n_words", F.size("words")), "suspects")
    members = suspects.withColumn("leader", F.explode("leaders")).drop("leaders")
    find_links = partial(
        _find_spanning_edges, sketcher=sketcher, min_similarity=min_similarity
    )

    links = _find_near_duplicate_edges(members, find_links, block_words).union(
        _find_exact_duplicate_edges(rows, originals)
    )
    alone = rows.select("id").distinct().withColumn("class_id", F.col("id"))
    classes = map_to_components(
        alone, connected_components(links, _EDGES_PER_TASK), "class_id", "id"
    )
    return classes.select(F.col("id").alias(id_column), "class_id")


def deduplicate_by_cluster(
    documents: DataFrame, classes: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """The document with the least id of each of the :func:`near_duplicate_classes`, with all its columns.

    Of rows that repeat that id, one stays, the same in every run. Rows without an id were not compared, and all stay.
    """
    firsts = classes.filter(F.col(id_column) == F.col("class_id")).select(
        F.col("class_id").alias("id")
    )
    kept = nest_row(documents, id=F.col(id_column).cast("bigint")).join(
        firsts, "id", "left_semi"
    )
    once = first_per_group(kept, ["id"], [F.xxhash64(F.col("row").cast("string"))])
    return once.select("row.*").union(documents.filter(F.col(id_column).isNull()))
