"""Build a trie of shared conversation prefixes and count the tokens saved by processing each prefix only once."""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swathkit.llm.frames import materialize, text_or_empty, limit_arrow_batch_size
from swathkit.llm.mixing import word_count
from swathkit.llm.turn_matrix import NODES_SCHEMA, TURN_ID_BYTES, Shard
from swathkit.llm.turn_segments import (
    split_into_segments,
    concat_turn_ids,
    to_single_segments,
    with_descendant_sums,
)
from swathkit.operators.lookup import Lookup
from swathkit.operators.ranking import number_rows

NODE_KEYS = ["conv_id", "depth"]
# Maximum number of turns from one conversation stored in a single row.
SEGMENT_TURNS = 1024

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DIGESTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``depth`` and the minimum ``conv_id`` that shares the prefix.

    A node's prefix is the first ``depth`` turns of that conversation. ``nodes`` also has ``parent_conv_id``,
    ``n_words`` (words in the node's last turn), ``n_convs`` (conversations sharing the prefix), ``n_children``, and two
    aggregates over the subtree including the node itself: ``n_leaves`` (leaf count) and ``saved_tokens`` (the sum of
    ``n_words * (n_convs - 1)``).

    ``ends`` lists the conversations that end at each node as ``conv_ids``, in ascending order. Long lists are split
    across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_id(role: str, text: str) -> Column:
    """Return a 128-bit hash that identifies a turn. ``role`` and ``text`` are the names of non-null columns."""
    return F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    ).substr(1, TURN_ID_BYTES)


def turns_before(paths: DataFrame) -> Column:
    """Return each row's turn offset within its conversation, or 0 if ``paths`` has no ``turns_before`` column."""
    return (
        F.col("turns_before")
        if "turns_before" in paths.columns
        else F.lit(0).alias("turns_before")
    )


def turn_paths(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Collect the ordered ``turns`` of each ``conv_id``, as a 128-bit hash of role and text (``id``) and a ``words`` count.

    A conversation with up to ``segment_turns`` turns becomes one row. Longer ones are numbered across multiple tasks and
    get one row per turn. ``turns_before`` is the row's turn offset within its conversation.

    Texts of any length are hashed map-side. A null role or text is treated as empty, and null turn numbers sort first.
    Turns with the same number, including duplicate rows, are all kept and ordered by role and then text; these are the
    only texts that are shuffled. Rows with a null id are dropped, other columns are ignored, and empty input gives empty
    output.
    """
    numbered = F.struct(
        F.col(id_column).cast("bigint").alias("conv_id"),
        F.col(order_column).alias("turn"),
    )
    turns_df = turns.select(
        numbered, text_or_empty(role_column), text_or_empty(text_column)
    ).toDF("place", "role", "text")
    turns_df = turns_df.where(F.isnotnull("place.conv_id"))
    duplicate_keys = Lookup.of(
        turns_df.groupBy("place").count().where("count > 1"), ["place"]
    )
    hashed_turn = F.struct(
        turn_id("role", "text").alias("id"), word_count("text").alias("words")
    ).alias("hashed")
    entry = F.struct(
        "place.turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")),
        hashed_turn,
    )
    sorted_turns = F.sort_array(F.collect_list("entry"))["hashed"]
    entries_df = duplicate_keys.join_to(turns_df, "text", "left").select(
        "place.conv_id", entry.alias("entry")
    )

    def collect_turns(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id").agg(
            F.lit(0).cast("bigint").alias("turns_before"), sorted_turns.alias("turns")
        )

    long_convs_df = (
        turns_df.groupBy("place.conv_id").count().where(F.col("count") > segment_turns)
    )
    if long_convs_df.isEmpty():
        return collect_turns(entries_df)
    flagged_df = Lookup.of(long_convs_df, ["conv_id"]).join_to(
        entries_df, "entry", "left"
    )
    numbered = number_rows(
        flagged_df.where(F.isnotnull("count")),
        ["conv_id"],
        ["entry"],
        "turns_before",
        "n_turns",
    )
    per_turn_df = numbered.select("conv_id", "turns_before", F.array("entry.hashed"))
    return collect_turns(flagged_df.where(F.isnull("count"))).union(per_turn_df)


def _shard_nodes(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Range-partition the segments by root and turns, and build the trie nodes of each partition (``shard``)."""
    paths_df = segments.withColumns(
        {"path": F.concat("root", "ids"), "words": F.array_prepend("words", 0)}
    )

    # Range partitioning balances row counts, but long segments may cluster in one partition. To allow for that skew,
    # size the shards using the turn-weighted mean segment length.
    length = F.size("words").cast("bigint")
    weighted_turns = (
        paths_df.agg(
            F.count("*") * F.try_divide(F.sum(length * length), F.sum(length))
        ).first()[0]
        or 0
    )
    n_shards = max(
        math.ceil(weighted_turns / shard_turns),
        paths_df.sparkSession.sparkContext.defaultParallelism,
    )

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield from Shard(pa.Table.from_batches(all_batches)).nodes()

    partitioned_df = paths_df.drop("root", "ids").repartitionByRange(
        n_shards, "path", "conv_id"
    )
    nodes_df = partitioned_df.mapInArrow(build_nodes, from_arrow_schema(NODES_SCHEMA))
    return materialize(
        nodes_df.withColumn("shard", F.spark_partition_id()), "shard-nodes"
    )


def _merge_boundary_nodes(parts: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of each boundary node into one row.

    The nodes that a shard *continues* from earlier shards form a single path from the root. Their counts need
    correcting: the shard counted each as a new child, missed the tokens saved on their words, and may have counted the
    same leaf as the previous shard.
    """
    earlier_shards = (
        Window.partitionBy("key")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deepest_first = Window.partitionBy("shard", "is_continued").orderBy(F.desc("depth"))
    corrections = {
        "n_children": -(F.row_number().over(deepest_first) > 1).cast("bigint"),
        "n_leaves": -F.count_if(F.col("earlier_children") == 0).over(deepest_first),
        "saved_tokens": F.sum("n_words").over(deepest_first),
    }
    is_continued = F.col("is_continued")
    return (
        parts.withColumn("earlier_children", F.sum("n_children").over(earlier_shards))
        .withColumn("is_continued", F.isnotnull("earlier_children"))
        .withColumns(
            {
                name: F.col(name) + F.when(is_continued, delta).otherwise(0)
                for name, delta in corrections.items()
            }
        )
        .groupBy("key", "parent_key", "depth", "n_words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def _build_forest(segments: DataFrame, shard_turns: int) -> Trie:
    """Build one trie per distinct root in ``segments``. The top node of each has a null parent."""
    parts = _shard_nodes(segments, shard_turns)
    boundary_df = materialize(
        _merge_boundary_nodes(parts.where(F.isnotnull("key"))), "border-nodes"
    )
    canonical_ids = Lookup.of(
        boundary_df.select("key", F.col("conv_id").alias("name")), ["key"]
    )

    def resolve_ids(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
        joined_df = canonical_ids.renamed(key=key_column).join_to(df, "conv_id", "left")
        return joined_df.withColumn(id_column, F.coalesce("name", id_column))

    nodes_df = parts.where(F.isnull("key")).unionByName(
        boundary_df, allowMissingColumns=True
    )
    ends_df = resolve_ids(parts.where(F.size("ending") > 0), "key", "conv_id")
    return Trie(
        resolve_ids(nodes_df, "parent_key", "parent_conv_id").select(
            *NODE_KEYS, "parent_conv_id", *_COUNT_COLUMNS, "n_words"
        ),
        ends_df.select(*NODE_KEYS, F.col("ending").alias("conv_ids")),
    )


def build_prefix_trie(
    paths: DataFrame, shard_turns: int = 250_000, segment_turns: int = SEGMENT_TURNS
) -> Trie:
    """Build a :class:`Trie` from conversations in the :func:`turn_paths` format, with an empty root at depth 0.

    Conversations are range-partitioned by their turns and then their id into shards of about ``shard_turns`` turns, so a
    common prefix, or even a group of exact duplicates, is spread over as many tasks as needed. Each task builds the trie
    for its range. Only nodes on the paths to its first and last conversation can span shards, and only those are
    shuffled again. Long conversations are also distributed, in segments of ``segment_turns`` turns (see
    :mod:`~swathkit.llm.turn_segments`).

    A conversation with empty or null turns belongs only to the root. Rows with a null id are dropped. Rows with the same
    id must have contiguous ``turns_before`` offsets; without that column, ids must be unique. Other columns are ignored.
    Empty input produces no nodes, not even a root.
    """
    ids = concat_turn_ids(F.col("turns")).alias("ids")
    words = F.coalesce("turns.words", F.array()).alias("words")
    runs_df = materialize(
        paths.select("conv_id", turns_before(paths), ids, words).dropna(
            subset="conv_id"
        ),
        "turn-paths",
    )
    if not runs_df.agg(
        F.bool_or((F.col("turns_before") > 0) | (F.size("words") >= segment_turns))
    ).first()[0]:
        return _build_forest(to_single_segments(runs_df), shard_turns)

    short_df, long_df = split_into_segments(runs_df, segment_turns)
    is_subtrie_root = F.isnull("parent_conv_id") & (F.col("depth") > 0)
    subtrie_roots_df = materialize(
        _build_forest(long_df.where("top > 0"), shard_turns).nodes.where(
            is_subtrie_root
        ),
        "joints",
    )
    forest = _build_forest(
        short_df.unionByName(with_descendant_sums(long_df, subtrie_roots_df)),
        shard_turns,
    )
    child_counts = Lookup.of(
        subtrie_roots_df.select(
            *NODE_KEYS, F.col("n_children").alias("children_below")
        ),
        NODE_KEYS,
    )
    nodes_df = child_counts.join_to(
        forest.nodes.where(~is_subtrie_root), "depth", "left"
    )
    nodes_df = nodes_df.withColumn(
        "n_children", F.coalesce("children_below", "n_children")
    )
    return Trie(nodes_df.select(*forest.nodes.columns), forest.ends)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_ids(node_key: tuple[int, int], rows: Iterator[tuple]) -> dict:
        digest = hashlib.sha256()
        for row_idx, (*_, ids) in enumerate(rows):
            digest.update(b"," + ids if row_idx else ids)
        return dict(zip(_DIGESTS_SCHEMA.names, (*node_key, digest.hexdigest())))

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        hash_node_ids(*group) for group in groupby(rows, key=lambda row: row[:2])
    )
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGESTS_SCHEMA)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated decimal ids that end at each node.

    Long id lists are hashed incrementally, row by row, so they are never fully held in memory.
    """
    limit_arrow_batch_size(trie.ends.sparkSession)
    ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary")
    sorted_df = trie.ends.repartition(*NODE_KEYS).sortWithinPartitions(
        *NODE_KEYS, F.col("conv_ids")[0]
    )
    digests_df = sorted_df.select(*NODE_KEYS, ids.alias("ids")).mapInArrow(
        _compute_digests, from_arrow_schema(_DIGESTS_SCHEMA)
    )
    joined_df = trie.nodes.join(digests_df.hint("merge"), NODE_KEYS, "left")
    return joined_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
