"""Joins turn texts to a prefix trie, so that it stores all conversations with shared prefixes deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.llm.frames import nest_row, text_or_empty, unnest_row
from swathkit.llm.prefix_trie import turn_id, turns_before
from swathkit.operators.lookup import Lookup


def with_last_turns(
    nodes: DataFrame,
    paths: DataFrame,
    turns: DataFrame,
    *,
    role_column: str = "role",
    text_column: str = "text"
) -> DataFrame:
    """Add the ``role`` and full ``text`` of the turn that leads to each node. Both are null for the root.

    ``nodes`` may be any subset of the trie built from ``paths``, and ``turns`` must contain every turn in ``paths``. A
    node's turn id is looked up in the path of its member with the lowest ``conv_id``. Texts are deduplicated to one per
    referenced id, and the join for a hot key, such as the id of "Thanks", is spread across many tasks.

    A null role or text is treated as empty, duplicate nodes get the same values, and empty input produces empty output.
    The added columns replace any of the same name.
    """
    node_turn_ids = paths.select(
        "conv_id",
        turns_before(paths),
        F.posexplode("turns.id").alias("place", "turn_id"),
    )
    node_turn_ids = node_turn_ids.selectExpr(
        "struct(conv_id, bigint(turns_before + place + 1) AS depth) AS node", "turn_id"
    )
    keyed_nodes = nest_row(nodes, node=F.struct("conv_id", "depth")).join(
        node_turn_ids.hint("merge"), "node", "left"
    )

    texts = turns.select(text_or_empty(role_column), text_or_empty(text_column)).toDF(
        "role", "text"
    )
    distinct_texts = texts.withColumn(
        "turn_id", turn_id("role", "text")
    ).dropDuplicates(["turn_id"])
    referenced_texts = distinct_texts.join(
        keyed_nodes.select("turn_id").distinct().hint("merge"), "turn_id", "left_semi"
    )
    return unnest_row(
        Lookup.of(referenced_texts, ["turn_id"]).join_to(keyed_nodes, "node", "left"),
        "role",
        "text",
    )
