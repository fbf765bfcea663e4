"""Splits conversations into *segments* with a bounded number of turns, so no task holds an entire long conversation.

A segment has the ``ids`` and ``words`` of the turns below depth ``top``, and a ``root`` that identifies all preceding
turns. Segments with the same root form a subtrie attached to a *junction*: the node at that depth. A conversation that
ends at a junction gets an empty segment below it, so the junction has the same members in the parent trie as in the
subtrie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.llm.frames import materialize
from swathkit.llm.turn_matrix import TURN_ID_BYTES
from swathkit.operators.lookup import Lookup

_SEGMENT_KEYS = ["conv_id", "top"]
# Digests are XORed in lanes of this many hexadecimal digits.
_LANE_DIGITS = 8


def concat_turn_ids(turns: Column) -> Column:
    """Concatenate the ids of an array of turns into one binary value with the same sort order as the array."""
    return F.unhex(
        F.coalesce(F.array_join(F.transform(turns["id"], F.hex), ""), F.lit(""))
    )


def to_single_segments(runs: DataFrame) -> DataFrame:
    """Convert each short conversation to a single segment under the global root."""
    zero = F.lit(0).cast("bigint")
    constant_columns = {"root": F.lit(bytes(TURN_ID_BYTES)), "goes_on": F.lit(False)}
    return runs.select("conv_id", "ids", "words").withColumns(
        constant_columns | dict.fromkeys(("top", "leaves_below", "saved_below"), zero)
    )


def _compute_root_ids(segments: DataFrame) -> DataFrame:
    """Compute each segment's ``root``: the XOR of the digests of the preceding segments, each hashed with its depth."""
    digest = F.sha2(F.concat_ws(":", "top", F.hex("ids")), 256).alias("digest")
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("top")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def xor_lane(start: int) -> Column:
        lane_value = F.conv(
            F.substring("digest", start + 1, _LANE_DIGITS), 16, 10
        ).cast("bigint")
        return F.lpad(
            F.hex(F.coalesce(F.bit_xor(lane_value).over(preceding_window), F.lit(0))),
            _LANE_DIGITS,
            "0",
        )

    root = F.unhex(F.concat(*map(xor_lane, range(0, 2 * TURN_ID_BYTES, _LANE_DIGITS))))
    return segments.select(*_SEGMENT_KEYS, digest).select(
        *_SEGMENT_KEYS, root.alias("root")
    )


def split_into_segments(
    runs: DataFrame, segment_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments of short conversations (a single short run of turns) and those of all other conversations.

    Each row of ``runs`` has a ``conv_id``, the number of preceding turns in ``turns_before``, ``ids`` and ``words``.
    """
    needs_split = (F.col("turns_before") > 0) | (F.size("words") >= segment_turns)
    long_conv_lookup = Lookup.of(
        runs.filter(needs_split)
        .select("conv_id", F.lit(True).alias("is_long"))
        .distinct(),
        ["conv_id"],
    )
    flagged_runs = long_conv_lookup.join_to(runs, "turns_before", "left")
    turns = flagged_runs.filter("is_long").select(
        "conv_id", "turns_before", "ids", F.posexplode("words").alias("n", "words")
    )

    position = F.expr("turns_before + n")
    turn_id = F.expr(f"substring(ids, n * {TURN_ID_BYTES} + 1, {TURN_ID_BYTES})")
    start_depths = F.array_distinct(
        F.array(*(depth - depth % segment_turns for depth in (position, position + 1)))
    )
    turn = F.struct(position.alias("place"), turn_id.alias("id"), "words").alias("turn")
    assigned_turns = turns.select("conv_id", turn, F.explode(start_depths).alias("top"))
    sorted_turns = F.sort_array(
        F.collect_list(F.when(F.expr("turn.place >= top"), F.col("turn")))
    )
    grouped = assigned_turns.groupBy(*_SEGMENT_KEYS).agg(sorted_turns.alias("turns"))
    segments = materialize(
        grouped.select(
            *_SEGMENT_KEYS, concat_turn_ids(F.col("turns")).alias("ids"), "turns.words"
        ),
        "segments",
    )
    long_segments = segments.join(
        materialize(_compute_root_ids(segments), "segment-roots").hint("merge"),
        _SEGMENT_KEYS,
    )
    initial_sums = dict.fromkeys(
        ("leaves_below", "saved_below"), F.lit(0).cast("bigint")
    )
    short_segments = to_single_segments(flagged_runs.filter(F.isnull("is_long")))
    return short_segments, long_segments.withColumns(
        initial_sums | {"goes_on": F.size("words") == segment_turns}
    )


def with_descendant_sums(segments: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add to each segment the leaves and saved tokens that its descendant subtries contribute to all its nodes.

    ``junctions`` are the roots of those subtries, each with its own local counts. A subtrie is attributed to its member
    with the lowest ``conv_id`` and propagated up through that member's segments. It replaces one leaf, hence the minus
    one. The window processes only three numbers per segment, and no turn data.
    """
    subtries = junctions.selectExpr(
        "conv_id",
        "depth AS top",
        "n_leaves - 1 AS leaves_below",
        "saved_tokens AS saved_below",
    )
    descendant_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("top"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_columns = {
        name: F.coalesce(F.sum(name).over(descendant_window), F.lit(0))
        for name in ("leaves_below", "saved_below")
    }
    descendant_sums = (
        segments.select(*_SEGMENT_KEYS)
        .join(subtries.hint("merge"), _SEGMENT_KEYS, "left")
        .withColumns(sum_columns)
    )
    return segments.drop(*sum_columns).join(
        materialize(descendant_sums, "segment-sums").hint("merge"), _SEGMENT_KEYS
    )
