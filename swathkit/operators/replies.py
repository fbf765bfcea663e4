"""Build a search's inventory from the replies for its two satellites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions.names import PLATFORMS
from swathkit.functions.values import first_matching_reason
from swathkit.operators.catalog import with_orbit_codes
from swathkit.operators.lookup import Lookup
from swathkit.operators.ranking import number_rows
from swathkit.sources.records import accepted, is_readable


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each search and satellite, so that older replies never need to be parsed.

    Replies are aggregated map-side and then shuffled by search. Downstream steps reuse that partitioning.
    """
    reply = F.struct(*replies.drop("search_id").columns)
    recency = F.struct("fetched_at", "reply_id")
    latest_per_satellite = (
        F.max_by(reply, F.when(F.col("satellite") == code, recency))
        for code in PLATFORMS
    )
    searches = replies.groupBy("search_id").agg(
        F.array_compact(F.array(*latest_per_satellite)).alias("last")
    )
    return searches.select("search_id", F.inline("last"))


def _failure_reason(
    first_satellite: Column, last_satellite: Column, all_readable: Column
) -> Column:
    return first_matching_reason(
        missing_reply=first_satellite == last_satellite, unreadable_reply=~all_readable
    )


def validate_searches(rows: DataFrame, large_replies: bool = False) -> DataFrame:
    """Add ``search_failure`` to the parsed rows of the latest replies; null if both satellites have a readable reply.

    By default each reply is assumed to have been a single row, and is validated (and later merged) in a window per
    search. Set ``large_replies`` for replies of arbitrary size, which may have been read in splits. Their rows stay
    distributed across tasks, at the cost of scanning ``rows`` twice.
    """
    aggregates = F.min("satellite"), F.max("satellite"), F.bool_and(is_readable())
    if large_replies:
        failures = rows.groupBy("search_id").agg(
            _failure_reason(*aggregates).alias("search_failure")
        )
        return Lookup.of(failures, ["search_id"]).join_to(rows, "record_no")
    search_window = Window.partitionBy("search_id")
    return rows.withColumn(
        "search_failure",
        _failure_reason(*(agg.over(search_window) for agg in aggregates)),
    )


def merge_replies(validated_df: DataFrame, large_replies: bool = False) -> DataFrame:
    """Return each successful search's valid records with ``row_no`` (SA before SB) and recomputed orbit codes."""
    valid_df = accepted(validated_df.filter(F.isnull("search_failure")))
    search_window = Window.partitionBy("search_id")
    if large_replies:
        numbered_df = number_rows(
            valid_df, ["search_id"], ["satellite", "record_no"], "row_no", "n_rows"
        ).drop("n_rows")
        return with_orbit_codes(
            numbered_df.withColumn("row_no", F.col("row_no").cast("int")), ["search_id"]
        )
    return valid_df.withColumns(
        {
            "row_no": F.row_number().over(
                search_window.orderBy("satellite", "record_no")
            )
            - 1,
            "orbit_code": F.dense_rank().over(search_window.orderBy("relative_orbit"))
            - 1,
        }
    )
