"""Mix possibly overlapping sources according to target weights."""

from collections.abc import Callable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from swathkit.llm.frames import (
    assign_cumulative_offsets,
    nest_row,
    materialize,
    create_local_df,
    text_or_empty,
    unnest_row,
)
from swathkit.llm.token_flow import route_tokens
from swathkit.operators.components import connected_components
from swathkit.operators.lookup import Lookup
from swathkit.operators.ranking import number_rows

# A mapping from source to weight, or a function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_ALLOCATION_SCHEMA = """pattern array<string>, pattern_size bigint, source string, source_size bigint, target double,
    begin bigint, end bigint"""


def word_count(column: str) -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(text_or_empty(column), F.lit(r"\S+")).cast("bigint")


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("last", F.isnull("source")),
            [],
            ["last", "source"],
            "turn",
            "n",
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    weights_df = create_local_df(
        sources.sparkSession, weights.items(), "name string, weight double"
    )
    return sources.join(
        weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")


def compute_capped_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column: each source's share of ``total`` in proportion to ``weight``, limited to its ``cap``.

    The excess is redistributed until no source exceeds its cap. Each iteration runs one aggregation over the sources.
    """
    cap = F.col("cap")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (total - (capped_tokens or 0)) / uncapped_weight)
            <= tokens_per_weight
        ):
            return sources.withColumn(
                "target",
                F.least(cap, F.coalesce(weight * tokens_per_weight, F.lit(0.0))),
            )
        tokens_per_weight = next_rate


def _allocate_overlapping_sources(
    pattern_sources: DataFrame, max_epochs: int
) -> DataFrame:
    """Solve one min-cost flow problem per connected ``component`` of sources that share documents."""
    schema = to_arrow_schema(StructType.fromDDL(_ALLOCATION_SCHEMA))

    def solve_component(component: pa.Table) -> pa.Table:
        rows = component.sort_by("spelling").to_pylist()
        sizes = {tuple(row["pattern"]): row["pattern_size"] for row in rows}
        flows = route_tokens(
            sizes, {row["source"]: row["quota"] for row in rows}, max_epochs
        )
        boundaries = {
            pattern: [0, *accumulate(tokens)] for pattern, tokens in flows.items()
        }
        for row in rows:
            row["begin"], row["end"] = boundaries[tuple(row["pattern"])][
                row["source_no"] : row["source_no"] + 2
            ]
        return pa.Table.from_pylist(rows, schema)

    return (
        pattern_sources.withColumn("spelling", F.to_json("pattern"))
        .groupBy("component")
        .applyInArrow(solve_component, _ALLOCATION_SCHEMA)
    )


def _allocate_patterns(
    patterns: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return each pattern's ``stretches``: the range of its repeated token stream allocated to each of its sources."""
    total_tokens, max_sources = patterns.agg(
        F.sum("pattern_size"), F.max(F.size("pattern"))
    ).first()
    pattern_sources = patterns.select(
        "*", F.posexplode("pattern").alias("source_no", "source")
    )
    sources = pattern_sources.groupBy("source").agg(
        F.sum("pattern_size").alias("source_size")
    )
    sources = materialize(
        _with_weights(sources, weights).withColumn(
            "cap", max_epochs * F.col("source_size")
        ),
        "sources",
    )
    sources = compute_capped_targets(sources, budget * (total_tokens or 0)).withColumn(
        "quota", F.rint("target").cast("bigint")
    )

    # Sources that overlap no other source skip the flow solver.
    disjoint_exprs = (
        "array(source) AS pattern",
        "source_size AS pattern_size",
        "source",
        "source_size",
        "target",
    )
    allocations = sources.selectExpr(*disjoint_exprs, "0L AS begin", "quota AS end")
    if (max_sources or 0) > 1:
        node = F.xxhash64("source").alias("node")
        components = connected_components(
            pattern_sources.select(
                node.alias("a"), F.xxhash64(F.col("pattern")[0]).alias("b")
            )
        )
        overlapping = components.join_to(
            pattern_sources.select("*", node), "pattern"
        ).withColumn("key", F.array("source"))
        quotas = Lookup.of(
            sources.withColumn("key", F.array("source")).drop("source"), ["key"]
        )
        flows = _allocate_overlapping_sources(
            quotas.join_to(overlapping, "pattern"), max_epochs
        )
        allocations = (
            allocations.select("*", node)
            .join(components.table, "node", "left_anti")
            .drop("node")
            .union(flows)
        )
    allocation = F.struct("source", "source_size", "target", "begin", "end")
    return allocations.groupBy("pattern", "pattern_size").agg(
        F.sort_array(F.collect_list(allocation)).alias("stretches")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    whole_documents: bool = False,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Compute how many tokens to sample from each document for a mix of ``budget`` times the corpus size.

    ``source_column`` holds one source or an array of sources. The budget is split by ``weights``, with each source
    capped at ``max_epochs`` times its size. Document sizes are aggregated by *pattern* (the document's set of sources),
    and a min-cost flow allocates each pattern's tokens to its sources with minimal repetition. Each pattern's documents
    are then shuffled by ``seed`` into a token stream, which is repeated until the allocation is filled. The number of
    sources is unbounded: each connected component of sources that share documents is solved separately in a task.

    Adds two columns, replacing any of the same name: ``taken``, the number of tokens sampled from the document
    including repeats, and ``shares``, which lists for each of its sources the ``source_size``, the ``target``, and the
    part of ``taken`` attributed to that source. Targets are met exactly by sampling part of one document per pattern;
    with ``whole_documents``, that document is rounded to all or nothing. Sources that overlap too much to reach their
    targets within ``max_epochs`` receive the tokens that are available.

    A null source, or a null or empty array, is treated as a single null source. Sources without a weight receive no
    tokens. A null or negative size is treated as 0, so the document is not sampled. Duplicate rows and rows with a null
    id are treated as ordinary documents: duplicates are adjacent in the stream, and rows with a null id are shuffled by
    their size. Empty input returns an empty result.
    """
    is_array = isinstance(documents.select(source_column).schema[0].dataType, ArrayType)
    sources = (F.col(source_column) if is_array else F.array(source_column)).cast(
        "array<string>"
    )
    rows = nest_row(
        documents,
        id=F.col(id_column),
        pattern=F.when(
            F.size(sources) > 0, F.array_sort(F.array_distinct(sources))
        ).otherwise(F.array(F.lit(None))),
        size=F.greatest(F.col(size_column).cast("bigint"), F.lit(0)),
    )
    size = F.col("size")
    shuffle_key = F.xxhash64(F.lit(seed), "id", F.when(F.isnull("id"), size))
    with_offsets, totals = assign_cumulative_offsets(
        rows, "pattern", size, shuffle_key, ["id", "size"]
    )
    allocations = _allocate_patterns(
        totals.withColumnRenamed("total", "pattern_size"), weights, budget, max_epochs
    )
    with_allocations = Lookup.of(allocations, ["pattern"]).join_to(
        with_offsets, "place"
    )

    def count_tokens_before(offset: Column) -> Column:
        """Count the document's tokens that fall before ``offset`` in its pattern's repeated token stream."""
        epoch_size = F.greatest("pattern_size", F.lit(1))
        partial_tokens = F.least(
            F.greatest(offset % epoch_size - F.col("place"), F.lit(0)), size
        )
        if whole_documents:
            partial_tokens = F.when(2 * partial_tokens >= size, size).otherwise(0)
        return F.call_function("div", offset, epoch_size) * size + partial_tokens

    def compute_share(allocation: Column) -> Column:
        sampled_tokens = count_tokens_before(allocation.end) - count_tokens_before(
            allocation.begin
        )
        return allocation.withField("taken", sampled_tokens).dropFields("begin", "end")

    sampled_tokens = count_tokens_before(F.array_max("stretches.end"))
    return unnest_row(
        with_allocations,
        sampled_tokens.alias("taken"),
        F.transform("stretches", compute_share).alias("shares"),
    )


def expand_mix(mix: DataFrame, size_column: str = "size") -> DataFrame:
    """Build the mixed corpus by repeating each row of :func:`mix_sources` once per full copy sampled.

    Rows with a null, zero or negative size are dropped. Duplicate rows are expanded independently, and all columns are
    preserved. Empty input returns an empty result.
    """
    copies = F.floor(F.try_divide("taken", size_column)).cast("int")
    rows = nest_row(mix, copies=copies).select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return rows.select("row.*")
