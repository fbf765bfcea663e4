"""Task lists, shared downloads and date networks for batches of pairs."""

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions.colors import PHASE_SCALE, matches_product_type
from swathkit.functions.names import pair_folder_name
from swathkit.operators.lookup import Lookup
from swathkit.operators.pairs import PAIR_KEYS
from swathkit.operators.ranking import number_rows
from swathkit.operators.summary import SCENE_GB
from swathkit.runtime import materialize


def stage_tasks(requests: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Deduplicate each batch's valid requests into numbered tasks.

    A task takes its values from its latest request. It is ``finished`` once any of its requests has an unwrapped phase
    product. A batch has a ``common_grid`` if all its tasks request the same geocode box.
    """
    unwrapped = (
        product_lines.filter(matches_product_type(PHASE_SCALE.ramp))
        .select("pair_id", F.lit(True).alias("done"))
        .distinct()
    )
    tasks = (
        requests.join(unwrapped, "pair_id", "left")
        .groupBy("batch_id", *PAIR_KEYS)
        .agg(
            F.max(F.struct("submitted_at", "pair_id", "gbox")).alias("last"),
            F.count("*").alias("n_requests"),
            (F.count("done") > 0).alias("finished"),
        )
        .select("*", "last.pair_id", "last.gbox")
        .drop("last")
    )
    numbered = number_rows(
        tasks,
        ["batch_id"],
        ["reference_date", "secondary_date", "pair_id"],
        "index",
        "n_tasks",
    )
    grid_flags = numbered.groupBy("batch_id").agg(
        F.expr(
            "count_if(size(gbox) = 4) = count(*) AND min(gbox) <=> max(gbox) AS common_grid"
        )
    )
    flagged_tasks = Lookup.of(grid_flags, ["batch_id"]).join_to(numbered, "pair_id")
    return flagged_tasks.select(
        "batch_id",
        F.col("index").cast("int").alias("array_index"),
        "pair_id",
        F.col("n_tasks").cast("int").alias("array_size"),
        pair_folder_name().alias("folder"),
        "n_requests",
        "common_grid",
        "finished",
    )


def find_shared_downloads(pairs: DataFrame) -> DataFrame:
    """Return one row per batch and scene URL, with the number of pairs using it and the gigabytes saved by sharing."""
    pair_urls = pairs.withColumn(
        "download_url", F.explode(F.array_union("reference_urls", "secondary_urls"))
    )
    urls = pair_urls.groupBy("batch_id", "download_url").agg(
        F.count("*").alias("n_pairs"),
        F.min("pair_id").alias("first_pair_id"),
        F.max("pair_id").alias("last_pair_id"),
        ((F.count("*") - 1) * SCENE_GB).alias("saved_gb"),
    )
    urls = materialize(urls)
    totals = urls.groupBy("batch_id").agg((F.count("*") * SCENE_GB).alias("batch_gb"))
    return Lookup.of(totals, ["batch_id"]).join_to(urls, "download_url")


def _traverse_network(nodes: pa.Table) -> pa.Table:
    """Label connected components by running a breadth-first search from the earliest unvisited day of each."""
    days = nodes["day"].to_pylist()
    adjacency = dict(zip(days, nodes["neighbours"]))
    roots, hops = {}, {}
    for root in sorted(days):
        if root in roots:
            continue
        roots[root], hops[root] = root, 0
        queue = deque([root])
        while queue:
            day = queue.popleft()
            for neighbour in adjacency[day].as_py():
                if neighbour not in roots:
                    roots[neighbour], hops[neighbour] = root, hops[day] + 1
                    queue.append(neighbour)
    columns = {
        name: pa.array(map(values.get, days), pa.int32())
        for name, values in (("start", roots), ("hops", hops))
    }
    return pa.table({"batch_id": nodes["batch_id"], "day": nodes["day"], **columns})


def build_date_networks(requests: DataFrame) -> DataFrame:
    """Find the connected components of each batch's date graph, and each date's hops from its component's start.

    Valid requests are the edges. They are first aggregated to one row per batch and date, so a task's input is bounded
    by the number of distinct dates rather than by batch size. A chain of a thousand dates costs one shuffle, where
    iterative self-joins would cost a thousand.
    """
    src = F.unix_date("reference_date")
    dst = F.unix_date("secondary_date")
    edges = F.array(
        *(
            F.struct(day.alias("day"), other.alias("other"))
            for day, other in ((src, dst), (dst, src))
        )
    )
    nodes = (
        requests.select("batch_id", F.inline(edges))
        .groupBy("batch_id", "day")
        .agg(F.collect_set("other").alias("neighbours"))
    )
    labelled = nodes.groupBy("batch_id").applyInArrow(
        _traverse_network, "batch_id bigint, day int, start int, hops int"
    )
    n_components = F.count_if(F.col("hops") == 0).over(Window.partitionBy("batch_id"))
    return labelled.withColumn("n_components", n_components).select(
        "batch_id",
        F.date_from_unix_date("day").alias("acq_date"),
        F.date_from_unix_date("start").alias("component_start"),
        F.count("*")
        .over(Window.partitionBy("batch_id", "start"))
        .cast("int")
        .alias("component_size"),
        "hops",
        F.col("n_components").cast("int"),
    )
