"""Zonal statistics of product images over regions of interest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.operators.lookup import Lookup
from swathkit.operators.products import PRODUCT_KEYS, deduplicate_lines
from swathkit.operators.spatial_join import join_bounds
from swathkit.runtime import materialize, with_columns_evaluated_once


def _summarize_samples(samples_sql: str) -> Column:
    """Return a struct with the total sample count and the count, min, max and sum of the finite samples."""
    return F.expr(
        f"""aggregate({samples_sql},
        named_struct('n', 0L, 'finite', 0L, 'low', double(NULL), 'high', double(NULL), 'total', 0D),
        (s, v) -> if(abs(v) < double('inf'),
            named_struct('n', s.n + 1, 'finite', s.finite + 1, 'low', least(s.low, v), 'high', greatest(s.high, v),
                'total', s.total + v),
            named_struct('n', s.n + 1, 'finite', s.finite, 'low', s.low, 'high', s.high, 'total', s.total)))"""
    )


def _pixel_centre_sql(col_no: str) -> str:
    return f"west + ({col_no} + 0.5D) * step_deg"


def compute_region_statistics(lines: DataFrame, rois: DataFrame) -> DataFrame:
    """Compute statistics per valid region and product over the pixels whose centres lie in the region's bounding box.

    Image lines are grid-joined to the distinct boxes and never exploded into pixel rows. Each line is aggregated once;
    its samples are rescanned only for boxes that partially overlap it.
    """
    regions = rois.filter(geometry.has_valid_bounds()).select(
        "roi_id", geometry.bbox_from_columns().alias("box")
    )
    end_longitudes = (
        f"{_pixel_centre_sql('0')}, {_pixel_centre_sql('size(samples) - 1')}"
    )
    latitude = "north - 0.5D * step_deg"
    bounds_sql = f"named_struct('south', {latitude}, 'north', {latitude}, 'west', least({end_longitudes}), 'east', greatest({end_longitudes}))"
    lines_with_bounds = with_columns_evaluated_once(
        deduplicate_lines(lines.filter("size(samples) > 0")),
        _bounds=F.expr(bounds_sql),
        whole=_summarize_samples("samples"),
    )
    intersects = F.expr(geometry.bboxes_intersect_sql("_bounds", "box"))
    joined = join_bounds(
        lines_with_bounds,
        materialize(regions.select("box").distinct()),
        intersects,
        [*PRODUCT_KEYS, "row_no"],
    )

    clipped_stats = _summarize_samples(
        f"filter(samples, (v, col_no) -> {_pixel_centre_sql('col_no')} BETWEEN box.west AND box.east)"
    )
    overlap_stats = F.when(
        F.expr("box.west <= _bounds.west AND _bounds.east <= box.east"), F.col("whole")
    ).otherwise(clipped_stats)
    stats_by_box = (
        with_columns_evaluated_once(joined, inside=overlap_stats)
        .filter("inside.n > 0")
        .groupBy("box", *PRODUCT_KEYS)
        .agg(
            F.sum("inside.n").alias("n_pixels"),
            F.sum("inside.finite").alias("n_finite"),
            F.min("inside.low").alias("min_value"),
            F.max("inside.high").alias("max_value"),
            F.try_divide(F.sum("inside.total"), F.sum("inside.finite")).alias(
                "mean_value"
            ),
        )
    )
    return Lookup.of(stats_by_box, ["box"]).join_to(regions, "roi_id").drop("box")
