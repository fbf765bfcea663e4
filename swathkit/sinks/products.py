"""Write the sidecar files published with the images: colour tables and STAC items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.functions.colors import COLOR_SCALES
from swathkit.functions.formats import (
    format_template,
    float_literal,
    format_json_object,
)
from swathkit.functions.names import product_path
from swathkit.sinks.documents import write_files

NO_DATA_LINE = "nv 0 0 0 0\n"


def write_color_stops(stops_df: DataFrame, folder: str, key: str | None = None) -> None:
    """Write each ramp's stops as a ``.cpt`` file of ``value red green blue`` lines, in one folder per ``key`` value."""
    keys = [key] if key else []
    stop_line = format_template(
        "{} {} {} {}\n", float_literal(F.col("stop_value")), "red", "green", "blue"
    )
    numbered_line = F.struct(
        "stop_no", F.coalesce(stop_line, F.lit(NO_DATA_LINE)).alias("line")
    )
    color_tables_df = stops_df.groupBy(*keys, "ramp").agg(
        F.sort_array(F.collect_list(numbered_line)).alias("stops")
    )
    file_name = F.coalesce(
        *(
            F.when(F.col("ramp") == scale.ramp, scale.table_name)
            for scale in COLOR_SCALES
        )
    )
    path_and_content = F.concat_ws("/", *keys, file_name), F.array_join(
        "stops.line", ""
    )
    write_files(
        color_tables_df,
        folder,
        path_and_content,
        file_set="color-tables" if key else None,
    )


def write_stac_items(items_df: DataFrame, folder: str) -> None:
    """Write a STAC item to ``PAIR_ID/FILE_NAME.json`` for each row returned by ``build_catalog_items``."""
    start, end = (
        format_template("{}T00:00:00Z", date_col)
        for date_col in ("start_date", "end_date")
    )
    datetime_fields = (
        start.alias("datetime"),
        start.alias("start_datetime"),
        end.alias("end_datetime"),
    )
    statistics = "named_struct('minimum', min_value, 'maximum', max_value, 'mean', mean_value, 'count', n_finite)"
    asset = F.struct(
        F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20")).alias("href"),
        F.col("file_name").alias("title"),
        F.lit(["data"]).alias("roles"),
        F.expr(statistics).alias("statistics"),
    )
    item_json = format_json_object(
        type=F.lit("Feature"),
        stac_version=F.lit("1.1.0"),
        id=format_template("{}-{}", "pair_id", "file_name"),
        bbox=F.array("west", "south", "east", "north"),
        geometry=F.struct(
            F.lit("Polygon").alias("type"),
            geometry.bbox_to_polygon("box")[0].alias("coordinates"),
        ),
        properties=F.struct(*datetime_fields, "pair_id", "n_lines", "n_cols"),
        links=F.array().cast("array<string>"),
        assets=F.struct(asset.alias("image")),
    )
    items_with_bbox_df = items_df.withColumn("box", geometry.bbox_from_columns())
    write_files(
        items_with_bbox_df, folder, (product_path(".json"), item_json), file_set="items"
    )
