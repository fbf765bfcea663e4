"""Read plain files into the input table schemas, so that every job can run on either files or tables.

Each reader accepts a file, a directory or a glob pattern. IDs are hashes of the file path, so they are stable across
runs; the extra ``path`` column maps each ID back to its source file.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.geometry import bounds
from swathkit.functions.names import url_name
from swathkit.functions.projections import DEGREES
from swathkit.session import set_utc_timezone
from swathkit.sources.any_geojson import extract_declared_epsg
from swathkit.sources.orbits import extract_links
from swathkit.sources.shapefiles import SHAPEFILE_EXTENSIONS as SHAPEFILE_MEMBERS

REPLY_FILE_GLOB = "*S{A,B,1A,1B}.json"


def path_id(path: Column | str) -> Column:
    """Hash a path to a stable, non-negative ID."""
    return F.shiftrightunsigned(F.xxhash64(path), 1)


def _parent_folder() -> Column:
    return F.regexp_replace("path", r"/[^/]*\z", "").alias("folder")


def read_whole_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read one row per file under ``path`` that matches ``pattern``, with binary ``content`` and text ``body``.

    The other columns come from the file listing, so files excluded by a filter on ``length`` are never opened.
    """
    set_utc_timezone(spark)
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(str(path))
    )
    metadata_cols = (
        "path",
        F.col("_metadata.file_path").alias("uri"),
        "length",
        F.col("modificationTime").alias("modified"),
    )
    body = F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "")
    return files.select(*metadata_cols, "content", body.alias("body"))


def read_file_chunks(
    spark: SparkSession,
    path: str,
    pattern: str,
    separator: str,
    threshold_bytes: int = 0,
) -> DataFrame:
    """Like :func:`read_whole_files`, but with one row per ``text`` chunk between separators, for parallel reads of a file.

    Each row includes its file's ``uri`` and ``length``; only files larger than ``threshold_bytes`` are returned.
    Sorting by ``split`` and then ``serial`` gives the order within a file. ``serial`` is unique, and consecutive
    within a split.
    """
    raw_chunks = spark.read.text(
        str(path), lineSep=separator, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    )
    chunks = raw_chunks.select(*metadata_cols, "value").toDF(
        "uri", "length", "split", "text"
    )
    return chunks.filter(F.col("length") > threshold_bytes).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def search_replies_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Files named like ``query_SA.json`` or ``query_S1B.json`` as ``search_replies``. A folder is one search."""
    return read_whole_files(spark, path, REPLY_FILE_GLOB).select(
        path_id("path").alias("reply_id"),
        path_id(_parent_folder()).alias("search_id"),
        F.concat(F.lit("S"), F.regexp_extract("path", r"([AB])\.json\z", 1)).alias(
            "satellite"
        ),
        F.col("modified").alias("fetched_at"),
        *("body", "path", "uri", "length"),
    )


def extract_inventory_id(path: Column | str) -> Column:
    """The id in a path like ``ID/query.geojson``; null for any other."""
    return F.regexp_extract(path, r"/(-?[0-9]+)/query\.geojson\z", 1).try_cast("bigint")


def inventories_from_files(
    spark: SparkSession, path: str, pattern: str = "*.geojson", boxes: bool = True
) -> DataFrame:
    """Read GeoJSON files as ``inventory_files``, plus ``uri`` and ``length``. Set ``boxes=False`` to omit bounding boxes.

    The output layout of an inventory job is recognised: ``ID/query.geojson`` keeps its ID, its bounding box comes from
    the sibling ``snwe.json``, and the ``ORBIT/DATE.geojson`` footprints are skipped. Other files have no bounding box.
    """
    files = read_whole_files(spark, path, pattern).filter(
        ~F.col("path").rlike(r"/[0-9]+/[-0-9]{10}\.geojson\z")
    )
    inventory_id = F.coalesce(extract_inventory_id("path"), path_id("path")).alias(
        "inventory_id"
    )
    file_cols = F.col("modified").alias("saved_at"), "body", "path", "uri", "length"
    if not boxes:
        return files.select(inventory_id, *file_cols)
    shape_expr = (
        "array(from_json(body, 'coordinates array<array<array<double>>>').coordinates)"
    )
    sibling_glob = re.sub(r"query\.geojson\Z", "*.*json", str(path))
    bboxes = read_whole_files(spark, sibling_glob, "snwe.json").select(
        _parent_folder(), bounds(shape_expr).alias("box")
    )
    return (
        files.select("*", _parent_folder())
        .join(bboxes, "folder", "left")
        .select(inventory_id, "box.*", *file_cols)
    )


def _read_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shapefile, with its ``path`` and the content of the component files that share its stem."""
    sibling_glob = re.sub(r"\.shp\Z", ".*", str(path))
    components = read_whole_files(
        spark, sibling_glob, f"*.{{{','.join(SHAPEFILE_MEMBERS)}}}"
    )

    def aggregate_component(extension: str) -> Column:
        content = F.col("content" if extension in ("shp", "dbf") else "body")
        return F.max(F.when(F.col("path").endswith(f".{extension}"), content)).alias(
            extension
        )

    main_file = F.regexp_replace("path", r"\.\w+\z", ".shp").alias("main_file")
    shapefiles = components.groupBy(main_file).agg(
        *map(aggregate_component, SHAPEFILE_MEMBERS)
    )
    return shapefiles.filter(F.isnotnull("shp")).withColumnRenamed("main_file", "path")


def regions_from_files(
    spark: SparkSession,
    path: str,
    buffer_deg: float | None = None,
    epsg: int | None = None,
) -> DataFrame:
    """Read KML, GeoJSON, WKT and shapefiles for ``read_any_roi``. ``epsg`` applies to files that declare no CRS."""
    text_files = read_whole_files(spark, path, "*.{kml,geojson,json,wkt}").select(
        "path", "body"
    )
    extension = F.substring_index("path", ".", -1)
    epsg_code = F.coalesce(
        F.when(extension == "kml", DEGREES),
        extract_declared_epsg(F.col("body")),
        F.lit(epsg),
    )
    return text_files.unionByName(
        _read_shapefiles(spark, path), allowMissingColumns=True
    ).select(
        path_id("path").alias("file_id"),
        url_name("path").alias("file_name"),
        F.when(extension == "json", "geojson")
        .otherwise(extension)
        .alias("file_format"),
        epsg_code.alias("epsg"),
        F.lit(buffer_deg).cast("double").alias("buffer_deg"),
        "*",
    )


def read_template_files(spark: SparkSession, path: str) -> DataFrame:
    """Read YAML files as ``pair_templates``."""
    return read_whole_files(spark, path, "*.{yml,yaml}").select(
        path_id("path").alias("template_id"),
        url_name("path").alias("file_name"),
        "body",
        "path",
    )


def orbit_listing_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a headerless text file, or the links of an ``.html`` page, as ``orbit_listing``, numbered from 1."""
    file_df = read_whole_files(spark, path)
    if str(path).endswith((".html", ".htm")):
        links = extract_links(file_df.selectExpr("body AS html"))
        indexed_df = links.select(
            F.col("link_no").alias("index"), url_name("href").alias("file_name")
        )
    else:
        lines = F.split(F.regexp_replace("body", r"\r?\n\z", ""), r"\r?\n")
        indexed_df = file_df.select(F.posexplode(lines).alias("index", "file_name"))
    return indexed_df.select(
        (F.col("index") + 1).cast("bigint").alias("line_no"), "file_name"
    )


def read_orbit_page_files(spark: SparkSession, path: str, page_url: str) -> DataFrame:
    """Read saved copies of the listing page at ``page_url`` as ``orbit_pages``."""
    return read_whole_files(spark, path, "*.{html,htm}").select(
        path_id("path").alias("page_id"),
        F.lit(page_url).alias("page_url"),
        F.col("modified").alias("fetched_at"),
        F.col("body").alias("html"),
        "path",
    )
