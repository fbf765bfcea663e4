"""Search a catalog of radar scenes, prepare image pairs, and publish their products.

The inventory, plot and prepare-pair commands process a single region or pair. All others run a plan over full tables.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swathkit.functions.colors import ColorOptions
from swathkit.functions.geometry import BBOX_FIELDS
from swathkit.functions.names import ASCENDING, DESCENDING
from swathkit.operators import orbits, pairs
from swathkit.operators.catalog import get_latest_versions_where
from swathkit.operators.regions import roi_bounds
from swathkit.operators.search import DEFAULT_BEAM, EXPORT_FORMATS, Search
from swathkit.plans.inventory import build_inventories
from swathkit.plans.pairs import prepare_pairs
from swathkit.plans.plots import draw_figures, get_searched_regions
from swathkit.plans.registry import PLANS
from swathkit.session import build_session
from swathkit.sinks.scene_index import SceneIndex
from swathkit.sinks.tables import write_and_read_back
from swathkit.sources import files
from swathkit.sources.inventories import load_inventories
from swathkit.sources.records import accepted
from swathkit.sources.regions import read_any_roi
from swathkit.sources.tables import SCHEMAS, read_table
from swathkit.sources.templates import read_templates

_BBOX_ARG_KWARGS = {"nargs": 4, "type": float, "metavar": ("S", "N", "W", "E")}
# CLI options that are forwarded to any plan with a parameter of the same name.
_PLAN_OPTIONS = {
    "files": "read this file, folder or glob pattern in place of the table of raw documents",
    "base_url": "where the precise-orbit files can be downloaded",
    "orbit_listing": "a text file of precise-orbit names, or a saved .html page that links to them",
    "index": "search this scene index, as index_catalog keeps it, in place of the table of scenes",
}
_NUMERIC_OPTIONS = {
    "buffer_deg": "degrees to add around each region (default: none)",
    "half_wavelength_mm": "the change in range that one cycle of phase stands for",
}


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_table_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.createDataFrame(
        [[row.get(column) for column in schema.names] for row in rows], schema
    )


def _raise_if_rejected(spark: SparkSession, rejects_path: str) -> None:
    if rejected_row := spark.read.parquet(rejects_path).first():
        raise ValueError(f"The request was rejected: {rejected_row.reject_reason}.")


def _build_search(bounds: Sequence[float], args: argparse.Namespace) -> Search:
    filters = {
        name: getattr(args, name)
        for name in ("relative_orbit", "flight_direction", "beam_mode")
    }
    return Search(*bounds, start=args.start_time, stop=args.stop_time, **filters)


def _build_color_options(args: argparse.Namespace) -> ColorOptions:
    limits = {}
    for name, low, high in args.limits:
        batch_id, _, ramp = name.rpartition("/")
        limits[(int(batch_id), ramp) if batch_id else ramp] = float(low), float(high)
    return ColorOptions(limits, args.stops, args.wrap_rate)


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    bounds = args.bounds
    if args.region:
        region = roi_bounds(
            read_any_roi(files.regions_from_files(spark, args.region, args.buffer))
        ).first()
        if not (bounds := region and region.box):
            raise ValueError(
                f"{args.region} gives no region: {region.status if region else 'no vector file'}."
            )
    rois_df = _create_table_df(
        spark, "rois", {**vars(args), **dict(zip(BBOX_FIELDS, bounds)), "roi_id": 1}
    )
    if args.index:
        scenes_df = SceneIndex(spark, args.index).candidates(
            _build_search(bounds, args)
        )
    else:
        scenes_df = get_latest_versions_where(
            read_table(spark, args.input, "scenes"),
            _build_search(bounds, args).scan_filter(),
        )
    summary_df = build_inventories(rois_df, scenes_df, args.output)
    _raise_if_rejected(spark, f"{args.output}/rejected_rois")
    return summary_df.orderBy(F.desc("relative_orbit"))


def _load_single_inventory(spark: SparkSession, path: str) -> DataFrame:
    if files.inventories_from_files(spark, path, "*", boxes=False).count() != 1:
        raise ValueError(f"{path} must be one inventory file.")
    return load_inventories(spark, path, "*").withColumn("inventory_id", F.lit(1))


def _run_plot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    features_df = accepted(_load_single_inventory(spark, args.inventory))
    if args.region:
        regions_df = read_any_roi(files.regions_from_files(spark, args.region))
    else:
        regions_df = get_searched_regions(
            files.inventories_from_files(spark, args.inventory, "*")
        )
    return draw_figures(
        features_df, regions_df.withColumn("inventory_id", F.lit(1)), args.output
    )


def _run_prepare_pair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    templates_df = _create_table_df(spark, "pair_templates")
    listing_df = _create_table_df(spark, "orbit_listing")
    if args.template:
        templates_df = files.read_template_files(spark, args.template).withColumn(
            "template_id", F.lit(1)
        )
    if args.orbit_listing:
        listing_df = files.orbit_listing_from_file(spark, args.orbit_listing)
    ids = {"pair_id": 1, "inventory_id": 1, "template_id": 1 if args.template else None}
    request_df = pairs.validate_requests(
        _create_table_df(spark, "pair_requests", {**vars(args), **ids})
    )
    passes_df = pairs.index_passes(_load_single_inventory(spark, args.inventory))
    resolved_df = pairs.resolve_pairs(
        request_df, passes_df, orbits.orbit_index(listing_df), args.base_url
    )
    prepared_df = prepare_pairs(
        resolved_df, pairs.index_templates(read_templates(templates_df)), args.output
    )
    _raise_if_rejected(spark, f"{args.output}/rejected_requests")
    return prepared_df


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    plan = PLANS[args.command]
    option_values = {
        name: getattr(args, name, None) for name in _PLAN_OPTIONS | _NUMERIC_OPTIONS
    }
    plan_kwargs = {
        name: value for name, value in option_values.items() if value is not None
    }
    if "bounds" in args:
        plan_kwargs["wanted"] = _build_search(args.bounds, args)
    if "limits" in args:
        plan_kwargs["colors"] = _build_color_options(args)
    if "output_dir" in inspect.signature(plan).parameters:
        plan_kwargs["output_dir"] = args.output
    return write_and_read_back(
        plan(spark, args.input, **plan_kwargs), args.output, "result"
    )


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--orbit", dest="relative_orbit", type=int, help="only this relative orbit"
    )
    parser.add_argument(
        "--start",
        dest="start_time",
        type=_parse_utc_time,
        help="earliest acquisition time (ISO, UTC)",
    )
    parser.add_argument(
        "--stop",
        dest="stop_time",
        type=_parse_utc_time,
        help="latest acquisition time (ISO, UTC)",
    )
    parser.add_argument(
        "--direction", dest="flight_direction", choices=(ASCENDING, DESCENDING)
    )
    parser.add_argument(
        "--beam",
        dest="beam_mode",
        default=DEFAULT_BEAM,
        help="beam mode (default: %(default)s)",
    )


def _add_color_arguments(parser: argparse.ArgumentParser) -> None:
    help_text = "the ends of the scale of amplitude, coherence or phase; BATCH_ID/RAMP where batches have their own"
    parser.add_argument(
        "--limits",
        nargs=3,
        action="append",
        default=[],
        metavar=("RAMP", "LOW", "HIGH"),
        help=help_text,
    )
    parser.add_argument(
        "--stops",
        type=int,
        default=ColorOptions.n_stops,
        help="lines in a colour table",
    )
    parser.add_argument(
        "--wrap-rate",
        type=float,
        default=ColorOptions.wrap_rate,
        help="radians per cycle of colours",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="swathkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, description: str, reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(run=handler)
        if reads_tables:
            command.add_argument(
                "--input",
                default=".",
                help="the folder of the input tables (default: this one)",
            )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return command

    command = add_command(
        "inventory",
        _run_inventory,
        "Search the catalog for one region and save its inventory.",
    )
    region_group = command.add_mutually_exclusive_group(required=True)
    region_group.add_argument("--bounds", **_BBOX_ARG_KWARGS, help="the box to search")
    region_group.add_argument(
        "--region",
        help="a KML, GeoJSON, WKT or shapefile whose first feature gives the box",
    )
    command.add_argument("--buffer", type=float, help="degrees to add around --region")
    command.add_argument("--index", help=_PLAN_OPTIONS["index"])
    _add_filter_arguments(command)
    command.add_argument(
        "--footprints",
        dest="want_footprints",
        action="store_true",
        help="also save frames by date",
    )
    command.add_argument(
        "--export",
        dest="export_formats",
        nargs="+",
        choices=EXPORT_FORMATS,
        help="further formats",
    )

    command = add_command(
        "plot",
        _run_plot,
        "Draw the map and the timeline of one inventory.",
        reads_tables=False,
    )
    command.add_argument("--inventory", required=True, help="a saved query.geojson")
    command.add_argument("--region", help="a vector file to draw on the map")

    command = add_command(
        "prepare-pair",
        _run_prepare_pair,
        "Write one pair's settings and download list.",
        reads_tables=False,
    )
    command.add_argument("--inventory", required=True, help="a saved query.geojson")
    command.add_argument(
        "--orbit", dest="relative_orbit", required=True, help="the relative orbit"
    )
    command.add_argument(
        "--reference",
        dest="reference_date",
        required=True,
        help="a date such as 20180706",
    )
    command.add_argument(
        "--secondary", dest="secondary_date", required=True, help="the other date"
    )
    command.add_argument("--template", help="a YAML file of settings")
    command.add_argument(
        "--orbit-listing",
        help="a text file of precise-orbit names (default: use header orbits)",
    )
    command.add_argument(
        "--base-url", default=orbits.ORBIT_BASE_URL, help=_PLAN_OPTIONS["base_url"]
    )
    command.add_argument(
        "--swaths",
        nargs="+",
        type=int,
        choices=pairs.SWATHS,
        help="the subswaths to process",
    )
    command.add_argument("--dem", help="the elevation model's file")
    command.add_argument("--roi", **_BBOX_ARG_KWARGS, help="the box to process")
    command.add_argument("--gbox", **_BBOX_ARG_KWARGS, help="the box to geocode")
    command.add_argument("--alooks", type=int, help="looks in azimuth")
    command.add_argument("--rlooks", type=int, help="looks in range")
    command.add_argument(
        "--filtstrength", type=float, help="the strength of the phase filter"
    )

    for name, plan in PLANS.items():
        command, parameters = (
            add_command(name, _run_plan, inspect.getdoc(plan)),
            inspect.signature(plan).parameters,
        )
        for option_help, value_type in (
            (_PLAN_OPTIONS, str),
            (_NUMERIC_OPTIONS, float),
        ):
            for option in sorted(option_help.keys() & parameters.keys()):
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=value_type,
                    help=option_help[option],
                )
        if "wanted" in parameters:
            command.add_argument(
                "--bounds", **_BBOX_ARG_KWARGS, required=True, help="the box to search"
            )
            _add_filter_arguments(command)
        if "colors" in parameters:
            _add_color_arguments(command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("swathkit").setLevel(logging.INFO)
    try:
        spark = build_session(
            f"swathkit {args.command}",
            settings=dict(item.split("=", 1) for item in args.conf),
        )
        args.run(spark, args).show(truncate=70)
    except (ValueError, FileExistsError) as error:
        print(f"swathkit: {error}", file=sys.stderr)
        return 1
    return 0
