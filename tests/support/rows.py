"""Builders for small test input tables. All names, URLs and values are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swathkit.sources.tables import SCHEMAS

SQUARE = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
PHASE = "unwrapped-phase-cog.tif"
COHERENCE = "coherence-cog.tif"
AMPLITUDE = "amplitude-cog.tif"


def utc_datetime(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(directory: Path, rows_by_table: dict[str, list[dict]]) -> str:
    directory.mkdir(parents=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(
                name,
                rows_by_table.get(
                    name, make_color_ramps() if name == "color_ramps" else []
                ),
            ),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_rows(directory: str | Path, table_name: str) -> list[dict]:
    """Read the rows of an input table or a job's output table."""
    return pq.read_table(
        Path(directory)
        / (f"{table_name}.parquet" if table_name in SCHEMAS else table_name)
    ).to_pylist()


def make_rectangle(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def to_wkt(*shells: list) -> str:
    polygons = [
        "((" + ", ".join(f"{x} {y}" for x, y in shell) + "))" for shell in shells
    ]
    return (
        f"POLYGON{polygons[0]}"
        if len(shells) == 1
        else f"MULTIPOLYGON({','.join(polygons)})"
    )


def make_granule_name(
    suffix: object, time: str = "2020-01-02 03:04:05", satellite: str = "S1A"
) -> str:
    return f"{satellite}_IW_SLC__1SDV_{time[:10].replace('-', '')}T{time[11:].replace(':', '')}_{suffix}"


def make_scene(
    suffix: object, time: str = "2020-01-02 03:04:05", satellite: str = "S1A", **changes
) -> dict:
    name = make_granule_name(suffix, time, satellite)
    return {
        "granule_name": name,
        "file_name": f"{name}.zip",
        "download_url": f"https://pool.example/{name}.zip",
        "platform": f"Sentinel-1{satellite[-1]}",
        "flight_direction": "ASCENDING",
        "relative_orbit": "7",
        "scene_date": time,
        "footprint": to_wkt(SQUARE),
        "processing_level": "SLC",
        "beam_mode": "IW",
        "polarization": "VV",
        "frame_number": 1,
        "baseline_perp": 0.0,
        "size_bytes": 1000,
        "processing_date": utc_datetime("2021-01-01"),
    } | changes


def make_roi(
    roi_id: int, south=0.25, north=0.75, west=0.25, east=0.75, **changes
) -> dict:
    return {
        "roi_id": roi_id,
        "south": south,
        "north": north,
        "west": west,
        "east": east,
    } | changes


def make_record(
    suffix: object, time: str = "2020-01-02 03:04:05", satellite: str = "S1A", **changes
) -> dict:
    scene = make_scene(suffix, time, satellite)
    return {
        "granuleName": scene["granule_name"],
        "downloadUrl": scene["download_url"],
        "platform": scene["platform"],
        "flightDirection": "ASCENDING",
        "relativeOrbit": "7",
        "sceneDate": time,
        "processingDate": "2021-01-01 00:00:00",
        "stringFootprint": scene["footprint"],
    } | changes


def make_reply(
    reply_id: int,
    body: list | str | None,
    satellite="SA",
    search_id=1,
    fetched="2021-06-01",
) -> dict:
    payload = json.dumps([body]) if isinstance(body, list) else body
    return {
        "reply_id": reply_id,
        "search_id": search_id,
        "satellite": satellite,
        "fetched_at": utc_datetime(fetched),
        "body": payload,
    }


def feature(
    properties: dict | None, coordinates: list | None = None, kind: str = "Polygon"
) -> dict:
    geometry = {
        "type": kind,
        "coordinates": [SQUARE] if coordinates is None else coordinates,
    }
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features: dict | None) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def inventory(inventory_id: int, body: str | None, **changes) -> dict:
    bbox = {"south": 0.25, "north": 0.75, "west": 0.25, "east": 0.75}
    return {
        "inventory_id": inventory_id,
        **bbox,
        "saved_at": utc_datetime("2021-06-01"),
        "body": body,
    } | changes


def make_region_file(
    file_id: int, body: str | None, file_format="geojson", epsg=4326, buffer_deg=None
) -> dict:
    metadata = {
        "file_name": f"region.{file_format}",
        "file_format": file_format,
        "epsg": epsg,
    }
    return {"file_id": file_id, **metadata, "buffer_deg": buffer_deg, "body": body}


def request(
    pair_id: int,
    reference: object = "20200114",
    secondary: object = "20200102",
    **changes,
) -> dict:
    return {
        "pair_id": pair_id,
        "batch_id": 1,
        "inventory_id": 1,
        "relative_orbit": "7",
        "reference_date": reference and str(reference),
        "secondary_date": secondary and str(secondary),
        "submitted_at": utc_datetime("2021-07-01"),
    } | changes


def template(template_id: int, body: str | None) -> dict:
    return {"template_id": template_id, "file_name": "template.yml", "body": body}


def orbit_file(
    coverage_date: str, satellite: str = "S1A", created: str = "20210301T000000"
) -> str:
    start, stop = (
        date.fromisoformat(coverage_date) + timedelta(days) for days in (-1, 1)
    )
    return f"{satellite}_OPER_AUX_POEORB_OPOD_{created}_V{start:%Y%m%d}T225942_{stop:%Y%m%d}T005942.EOF"


def make_orbit_listing(*file_names: str | None) -> list[dict]:
    return [
        {"line_no": line_no, "file_name": name}
        for line_no, name in enumerate(file_names, start=1)
    ]


def make_product_lines(pair_id: int, file_name: str, lines: list | dict) -> list[dict]:
    indexed_lines = lines.items() if isinstance(lines, dict) else enumerate(lines)
    metadata = {
        "pair_id": pair_id,
        "file_name": file_name,
        "west": 20.0,
        "step_deg": 0.5,
    }
    return [
        {**metadata, "row_no": row_no, "north": 10 - row_no * 0.5, "samples": samples}
        for row_no, samples in indexed_lines
    ]


def make_color_ramps() -> list[dict]:
    """Build color ramps where red encodes the shade index, green is its complement, and blue identifies the ramp."""
    return [
        {
            "ramp": ramp,
            "shade": n,
            "red": (n + 0.5) / 255,
            "green": (255.5 - n) / 255,
            "blue": (blue + 0.5) / 255,
        }
        for blue, ramp in enumerate(("amplitude", "coherence", "phase"), start=1)
        for n in range(256)
    ]
