"""Fuzz the input tables with synthetic edge-case values. Keys stay unique and non-null."""

import random
from pathlib import Path

from swathkit.sources.tables import SCHEMAS
from tests.support.rows import read_rows

NAN, INF = float("nan"), float("inf")
_BOUND_EDGE_CASES = dict.fromkeys(
    ["south", "north", "west", "east"], [None, NAN, INF, -INF, 0.0]
)
_ORBIT_EDGE_CASES = [None, "", "0", "007", "999", "1000", "7 "]
_DATE_EDGE_CASES = [None, "", "20190229", "2019-03/01", "2019-3-1", "1999/12/31"]
_BOX_EDGE_CASES = [
    None,
    [],
    [1.0],
    [0.0001, 1e-7, -0.0, 12345678.0],
    [1.0, 2.0, None, 4.0],
    [1.0, 2.0, NAN, 4.0],
]

# Edge-case values to inject into each fuzzed column, in addition to values sampled from other rows.
_EDGE_CASE_VALUES = {
    "scenes": {
        "granule_name": [
            "",
            "S1A",
            "S1A_IW_SLC__1SDV_20190230T000000",
            "s1c_iw_slc__1sdv_20190301_ö",
        ],
        "download_url": [None, "", "no-slash", "ends/"],
        "relative_orbit": _ORBIT_EDGE_CASES,
        "scene_date": [
            None,
            "2019-02-29 00:00:00",
            "2019-03-01 24:00:00",
            "2019-03-01 00:00:00",
        ],
        "footprint": [None, "", "POLYGON((-180 -1,-170 -1,-170 5,-180 5,-180 -1))"],
        "frame_number": [None, -3, 0, 900],
        "baseline_perp": [None, NAN, INF],
        "size_bytes": [None, 0, -1],
        **dict.fromkeys(
            [
                "file_name",
                "platform",
                "flight_direction",
                "processing_level",
                "beam_mode",
            ],
            [None, ""],
        ),
    },
    "search_replies": {
        "search_id": [],
        "satellite": ["sa"],
        "fetched_at": [],
        "body": [None, "", "[[null, 1]]"],
    },
    "inventory_files": {**_BOUND_EDGE_CASES, "body": [None, "", "{}"]},
    "rois": {
        **_BOUND_EDGE_CASES,
        **dict.fromkeys(
            ["relative_orbit", "start_time", "stop_time", "want_footprints"], [None]
        ),
        **dict.fromkeys(["flight_direction", "beam_mode"], [None, ""]),
        "export_formats": [None, [], [None, "csv", "CSV", "csv"]],
    },
    "roi_files": {"epsg": [None, 0], "buffer_deg": [None, -0.0, 3.0]},
    "pair_requests": {
        **dict.fromkeys(["batch_id", "inventory_id"], [-1]),
        "template_id": [None, -1],
        "relative_orbit": _ORBIT_EDGE_CASES,
        **dict.fromkeys(["reference_date", "secondary_date"], _DATE_EDGE_CASES),
        "swaths": [None, [], [3, 3], [0], [None]],
        "dem": [None, "", "None", "<a & 'b'>"],
        **dict.fromkeys(["roi", "gbox"], _BOX_EDGE_CASES),
        **dict.fromkeys(["alooks", "rlooks"], [None, 0, -2]),
        "filtstrength": [None, 0.0, -0.0, 1e-5],
        "submitted_at": [],
    },
    "product_lines": {
        "pair_id": [-1],
        "file_name": [""],
        "row_no": [63, 64],
        "west": [],
        "samples": [None, [], [None, NAN, INF, -INF, -0.0, -1e-30, 0.5, 0.25]],
    },
    "mirror_objects": {"size_bytes": [0, -1]},
    "orbit_listing": {"file_name": [None, "", "S1A" + "x" * 39 + "20190228"]},
    "orbit_pages": {"fetched_at": [], "html": [None, ""]},
    "pair_templates": {
        "body": [
            None,
            "topsinsar: {}",
            "topsinsar:\n  secondary:\n    polarization: None",
        ]
    },
}
# Rows that share these key columns must be exact duplicates.
_DUPLICATE_KEYS = {
    "scenes": ("granule_name", "processing_date"),
    "product_lines": ("pair_id", "file_name", "row_no"),
}


def fuzz_tables(input_dir: Path, fraction: float = 0.04) -> dict[str, list[dict]]:
    """Return the rows of every table, replacing roughly ``fraction`` of the values in each fuzzed column."""
    rng = random.Random(9)
    tables = {name: read_rows(input_dir, name) for name in SCHEMAS}
    for name, columns in _EDGE_CASE_VALUES.items():
        for column, edge_cases in columns.items():
            for row in rng.sample(tables[name], 1 + int(fraction * len(tables[name]))):
                sampled_value = rng.choice(tables[name])[column]
                row[column] = (
                    rng.choice(edge_cases)
                    if edge_cases and rng.random() < 0.5
                    else sampled_value
                )
    for name, keys in _DUPLICATE_KEYS.items():
        first_row_by_key = {}
        tables[name] = [
            first_row_by_key.setdefault(tuple(map(row.get, keys)), row)
            for row in tables[name]
        ]
    return tables
