"""Reference readers that parse the input tables in plain Python to cross-check the Spark readers."""

import json
import math
import re
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import yaml

from swathkit.plans.sql import prepend_views
from tests.support.compare import run_sql
from tests.support.rows import read_rows


def select(data_dir: str, query: str) -> list[SimpleNamespace]:
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(data_dir, prepend_views(query)).to_pylist()
    ]


def parse_footprint_wkt(wkt: str) -> list:
    return [
        [[[float(n) for n in xy.split()] for xy in ring.split(",")]]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def _parse_kml_features(body: str) -> list[tuple]:
    def parse_rings(element) -> list:
        raw_rings = (
            node.firstChild.data.split()
            for node in element.getElementsByTagName("coordinates")
        )
        return [
            [[float(n) for n in xy.split(",")] for xy in positions]
            for positions in raw_rings
        ]

    features = []
    for placemark in minidom.parseString(body).getElementsByTagName("Placemark"):
        children = {child.nodeName: child for child in placemark.childNodes}
        (geom_type,) = children.keys() & {
            "Point",
            "LineString",
            "Polygon",
            "MultiGeometry",
        }
        parts = placemark.getElementsByTagName("Polygon") or [placemark]
        name = children["name"].firstChild.data if "name" in children else None
        features.append(
            (
                name,
                geom_type.replace("Geometry", "Polygon"),
                [parse_rings(part) for part in parts],
            )
        )
    return features


def _parse_geojson_features(body: str) -> list[tuple]:
    features = []
    for feature in json.loads(body)["features"]:
        geom_type = feature["geometry"]["type"]
        geometry = feature["geometry"]["coordinates"]
        for _ in range(
            ["MultiPolygon", "Polygon", "LineString", "Point"].index(geom_type)
        ):
            geometry = [geometry]
        features.append(
            ((feature["properties"] or {}).get("name"), geom_type, geometry)
        )
    return features


def _to_degrees(xy: list, epsg: int) -> list:
    if epsg == 4326:
        return xy[:2]
    return [
        math.degrees(xy[0] / 6378137),
        math.degrees(2 * math.atan(math.exp(xy[1] / 6378137))) - 90,
    ]


def load_region_files(data_dir: str) -> list[SimpleNamespace]:
    """Load the region files, with ``features`` as (name, type, geometry in degrees) tuples, or None if unreadable."""
    files = []
    for row in read_rows(data_dir, "roi_files"):
        try:
            raw_features = {
                "kml": _parse_kml_features,
                "geojson": _parse_geojson_features,
            }[row["file_format"]](row["body"] or "")
            features = [
                (
                    name,
                    geom_type,
                    [
                        [
                            [_to_degrees(xy, row["epsg"]) for xy in ring]
                            for ring in rings
                        ]
                        for rings in geometry
                    ],
                )
                for name, geom_type, geometry in raw_features
            ]
        except (ExpatError, json.JSONDecodeError):
            features = None
        files.append(
            SimpleNamespace(
                **row, features=features if row["epsg"] in (4326, 3857) else None
            )
        )
    return files


def links(html: str | None) -> list[str]:
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            hrefs.extend(
                [
                    value or ""
                    for name, value in attributes
                    if (tag, name) == ("a", "href")
                ][:1]
            )

    LinkParser().feed(html or "")
    return hrefs


def load_templates(data_dir: str) -> dict:
    """Return each valid template's settings by ID. The None key holds the defaults for pairs without a template."""
    parsed = {
        row["template_id"]: yaml.safe_load(row["body"] or "{}")
        for row in read_rows(data_dir, "pair_templates")
    }
    settings = {
        template_id: config["topsinsar"]
        for template_id, config in parsed.items()
        if "topsinsar" in config
    }
    return {None: {"sensorname": "SENTINEL1"}, **settings}
