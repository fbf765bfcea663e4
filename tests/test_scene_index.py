"""Tests for the catalog's spatial index: how much a search scans, and that results match a raw table search."""

import random
import re
import shlex

import pytest

from swathkit import cli
from swathkit.functions.geometry import bbox_from_columns
from swathkit.operators.search import Search, search_catalog
from swathkit.plans import search
from swathkit.sources.tables import read_table
from tests.support.rows import (
    utc_datetime,
    read_rows,
    make_rectangle,
    make_roi,
    make_scene,
    to_wkt,
)

DEFAULT_SEARCH = Search(0.25, 0.75, 0.25, 0.75)


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free DataFrame and return the number of rows output by its scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_cli_searches_index_without_raw_catalog(spark, tables, tmp_path, out):
    def run_cli(command: str) -> int:
        return cli.main(shlex.split(command))

    scenes = [make_scene("a"), make_scene("b", relative_orbit="008")]
    assert (
        run_cli(f"index_catalog --input {tables(scenes=scenes)} --output {tmp_path}")
        == 0
    )
    path_args = f"--input {tables(rois=[make_roi(1)])} --index {tmp_path}/scene_index --output {out}"
    assert run_cli(f"search_catalog {path_args} --bounds 0 1 0 1 --orbit 8") == 0
    assert [row["granule_name"] for row in read_rows(out, "result")] == [
        scenes[1]["granule_name"]
    ]
    assert run_cli(f"inventory {path_args} --bounds 0 1 0 1") == 0
    assert (
        len((out / "inventories/1/inventory_summary.csv").read_text().splitlines()) == 3
    )
