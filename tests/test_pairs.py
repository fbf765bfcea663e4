"""Tests for pair and batch preparation."""

from copy import deepcopy
from xml.etree import ElementTree

import pytest

from swathkit.operators.manifests import OVERRIDES, SETTING_TYPES
from swathkit.plans import pairs
from tests.support import plain_readers, plane
from tests.support.compare import assert_same_rows, group_by, run_plan_sql, to_tuples
from tests.support.plain_readers import select
from tests.support.rows import (
    PHASE,
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    inventory,
    make_orbit_listing,
    orbit_file,
    read_rows,
    make_record,
    request,
    make_scene,
    template,
)

ROLES = ("reference", "secondary")


@pytest.fixture(scope="module")
def requests(data_dir) -> list:
    """Return all requests with ``scenes`` and ``settings`` attached; each is None if its source is unreadable."""
    urls_by_pass = {
        (p.inventory_id, p.relative_orbit, p.acq_date): p.urls
        for p in select(data_dir, "FROM inventory_passes")
    }
    readable_ids = {
        row.inventory_id
        for row in select(data_dir, "SELECT inventory_id FROM readable_inventories")
    }
    templates = plain_readers.load_templates(data_dir)
    rows = select(data_dir, "FROM checked_requests")
    for row in rows:
        urls = [
            urls_by_pass.get((row.inventory_id, row.relative_orbit, day), [])
            for day in row.days
        ]
        row.scenes = (
            [[url.split("/")[-1] for url in role_urls] for role_urls in urls]
            if row.inventory_id in readable_ids
            else None
        )
        row.overrides = {
            name: getattr(row, column)
            for name, column in OVERRIDES.items()
            if getattr(row, column)
        }
        row.settings = (
            deepcopy(templates[row.template_id]) | row.overrides
            if row.template_id in templates
            else None
        )
        row.is_ready = (
            not row.fault and row.scenes is not None and row.settings is not None
        )
        row.folder = row.is_ready and "int-{:%Y%m%d}-{:%Y%m%d}".format(*row.days)
    return rows


def test_audit_matches_reference_implementation(spark, data_dir, requests):
    def get_expected_status(row) -> str:
        checks = {
            "same_date": row.days[0] != row.days[1],
            "no_inventory": row.scenes,
            "no_template": row.settings is not None,
        }
        checks |= {
            f"no_{role}_scene": names for role, names in zip(ROLES, row.scenes or [])
        }
        return row.fault or next(
            (name for name, passed in checks.items() if not passed), "ok"
        )

    expected = [
        (
            row.pair_id,
            get_expected_status(row),
            (row.days[1] - row.days[0]).days if all(row.days) else None,
        )
        for row in requests
    ]
    assert_same_rows(pairs.pair_request_audit(spark, data_dir), expected)


def test_settings_match_template_merged_with_overrides(spark, data_dir, requests):
    expected = []
    for row in requests:
        if not row.fault and row.settings is not None:
            raw_settings = {
                **row.settings,
                "polarization": row.settings.get("reference", {}).get("polarization"),
            }
            resolved_settings = {
                name: value for name, value in raw_settings.items() if value != "None"
            } | row.overrides
            expected.append(
                (
                    row.pair_id,
                    *map(resolved_settings.get, [*SETTING_TYPES, "polarization"]),
                )
            )
    assert_same_rows(pairs.pair_settings(spark, data_dir), expected)


def read_component_properties(file) -> dict[str, list[tuple[str, str]]]:
    root = ElementTree.parse(file).getroot()
    assert (root.tag, [child.get("name") for child in root]) == (
        "topsApp",
        ["topsinsar"],
    )
    return {
        component.get("name"): [
            (prop.get("name"), prop.text or "")
            for prop in component.findall("property")
        ]
        for component in root.iter("component")
    }


def test_settings_xml_contains_returned_properties_in_template_order(
    spark, data_dir, requests, out
):
    actual_df = pairs.pair_settings_xml(spark, data_dir, out)
    expected = []
    for row in (row for row in requests if row.is_ready):
        components = {
            "topsinsar": {
                name: value for name, value in row.settings.items() if name not in ROLES
            }
        }
        for role, names in zip(ROLES, row.scenes):
            components[role] = row.settings.get(role, {}) | {
                "safe": names,
                "output directory": f"{role}dir",
            }
        expected_properties = {
            component: [(name, str(value)) for name, value in settings.items()]
            for component, settings in components.items()
        }
        assert (
            read_component_properties(
                out / f"pairs/{row.pair_id}/{row.folder}/topsApp.xml"
            )
            == expected_properties
        )
        expected += [
            (row.pair_id, component, *prop)
            for component, properties in expected_properties.items()
            for prop in properties
        ]
    assert_same_rows(actual_df, expected)


def test_preparation_matches_download_lists_and_settings(
    spark, data_dir, requests, out
):
    actual_df = pairs.pair_preparation_job(spark, data_dir, out)
    expected = []
    download_lists = {
        pair_id: rest
        for pair_id, *rest in to_tuples(run_plan_sql(data_dir, "pair_download_lists"))
    }
    for row in (row for row in requests if row.is_ready):
        links, n_urls, use_precise = download_lists[row.pair_id]
        assert (
            out / f"pairs/{row.pair_id}/{row.folder}/download-links.txt"
        ).read_text() == links
        orbit_files = [
            link.split("/")[-1]
            for link in links.splitlines()[sum(map(len, row.scenes)) :]
        ]
        looks = map(row.settings.get, ("azimuthlooks", "rangelooks"))
        expected.append(
            (
                row.pair_id,
                row.folder,
                *row.scenes,
                *[*orbit_files, None, None][:2],
                use_precise,
                n_urls,
                *looks,
            )
        )
    assert_same_rows(actual_df, expected)
    assert len(list(out.glob("pairs/*/*/topsApp.xml"))) == len(expected)
    assert {row["pair_id"] for row in read_rows(out, "rejected_requests")} == {
        r.pair_id for r in requests if not r.is_ready
    }
    assert {row["pair_id"] for row in read_rows(out, "header_orbit_pairs")} == {
        row[0] for row in expected if not row[6]
    }


TWO_DATE_INVENTORY = inventory(
    1,
    make_feature_collection(
        feature(make_record("early")),
        feature(make_record("late", "2020-01-14 03:04:05")),
    ),
)


def test_audit_reports_first_failed_check_for_edge_case_requests(spark, tables):
    # These malformed templates are synthetic.
    malformed_templates = [
        None,
        "",
        "topsinsar: [",
        "- topsinsar",
        "topsinsar",
        "other:\n  a: 1",
        "topsinsar: !!python/name:os.system ''",
    ]
    cases = [
        (
            "ok",
            {
                "swaths": [],
                "roi": [],
                "gbox": [4.0, 3.0, 2.0, 1.0],
                "relative_orbit": "007",
            },
        ),
        ("bad_orbit", {"relative_orbit": None, "reference_date": None}),
        ("bad_date", {"secondary_date": "2020-02-30", "swaths": [4]}),
        *(("bad_option", {"swaths": swaths}) for swaths in ([0], [1, None])),
        *(
            ("bad_option", {"roi": bbox})
            for bbox in ([1.0], [1.0, 2.0, 3.0, None], [1.0, 2.0, 3.0, float("nan")])
        ),
        ("same_date", {"secondary_date": "2020/01/14", "inventory_id": 9}),
        *(("no_inventory", {"inventory_id": key, "template_id": 99}) for key in (2, 9)),
        *(
            ("no_template", {"template_id": key, "relative_orbit": "8"})
            for key in range(len(malformed_templates) + 1)
        ),
        ("no_reference_scene", {"inventory_id": 3}),
        ("no_secondary_scene", {"secondary_date": "20200103"}),
    ]
    input_dir = tables(
        pair_requests=[
            request(n, **overrides) for n, (_, overrides) in enumerate(cases)
        ],
        inventory_files=[
            TWO_DATE_INVENTORY,
            inventory(2, None),
            inventory(3, make_feature_collection()),
        ],
        pair_templates=[template(*args) for args in enumerate(malformed_templates)],
    )
    assert [
        row[1] for row in sorted(to_tuples(pairs.pair_request_audit(spark, input_dir)))
    ] == [status for status, _ in cases]


def test_secondary_orbit_is_listed_only_if_reference_orbit_exists(spark, tables, out):
    orbit_listing = make_orbit_listing(
        None,
        orbit_file("2020-01-14", created="20210909T000000"),
        orbit_file("2020-01-14"),
    )
    requests = [
        request(1),
        request(2, "20200102", "20200114"),
        request(3, relative_orbit="8"),
    ]
    pairs.pair_download_lists(
        spark,
        tables(
            pair_requests=requests,
            inventory_files=[TWO_DATE_INVENTORY],
            orbit_listing=orbit_listing,
        ),
        out,
    )
    download_lists = [
        [link.split("/")[-1] for link in file.read_text().splitlines()]
        for file in sorted(out.rglob("*.txt"))
    ]
    early_zip = f"{make_granule_name('early')}.zip"
    late_zip = f"{make_granule_name('late', '2020-01-14 03:04:05')}.zip"
    assert download_lists == [
        [late_zip, early_zip, orbit_listing[1]["file_name"]],
        [early_zip, late_zip],
        [],
    ]


def brute_force_networks(data_dir: str) -> list[tuple]:
    expected = []
    valid_requests = select(data_dir, "SELECT batch_id, days FROM valid_requests")
    for batch_id, rows in group_by(valid_requests, lambda row: row.batch_id).items():
        components = plane.components(
            {day for row in rows for day in row.days}, [row.days for row in rows]
        )
        roots = [root for root, _ in components.values()]
        expected += [
            (batch_id, day, root, roots.count(root), hops, len(set(roots)))
            for day, (root, hops) in components.items()
        ]
    return expected
