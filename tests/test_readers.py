"""Raw documents, from tables and from plain files. The broken documents here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from swathkit.plans import orbits, readers
from swathkit.sources.files import read_orbit_page_files
from swathkit.sources.orbits import extract_links
from swathkit.sources.records import accepted
from swathkit.sources.replies import read_search_json
from tests.support import plain_readers, plane
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    SQUARE,
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    inventory,
    orbit_file,
    read_rows,
    make_record,
    make_region_file,
    make_reply,
)


def read_reject_reasons(out, *key_columns: str) -> dict:
    return {
        tuple(row[name] for name in key_columns): row["reject_reason"]
        for row in read_rows(out, "quarantine")
    }


def test_replies_keep_invalid_records_and_quarantine_unreadable_bodies(
    spark, tables, out
):
    valid_body = json.dumps([[make_record("a", relativeOrbit=71)]])
    bodies = [
        valid_body[:-1] + ', "a notice", 3]',
        [
            make_record("b", relativeOrbit="NA"),
            None,
            5,
            make_record("c", stringFootprint="POLYGON EMPTY"),
            make_record("d", browse=3),
        ],
        [],
        *(
            None,
            valid_body[:-1],
            '{"error": "busy"}',
            "[]",
            '["[]"]',
            valid_body.replace('"', "'"),
            valid_body * 2,
        ),
    ]
    input_dir = tables(
        search_replies=[make_reply(n, body) for n, body in enumerate(bodies)]
    )
    result_df = readers.read_search_replies(spark, input_dir, out).select(
        "reply_id", "record_no", "relative_orbit", "is_valid"
    )
    assert sorted(to_tuples(result_df)) == [
        (0, 0, 71, True),
        *((1, n, None, False) for n in range(3)),
        (1, 3, 7, False),
        (1, 4, 7, True),
    ]
    invalid = {
        (1, 0): "bad_orbit",
        (1, 1): "no_name",
        (1, 2): "no_name",
        (1, 3): "bad_footprint",
    }
    assert read_reject_reasons(out, "reply_id", "record_no") == invalid | {
        (n, None): "unreadable" for n in range(3, 10)
    }
    assert valid_body[:-1] in [row["raw"] for row in read_rows(out, "quarantine")]


def test_both_readers_reject_trailing_content_and_accept_same_orbits(
    spark, tables, out
):
    records = [make_record("a"), make_record("b", relativeOrbit=7.0)]
    suffixes = [
        "",
        " \n",
        "}",
        "]",
        "} garbage",
        ',"z":1',
        ",[]",
        ',{"type":"0"}]',
        ',["0"]]',
    ]

    def make_variants(body: str) -> list[str]:
        return [
            body.replace('"platform"', '"twice": 1, "twice": 2, "platform"') + suffix
            for suffix in suffixes
        ]

    input_dir = tables(
        search_replies=[
            make_reply(n, body)
            for n, body in enumerate(make_variants(json.dumps([records])))
        ],
        inventory_files=[
            inventory(n, body)
            for n, body in enumerate(
                make_variants(make_feature_collection(*map(feature, records)))
            )
        ],
    )
    replies_df = (
        readers.read_search_replies(spark, input_dir, out)
        .filter("is_valid")
        .select("reply_id", "record_no")
    )
    inventories_df = readers.read_inventory_files(spark, input_dir, out).select(
        "inventory_id", "feature_no"
    )
    assert (
        sorted(to_tuples(replies_df))
        == sorted(to_tuples(inventories_df))
        == [(0, 0), (1, 0)]
    )


def test_reads_all_records_from_140_mb_reply(spark):
    record_json = F.lit(json.dumps(make_record("a", note="x" * 1_000_000)))
    body = F.concat(
        F.lit("[["),
        F.repeat(F.concat(record_json, F.lit(",")), F.col("id").cast("int")),
        record_json,
        F.lit("]]"),
    )
    assert (
        accepted(
            read_search_json(spark.range(139, 140).select(body.alias("body")))
        ).count()
        == 140
    )


@pytest.fixture(scope="module")
def extreme_members() -> list[tuple[str, str]]:
    """Return key-value pairs that exceed typical JSON parser limits."""
    deep_list = "[" * 20_000 + '"]"' + "]" * 20_000
    deep_object = '{"a":' * 20_000 + "1" + "}" * 20_000
    return [
        *((key, json.dumps("x" * 25_000_000)) for key in ("note", "fileName")),
        *(
            (key, value)
            for key in ("note", "browse")
            for value in (deep_list, deep_object, "9" * 5000)
        ),
        *(("fileName", deep_object), ("k" * 60_000, "true")),
    ]


def test_reads_documents_with_extreme_length_or_nesting_depth(
    spark, tables, extreme_members
):
    def inject_members(body: str) -> list[str]:
        return [
            body.replace('"@": 0', f'"{key}": {value}')
            for key, value in extreme_members
        ]

    records = [{"@": 0} | make_record("a"), make_record("b")]
    replies = inject_members(json.dumps([[*records, 5]]))
    inventories = inject_members(make_feature_collection(*map(feature, records), 5))
    input_dir = tables(
        search_replies=[
            make_reply(n, body)
            for n, body in enumerate([*replies, replies[2][:30_000], replies[3][:-1]])
        ],
        inventory_files=[
            inventory(n, body)
            for n, body in enumerate([*inventories, inventories[3][:-1]])
        ],
    )
    expected = [
        (n, position, make_granule_name(tag))
        for n in range(len(extreme_members))
        for position, tag in enumerate("ab")
    ]
    valid_df = readers.read_search_replies(spark, input_dir).filter("is_valid")
    for result_df in (valid_df, readers.read_inventory_files(spark, input_dir)):
        assert_same_rows(result_df.select(*result_df.columns[:3]), expected)


def test_inventories_number_all_features_but_rank_only_valid_orbits(spark, tables, out):
    body = make_feature_collection(
        feature(make_record("a", relativeOrbit="1", sceneDate="2020-01-02")),
        feature(
            make_record("b", relativeOrbit=120, orbitCode=9),
            [[SQUARE], [[[5, 5], [6, 5], [6, 8], [5, 5]]]],
            "MultiPolygon",
        ),
        feature(make_record("c", relativeOrbit="2"), []),
        feature(make_record("d", relativeOrbit="3"), [0, 0], "Point"),
        {"properties": [], "geometry": "none"},
        5,
        feature(make_record("e", relativeOrbit="040")),
    )
    bodies = [
        body,
        make_feature_collection(),
        body[:-1],
        body[: len(body) // 2],
        None,
        f"[{body}]",
        f"{body} and more",
    ]
    bodies.append('{"type": "Feature", "features": []}')
    input_dir = tables(
        inventory_files=[inventory(n, text) for n, text in enumerate(bodies)]
    )
    result_df = readers.read_inventory_files(spark, input_dir, out).select(
        "feature_no", "relative_orbit", "orbit_code", "north"
    )
    assert sorted(to_tuples(result_df)) == [(1, 120, 1, 8.0), (6, 40, 0, 1.0)]
    invalid = {
        (0, 0): "bad_date",
        (0, 2): "bad_footprint",
        (0, 3): "bad_footprint",
        (0, 4): "no_name",
        (0, 5): "no_name",
    }
    assert read_reject_reasons(out, "inventory_id", "feature_no") == invalid | {
        (n, None): "unreadable" for n in range(2, 8)
    }


def test_region_features_match_reference_parsers(spark, data_dir):
    expected = [
        (
            file.file_id,
            n,
            name,
            geometry_type,
            sum(len(ring) for rings in shape for ring in rings),
        )
        + (sum(len(rings) - 1 for rings in shape), *plane.bounds(shape))
        for file in plain_readers.load_region_files(data_dir)
        for n, (name, geometry_type, shape) in enumerate(file.features or [])
    ]
    assert_same_rows(readers.read_roi_features(spark, data_dir), expected)
    reprojected_df = readers.read_roi_any_projection(spark, data_dir)
    assert reprojected_df.filter(
        "NOT (-90 <= south AND north <= 90 AND -360 < west AND east < 360)"
    ).isEmpty()
    assert_same_rows(
        reprojected_df.filter("origin = 'roi_files'").drop("origin"), expected
    )


def test_placemarks_keep_document_order_across_folders(spark, tables, out):
    def make_placemark(name: str, x: int) -> str:
        return f"<Placemark>{name}<Point><coordinates> {x}, 2,30 </coordinates></Point></Placemark>"

    body = f"""<kml xmlns="urn:any"><Document><name>not a feature</name>
        <Folder><Folder>{make_placemark("<name><![CDATA[<a>]]> &amp; b</name>", 1)}</Folder></Folder>
        <!-- {make_placemark("", 9)} -->{make_placemark("", 2)}
        <Folder>{make_placemark("<name> c </name>", 3)}</Folder></Document></kml>"""
    bodies = [
        (body, 4326),
        (body[:-3], 4326),
        (body, 32610),
        (body, None),
        ("<html/>", 4326),
        ("<kml/>", 4326),
    ]
    input_dir = tables(
        roi_files=[
            make_region_file(n, text, "kml", epsg)
            for n, (text, epsg) in enumerate(bodies)
        ]
    )
    result_df = readers.read_roi_features(spark, input_dir, out).select(
        "feature_no", "feature_name", "west", "south"
    )
    assert sorted(to_tuples(result_df)) == [
        (0, "<a> & b", 1, 2),
        (1, None, 2, 2),
        (2, " c ", 3, 2),
    ]
    assert read_reject_reasons(out, "file_id") == {
        (n,): "unreadable" for n in range(1, 5)
    }


def test_extracted_links_match_reference_html_parser(spark, data_dir):
    pages = read_rows(data_dir, "orbit_pages")
    expected = [
        (page["page_id"], *link)
        for page in pages
        for link in enumerate(plain_readers.links(page["html"]))
    ]
    assert_same_rows(orbits.extract_orbit_links(spark, data_dir), expected)


def test_link_extraction_handles_irregular_html(spark, tables):
    html = """<A HREF = 'one'><a title="x > y href=no" data-href=no hreflang=no href=two/ ><a name=top><abbr href="no">
        <img alt='<a href="no">'><!-- <a href="no"> --><SCRIPT>"<a href='no'>"</SCRIPT ><style><a href=no></style>
        <a href=""><a href><a\nhref="a&amp;b&#65;&#x42;&lowbar;&copy=1"href="no"/>
        <a class='"' href="it's"><a href="cut"""
    input_dir = tables(
        orbit_pages=[
            {
                "page_id": 1,
                "page_url": "u",
                "fetched_at": utc_datetime("2020-01-01"),
                "html": html,
            }
        ]
    )
    hrefs = [
        href
        for *_, href in sorted(to_tuples(orbits.extract_orbit_links(spark, input_dir)))
    ]
    assert hrefs == ["one", "two/", "", "", "a&bAB_&copy=1", "it's"]


def test_orbits_are_matched_against_latest_page(spark, data_dir):
    pages = [
        page for page in read_rows(data_dir, "orbit_pages") if page["html"] is not None
    ]
    latest_page = max(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    first_link_by_key = {
        (link[:3], link[42:50]): link
        for link in reversed(plain_readers.links(latest_page["html"]))
    }
    granules = plain_readers.select(
        data_dir, "SELECT *, strftime(name_date - 1, '%Y%m%d') AS eve FROM granule_days"
    )
    links = {
        row.granule_name: first_link_by_key.get((row.satellite, row.eve))
        for row in granules
    }
    expected = [
        (name, link, link and f"{latest_page['page_url']}/{link}")
        for name, link in links.items()
    ]
    assert_same_rows(orbits.match_orbits_from_page(spark, data_dir), expected)


def test_reads_documents_from_plain_files(spark, tmp_path, out):
    folder = tmp_path / "a search"
    folder.mkdir()
    (folder / "query_S1B.json").write_text(json.dumps([[make_record("a")]]))
    (folder / "query.geojson").write_text(
        "\ufeff" + make_feature_collection(feature(make_record("b", name="Höhe"))),
        "utf-8",
    )
    (folder / "orbits.txt").write_bytes(
        f"junk\r\n\r\n{orbit_file('2020-01-02')}\r\n{orbit_file('2020-01-02')}\n".encode()
    )
    (folder / "index.html").write_text("<a href=one>")

    for reader, tag in (
        (readers.read_search_replies, "a"),
        (readers.read_inventory_files, "b"),
    ):
        assert to_tuples(
            reader(spark, "", out, files=folder).select("granule_name")
        ) == [(make_granule_name(tag),)]
    assert to_tuples(
        readers.read_roi_features(spark, "", out, files=folder).select("feature_name")
    ) == [("Höhe",)]
    lines_df = orbits.read_orbit_listing(spark, "", files=folder / "orbits.txt")
    assert sorted(to_tuples(lines_df.select("line_no", "is_first"))) == [
        (3, True),
        (4, False),
    ]
    links_df = extract_links(read_orbit_page_files(spark, folder, "u"))
    assert to_tuples(links_df.select("page_url", "href")) == [("u", "one")]
