"""Tests for streaming jobs that restart between input files and replay their last micro-batch."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swathkit.operators.pairs import index_passes
from swathkit.plans.inputs import load_inventory_rows
from swathkit.sources.tables import read_table
from swathkit.streaming import alerts, catalog, orbits, pairs, passes, timeline
from swathkit.streaming.feeds import await_all, read_file_stream
from tests.support.compare import to_tuples
from tests.support.plain_readers import select
from tests.support.rows import (
    make_arrow_table,
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    inventory,
    make_orbit_listing,
    orbit_file,
    make_record,
    make_reply,
    request,
    make_roi,
    make_scene,
)


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that adds a file to each named source and runs ``start_job`` on all available input.

    The last commit is then deleted from each checkpoint, simulating a failure just before the final
    micro-batch was committed, so the next run replays that batch.
    """

    def run(start_job, **rows_by_table: list[dict]) -> None:
        for table, rows in rows_by_table.items():
            (source_dir := tmp_path / table).mkdir(exist_ok=True)
            file_index = len(list(source_dir.iterdir()))
            pq.write_table(
                make_arrow_table(table, rows), source_dir / f"{file_index}.parquet"
            )
            # Set each file's modification time to one year before that of the previous file.
            os.utime(
                source_dir / f"{file_index}.parquet",
                (utc_datetime(f"{2022 - file_index}-01-01").timestamp(),) * 2,
            )
        await_all(
            start_job(
                *(
                    read_file_stream(spark, tmp_path / table, table, 1)
                    for table in rows_by_table
                ),
                str(out),
            )
        )
        for commits_dir in out.glob("checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    return run


def test_late_older_version_does_not_overwrite_newer_version(spark, deliver, out):
    deliver(
        catalog.keep_catalog,
        scenes=[
            make_scene("a", size_bytes=None, processing_date=utc_datetime("2021-03-01"))
        ]
        * 2,
    )
    deliver(catalog.keep_catalog, scenes=[make_scene("a"), make_scene("b")])
    catalog_df = (
        catalog.get_catalog_table(spark, out)
        .read()
        .selectExpr("month(first_published)", "month(processing_date)", "size_bytes")
    )
    assert sorted(to_tuples(catalog_df)) == [(1, 1, 1000), (1, 3, None)]


def test_registry_counts_and_quarantines_each_record_once(spark, deliver, out):
    deliver(
        catalog.keep_register,
        search_replies=[
            make_reply(1, [make_record("a"), make_record("a", downloadUrl="last")]),
            make_reply(2, None),
        ],
    )
    deliver(
        catalog.keep_register,
        search_replies=[
            make_reply(
                3,
                [make_record("a"), make_record("b", sceneDate="")],
                fetched="2021-02-01",
            )
        ],
    )
    registry_df = (
        catalog.get_registry_table(spark, out)
        .read()
        .selectExpr(
            "month(first_seen)", "month(last_seen)", "n_records", "download_url"
        )
    )
    assert to_tuples(registry_df) == [(2, 6, 3, "last")]
    quarantined_df = spark.read.parquet(f"{out}/quarantine").select(
        "reply_id", "reject_reason"
    )
    assert sorted(to_tuples(quarantined_df)) == [(2, "unreadable"), (3, "bad_date")]


def test_late_acquisition_date_updates_gap_of_next_date(spark, deliver, out):
    def collect_timeline() -> list[tuple]:
        return sorted(
            to_tuples(
                timeline.get_timeline_table(spark, out)
                .read()
                .selectExpr("day(acq_date)", "n_granules", "gap_days")
            )
        )

    deliver(
        timeline.keep_timeline,
        scenes=[make_scene("a"), make_scene("c", "2020-01-26 00:00:00")],
    )
    assert collect_timeline() == [(2, 1, 0), (26, 1, 24)]
    deliver(
        timeline.keep_timeline,
        scenes=[
            make_scene("b", "2020-01-08 00:00:00"),
            make_scene("a", processing_date=utc_datetime("2020-06-01")),
            make_scene("d"),
        ],
    )
    assert collect_timeline() == [(2, 2, 0), (8, 1, 6), (26, 1, 18)]


def test_late_frame_merges_two_passes_across_midnight(spark, deliver, out):
    def collect_passes() -> list[tuple]:
        time_exprs = (
            f"date_format({bound}_time, 'HH:mm:ss')" for bound in ("first", "last")
        )
        return sorted(
            to_tuples(
                passes.read_passes(spark, out).selectExpr(
                    *time_exprs, "n_granules", "crosses_midnight"
                )
            )
        )

    original_scene = make_scene("a", "2020-01-01 23:59:30")
    revised_scene = original_scene | {
        "scene_date": "2020-01-02 00:00:30",
        "processing_date": utc_datetime("2021-02-01"),
    }
    deliver(
        passes.keep_passes,
        scenes=[
            original_scene,
            revised_scene,
            make_scene("apart", "2020-01-02 00:01:01"),
        ],
    )
    assert [row[2:] for row in collect_passes()] == [(1, False)] * 3
    deliver(
        passes.keep_passes,
        scenes=[
            make_scene("b", "2020-01-02 00:00:00"),
            original_scene,
            make_scene("invalid", relative_orbit=""),
        ],
    )
    assert collect_passes() == [
        ("00:01:01", "00:01:01", 1, False),
        ("23:59:30", "00:00:30", 2, True),
    ]


def test_alerts_are_deduplicated_per_date_across_batches(spark, deliver, tables, out):
    def start_job(stream_df, output_dir):
        return alerts.start_alert_stream(
            stream_df,
            read_table(spark, tables(rois=[make_roi(1), make_roi(2, 5, 6)]), "rois"),
            output_dir,
        )

    deliver(start_job, scenes=[make_scene("b")])
    deliver(
        start_job,
        scenes=[
            make_scene("a"),
            make_scene("b"),
            make_scene("c", "2020-01-14 00:00:00"),
        ],
    )
    assert sorted(to_tuples(alerts.read_alerts(spark, out))) == [
        (1, 7, date(2020, 1, 2), make_granule_name("b")),
        (1, 7, date(2020, 1, 14), make_granule_name("c", "2020-01-14 00:00:00")),
    ]


def test_skewed_cell_in_micro_batch_is_salted_by_row_count(
    spark, configure, deliver, tables, out
):
    configure("spark.swathkit.broadcastBytes", -1)
    configure("spark.swathkit.rowsPerSalt", 5)
    rois_df = read_table(spark, tables(rois=[make_roi(1), make_roi(2)]), "rois")
    scenes = [make_scene(n, f"2020-01-{1 + n % 20:02} 03:04:05") for n in range(400)]
    deliver(
        lambda stream_df, output_dir: alerts.start_alert_stream(
            stream_df, rois_df, output_dir
        ),
        scenes=scenes,
    )
    alert_rows = to_tuples(
        alerts.read_alerts(spark, out).selectExpr("roi_id", "day(acq_date)")
    )
    assert sorted(alert_rows) == [
        (roi_id, day) for roi_id in (1, 2) for day in range(1, 21)
    ]


def test_pending_granules_become_ready_with_earliest_orbit_file(spark, deliver, out):
    def collect_readiness() -> list[tuple]:
        readiness_df = (
            orbits.get_readiness_table(spark, out).read().orderBy("granule_name")
        )
        return to_tuples(readiness_df.selectExpr("orbit_file", "month(ready_at)"))

    early_file, late_file = (
        orbit_file("2020-01-02", created=f"2021{month}01T000000")
        for month in ("02", "04")
    )
    other_date_file = orbit_file("2020-01-14", created="20200201T000000")
    deliver(
        orbits.keep_readiness,
        scenes=[make_scene("a"), make_scene("c", "2020-01-26 00:00:00")],
        orbit_listing=make_orbit_listing(late_file, other_date_file),
    )
    assert collect_readiness() == [(late_file, 4), (None, None)]
    deliver(
        orbits.keep_readiness,
        scenes=[make_scene("b", "2020-01-14 00:00:00")],
        orbit_listing=make_orbit_listing(early_file, orbit_file("2020-01-26")),
    )
    assert collect_readiness() == [
        (early_file, 2),
        (other_date_file, 1),
        (orbit_file("2020-01-26"), 3),
    ]


def test_each_request_is_resolved_and_counted_once(spark, deliver, tables, out):
    body = make_feature_collection(
        feature(make_record("a")), feature(make_record("b", "2020-01-14 03:04:05"))
    )
    pass_index = index_passes(
        load_inventory_rows(spark, tables(inventory_files=[inventory(1, body)]))
    )

    def start_job(stream_df, output_dir):
        return pairs.start_pair_preparation_stream(stream_df, pass_index, output_dir)

    deliver(start_job, pair_requests=[request(1), request(2, relative_orbit="8")])
    deliver(start_job, pair_requests=[request(3), request(4, None, batch_id=2)])
    assert sorted(
        to_tuples(pairs.get_progress_table(spark, out).read().drop("last_submitted"))
    ) == [(1, 3, 2, 4), (2, 1, 0, 0)]
    assert sorted(
        to_tuples(pairs.get_scene_list_table(spark, out).history().select("pair_id"))
    ) == [(1,), (3,)]
    quarantined_df = (
        pairs.get_quarantine_table(spark, out)
        .history()
        .select("pair_id", "reject_reason")
    )
    assert sorted(to_tuples(quarantined_df)) == [
        (2, "no_reference_scene"),
        (4, "bad_date"),
    ]


def corrupt_other_months(out: Path, year: int, month: int) -> None:
    """Corrupt the Parquet files in all other month partitions so that reading any of them fails."""
    other_month_files = [
        file
        for file in out.rglob("month=*/*.parquet")
        if file.parent.name != f"month={12 * year + month - 1}"
    ]
    assert len(other_month_files) >= 11
    for file in other_month_files:
        file.write_bytes(b"spoiled")


MONTHLY_SCENES = [
    make_scene(month, f"2020-{month:02}-15 00:00:00") for month in range(1, 13)
]


def test_late_frame_reads_only_its_month_partition(spark, deliver, out):
    deliver(passes.keep_passes, scenes=MONTHLY_SCENES)
    deliver(passes.keep_passes, scenes=[])
    corrupt_other_months(out, 2020, 3)
    deliver(passes.keep_passes, scenes=[make_scene("late", "2020-03-15 00:00:20")])
    assert to_tuples(
        spark.read.parquet(f"{out}/passes/changes/version=2").select("n_granules")
    ) == [(2,)]


def test_late_orbit_file_reads_only_its_month_partition(spark, deliver, out):
    deliver(orbits.keep_readiness, scenes=MONTHLY_SCENES, orbit_listing=[])
    corrupt_other_months(out, 2020, 3)
    deliver(
        orbits.keep_readiness,
        scenes=[],
        orbit_listing=make_orbit_listing(orbit_file("2020-03-15")),
    )
    ready_df = spark.read.parquet(f"{out}/readiness/changes/version=1").select(
        "granule_name"
    )
    assert to_tuples(ready_df) == [(MONTHLY_SCENES[2]["granule_name"],)]


def test_pass_spanning_year_boundary_is_extended_at_both_ends(spark, deliver, out):
    for times in (
        ["2019-12-31 23:59:50"],
        ["2020-01-01 00:00:15", "2020-01-01 00:00:45"],
        ["2019-12-31 23:59:25"],
    ):
        deliver(passes.keep_passes, scenes=[make_scene("a", time) for time in times])
    deliver(passes.keep_passes, scenes=[make_scene("a", "2020-01-01 00:01:10")])
    assert to_tuples(
        passes.read_passes(spark, out).selectExpr("second(first_time)", "n_granules")
    ) == [(25, 5)]
