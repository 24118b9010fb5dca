"""Tests for splitting reports that share a vehicle ID into per-vehicle tracks."""

from pyspark.sql import functions as F

from milepost.plans.movement.tracks import split_into_tracks, split_shared_id_tracks
from milepost.plans.quality.tags import find_shared_ids
from milepost.sources.tables import read_complete_reports
from tests.files import make_df, make_report, collect_sorted


def test_recovers_real_vehicles_merged_under_one_id(spark, sample_dir):
    reports = read_complete_reports(spark, sample_dir)
    unshared_reports = reports.join(
        find_shared_ids(reports), "vid", "left_anti"
    ).toArrow()
    merged_reports = spark.createDataFrame(unshared_reports).withColumn(
        "vid", F.lit(0).cast("long")
    )
    tracks = split_into_tracks(
        merged_reports, make_df(spark, [(0,)], "vid BIGINT")
    ).select("seq", "track_id")

    ground_truth = (
        unshared_reports.to_pandas().drop_duplicates("seq").sort_values(["vid", "time"])
    )
    rows = ground_truth.merge(
        tracks.toArrow().to_pandas(), on="seq", validate="one_to_one"
    )
    assert len(rows) == len(ground_truth)

    dominant_vehicle_row_count = (
        rows.groupby(["track_id", "vid"]).size().groupby("track_id").max().sum()
    )
    assert dominant_vehicle_row_count / len(rows) > 0.99

    prev_rows = rows.shift()
    is_same_trip = (
        (rows.vid == prev_rows.vid)
        & (rows.time - prev_rows.time <= 90)
        & (rows.lane != 0)
    )
    assert (rows.track_id == prev_rows.track_id)[is_same_trip].mean() > 0.99


def test_split_handles_overtaking_missing_reports_duplicates_and_wrong_direction(spark):
    def make_trip_reports(first_seq, start_pos, speed, times, direction_sign=1):
        return [
            make_report(
                first_seq + n,
                time,
                speed=speed,
                pos=start_pos + direction_sign * speed * time * 22 // 15,
            )
            for n, time in enumerate(times)
        ]

    slow = make_trip_reports(100, 52_000, 30, [0, 30, 60, 90, 90, 120])
    overtaking = make_trip_reports(200, 48_500, 75, [0, 30, 60, 120, 151])
    wrong_direction = make_trip_reports(300, 90_000, 60, [0, 30, 60], direction_sign=-1)
    reports = make_df(
        spark, slow + overtaking + wrong_direction + slow[:1], "position_reports"
    )
    tracks = split_into_tracks(reports, make_df(spark, [(1,)], "vid BIGINT"))
    expected = [
        (row["seq"], row["seq"] // 100 * 100)
        for row in slow + overtaking + wrong_direction
    ]
    assert collect_sorted(tracks.select("seq", "track_id")) == expected


def test_assigns_each_shared_id_report_to_one_valid_track(spark, awkward_dir):
    reports = read_complete_reports(spark, awkward_dir)
    shared_id_seqs = (
        reports.join(find_shared_ids(reports), "vid", "left_semi")
        .select("seq")
        .distinct()
    )
    tracks = split_shared_id_tracks(spark, awkward_dir).toArrow().to_pandas()
    assert sorted(tracks.seq) == [seq for (seq,) in collect_sorted(shared_id_seqs)]
    assert (tracks.groupby("track_id").vid.nunique() == 1).all()
    assert (tracks.groupby(["track_id", "time"]).pos.nunique() == 1).all()
    assert (tracks.groupby("track_id").seq.transform("min") == tracks.track_id).all()
