"""Tests for reading and writing rating files. The malformed lines are synthetic."""

import gzip

import pytest

from tests.compare import sorted_rows
from tests.made_up import generate_edge_case_tables, input_frame
from tunekin import read_artist_ratings, read_table, read_track_ratings
from tunekin.functions.parsing import TRACK_FIELDS
from tunekin.plans.loading import (
    load_artist_ratings,
    load_track_ratings,
    quarantine_rating_lines,
    recommend_for_user,
)
from tunekin.sources.inputs import InvalidInput
from tunekin.sources.rating_files import parse_lines
from tunekin.sources.text_files import read_lines, write_lines

VALID_LINES = {
    "1,2,3,4.5": (1, 2, 3, 4.5),
    '1,2,3,4,extra,"more': (1, 2, 3, 4.0),
    " +1 , -2,0003,  .5 ": (1, -2, 3, 0.5),
    "1,2,3,5.": (1, 2, 3, 5.0),
    "1,2,3,-6.0E+1": (1, 2, 3, -60.0),
    "1,2,3,1e-999": (1, 2, 3, 0.0),
    f"9223372036854775807,-9223372036854775808,{'0' * 40}7,1": (
        2**63 - 1,
        -(2**63),
        7,
        1.0,
    ),
}
BAD_FIELDS = {
    1: [
        "",
        " ",
        "u,t,a,r",
        '"1",2,3,4',
        "1.0,2,3,4",
        "1;2;3;4",
        "1\xa0,2,3,4",
        "\t1,2,3,4",
        "١,2,3,4",
    ],
    2: ["1", "1,,3,4", "1,9223372036854775808,3,4", "1,+,3,4", "1,2 2,3,4"],
    3: ["1,2,NULL,4", "1,2,1e1,4"],
    4: [
        "1,2,3",
        *(
            f"1,2,3,{text}"
            for text in (
                "",
                "NaN",
                "-Infinity",
                "1e999",
                "80%",
                "5d",
                "0x1p3",
                ".",
                "4\x85",
            )
        ),
    ],
}


def test_parses_valid_lines_and_flags_invalid_fields(spark):
    malformed = {line: field for field, lines in BAD_FIELDS.items() for line in lines}
    lines = input_frame(
        spark,
        "track_rating_lines",
        [("f", 1, line) for line in (*VALID_LINES, *malformed)],
    )
    parsed = parse_lines(lines, TRACK_FIELDS).collect()
    assert {row.line: row.bad_field for row in parsed if row.bad_field} == malformed
    assert {
        row.line: tuple(row[name] for name in TRACK_FIELDS)
        for row in parsed
        if not row.bad_field
    } == VALID_LINES


def test_seq_follows_file_order_regardless_of_input_splits(spark, tmp_path):
    lines = [f"{user_id},2,3.5" for user_id in range(1, 3001)]
    (tmp_path / "a b+.csv").write_text("\n".join(lines[:2000]))
    (tmp_path / "b.csv").write_bytes("\r\n".join([*lines[2000:2500], ""]).encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[2500:]).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    try:
        ratings = read_artist_ratings(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted_rows(ratings, "seq", "user_id") == [
        (user_id, user_id) for user_id in range(1, 3001)
    ]


def test_reading_single_malformed_file_raises(spark, tmp_path):
    (tmp_path / "tracks.csv").write_text("1,2,3,4\n1,2,3\n\n")
    with pytest.raises(InvalidInput, match="tracks.csv, line 2: rating is missing"):
        read_track_ratings(spark, str(tmp_path / "tracks.csv"))


def test_malformed_file_is_reported_in_directory_but_fails_job_when_read_directly(
    spark, tmp_path
):
    (tmp_path / "tracks").mkdir()
    (tmp_path / "tracks/good.csv").write_text("30,7,1,5\n1,7,1,5\n")
    (tmp_path / "tracks/headed.csv").write_text("user,track,artist,rating\n30,8,1,5\n")
    (tmp_path / "artists.csv").write_text("30,1,5\n")
    artists_path = f"{tmp_path}/artists.csv"
    output_dir = f"{tmp_path}/output"
    recommend_for_user(spark, f"{tmp_path}/tracks", artists_path, output=output_dir)
    assert read_table(spark, f"{output_dir}/refused_track_files").count() == 1
    with pytest.raises(InvalidInput, match="headed.csv, line 1"):
        recommend_for_user(
            spark, f"{tmp_path}/tracks/headed.csv", artists_path, output=output_dir
        )
    assert sorted_rows(read_table(spark, f"{output_dir}/list"), "track_id") == [(7,)]


def test_lines_round_trip_through_chunked_write(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}marked",
        "",
        " spaced ",
        "\N{BYTE ORDER MARK}",
        "x" * 30_000,
        "♪ \x85",
        "",
    ] * 5
    file_names = ["plain.csv", "007", "", ".hidden", "a/b=c %2F+é*"]
    rows = [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]
    write_lines(
        input_frame(spark, "track_rating_lines", rows[::-1]),
        str(tmp_path / "files"),
        piece_lines=3,
    )
    assert sorted_rows(read_lines(spark, str(tmp_path / "files"))) == sorted(rows)


def test_rejected_files_are_reported_with_first_error(spark, awkward_dir, tmp_path):
    load_track_ratings(spark, awkward_dir, output=str(tmp_path))
    rejected_df = read_table(spark, f"{tmp_path}/refused_track_files")
    assert sorted_rows(rejected_df, "file_name", "line_no", "bad_field") == [
        ("broken.csv", 2, 1),
        ("marked.csv", 1, 1),
    ]


def test_every_line_is_either_quarantined_or_in_a_repaired_file(
    spark, awkward_dir, tmp_path
):
    quarantined_df = quarantine_rating_lines(
        spark, awkward_dir, output=str(tmp_path)
    ).filter("source = 'track'")
    (repaired_dir,) = tmp_path.glob("repaired-*/track")
    quarantined_rows = sorted_rows(quarantined_df, "file_name", "line_no", "line")
    valid_lines = [
        (row[0], row[2])
        for row in sorted(generate_edge_case_tables()["track_rating_lines"])
        if row not in quarantined_rows
    ]
    assert [
        (name, line)
        for name, _, line in sorted_rows(read_lines(spark, str(repaired_dir)))
    ] == valid_lines
    assert read_track_ratings(spark, str(repaired_dir)).count() == len(valid_lines)
