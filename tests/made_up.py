"""Small input tables for the tests. All rows are synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunekin.sources.inputs import SCHEMAS

START = datetime(2025, 3, 3, 20, tzinfo=timezone.utc)
# Covers ties, zeros, negatives, and fractions with no exact floating-point representation.
RATINGS = [-40.0, -1.0, 0.0, 0.0, 0.1, 0.7, 2.5, 60.0, 60.0, 60.0, 80.0, 255.0]
EXTREME_IDS = [-(2**63), -7, 0, 2**63 - 1]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes, microseconds=0):
    return START + timedelta(minutes=minutes, microseconds=microseconds)


def arrow_table(table_name, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def input_frame(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows))


def with_seq(rows):
    """Prepend a 1-based `seq` number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def write_tables(data_dir, tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    """Generate all input tables, populated with edge cases."""
    rng = random.Random(seed)
    users = [*range(1, 150), *EXTREME_IDS]
    tracks = [*range(1, 130), *EXTREME_IDS]
    track_rows = _track_rows(rng, users, tracks)
    artist_rows = [
        (user, rng.randrange(14), rng.choice(RATINGS))
        for user in users[5:]
        for _ in range(rng.randrange(8))
    ]
    # User 2 has only negative artist ratings, and user 3 has only zeros.
    artist_rows += [
        (user, artist, rating)
        for user, rating in ((2, -1.0), (3, 0.0))
        for artist in range(12)
    ]
    active_users = [1, 2, 3, 30, 31, 200, 300, 999, *EXTREME_IDS]
    return {
        "track_ratings": _with_wide_gaps(rng, track_rows),
        "artist_ratings": _with_wide_gaps(rng, artist_rows),
        "target_users": [(user,) for user in (*active_users, *range(40, 48), 400, 888)],
        "track_rating_lines": _rating_lines(rng, track_rows),
        "artist_rating_lines": _rating_lines(rng, artist_rows),
        "rating_feed": _feed_events(rng, active_users, users, tracks),
        "list_requests": _requests(rng, active_users),
    }


def generate_clustered_tables(seed=0):
    """Generate the edge-case tables plus eight user clusters, each with its own tracks and correlated ratings."""
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)
    for user in range(10_000, 10_480):
        user_bias = rng.uniform(-100, 100)
        cluster_tracks = range(20_000 + 100 * (user % 8), 20_060 + 100 * (user % 8))
        for track in set(rng.choices(cluster_tracks, range(60, 0, -1), k=25)):
            row = (
                100 * user + track % 100,
                user,
                track,
                track // 10,
                user_bias + 25 * (track % 7),
            )
            if user >= 10_440:
                tables["rating_feed"].append((*row, timestamp_at(0), timestamp_at(0)))
            else:
                tables["track_ratings"].append(
                    (10 * row[0] + rng.randrange(10), *row[1:])
                )
    tables["target_users"] += [(user,) for user in range(10_000, 10_060)]
    return tables


def _track_rows(rng, users, tracks):
    def make_row(user, track, rating=None):
        artist = track % 12 if rng.random() < 0.9 else 12
        return user, track, artist, rng.choice(RATINGS) if rating is None else rating

    rows = [
        make_row(user, rng.choice(tracks[user % 3 :: 3]))
        for user in users
        for _ in range(rng.randrange(1, 16))
    ]
    hot_track_rows = [
        make_row(user, track)
        for user in users
        for track in (1, 2)
        if rng.random() < 0.8
    ]
    heavy_user_rows = [
        make_row(1, track) for track in (*tracks, *range(1000, 1100))
    ] + [make_row(30, track) for track in tracks[::4]]
    duplicate_key_rows = [make_row(31, 5) for _ in range(140)]
    duplicate_account_rows = [
        make_row(user, track, 60.0)
        for user in (200, 201, 202, 203)
        for track in range(10 + 2 * (user % 3), 32)
    ]
    disconnected_rows = [
        make_row(user, track)
        for user in (300, 301, 302)
        for track in (500, 501, user + 300)
    ] + [make_row(400, 700)]
    rows += (
        hot_track_rows
        + heavy_user_rows
        + duplicate_key_rows
        + duplicate_account_rows
        + disconnected_rows
    )
    rng.shuffle(rows)
    return rows


def _with_wide_gaps(rng, rows):
    seq, numbered_rows = -(10**15), []
    for row in rows:
        seq += rng.choice([1, 1, 2, 10**13 + 1])
        numbered_rows.append((seq, *row))
    rng.shuffle(numbered_rows)
    return numbered_rows


def _rating_lines(rng, rows):
    templates = ["{}", "{}", " {} ", "{},note", "{},,♪ ", "{}e0"]
    csv_lines = [rng.choice(templates).format(",".join(map(str, row))) for row in rows]
    files = {
        "b.csv": csv_lines[0::4],
        "B.csv": csv_lines[1::4],
        "é/10 +%.csv": csv_lines[2::4],
        "_9": csv_lines[3::4],
    }
    files["broken.csv"] = [
        csv_lines[0],
        "user,track,artist,rating",
        "",
        "1,2",
        "1,,3,4",
        "1,2,NaN,NaN",
        csv_lines[1],
    ]
    files["marked.csv"] = ["\N{BYTE ORDER MARK}" + csv_lines[0], csv_lines[1]]
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _feed_events(rng, active_users, users, tracks):
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    events = []
    for event_id in rng.sample(range(-1000, 1000), 700):
        user = rng.choice(active_users if rng.random() < 0.7 else users)
        track = rng.choice(tracks[:6] if rng.random() < 0.5 else tracks)
        # Timestamps fall within a microsecond of the half hour to test the boundaries of every time-based rule.
        rated_at = timestamp_at(30 * rng.randrange(40), rng.choice([-1, 0, 0, 0, 1]))
        received_at = rated_at + timedelta(minutes=rng.choice([-5, 0, 60, 61, 10_000]))
        rating = rng.choice([*RATINGS, None, None, float("nan"), float("-inf")])
        artist = rng.choice([track % 12, track % 12, None])
        events.append(
            (
                event_id,
                maybe_null(user),
                maybe_null(track),
                artist,
                rating,
                maybe_null(rated_at),
                received_at,
            )
        )
    events += rng.sample(events, 80)
    rng.shuffle(events)
    return events


def _requests(rng, active_users):
    sizes = [None, None, -1, 0, 1, 10, 70]
    requests = [
        (
            request_id,
            rng.choice([None, *active_users]),
            rng.choice(sizes),
            timestamp_at(30 * rng.randrange(40)),
        )
        for request_id in range(90)
    ]
    requests += rng.sample(requests, 15)
    rng.shuffle(requests)
    return requests
