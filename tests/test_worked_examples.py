"""Test the recommender's logic on examples small enough to verify by hand."""

import pytest

from tests.compare import sorted_rows
from tests.made_up import with_seq, input_frame
from tunekin import (
    artist_profile,
    holdout_hits,
    holdout_tracks,
    nearest_neighbours,
    recommend,
    track_profile,
)
from tunekin.operators.candidates import (
    diagonal_interleave,
    distinct_top_n,
    join_neighbour_tracks,
    rank_neighbour_tracks,
    score_by_artist,
)
from tunekin.operators.holdout import training_ratings
from tunekin.operators.neighbours import (
    get_co_ratings,
    select_top_neighbours,
    compute_user_similarity,
)

pytestmark = pytest.mark.side_by_side

BASIC_EXAMPLE = (
    """30,101,1,80 30,102,2,90 30,103,1,40 30,104,3,10 1,101,1,100 1,103,1,30 1,102,2,20 1,105,4,100
    2,101,1,50 2,106,2,10 2,104,3,70 3,103,1,60 3,104,3,5 4,102,2,100 4,107,2,100""",
    "30,1,50 30,2,90 30,3,70 1,4,100",
)
EXAMPLE_WITH_DUPLICATES = (
    """7,201,1,10 30,205,2,50 30,201,1,20 7,201,1,90 30,201,1,60 8,201,1,0 30,202,1,10 6,201,1,60 6,202,1,40
    6,205,2,1 7,203,3,5 8,204,2,5""",
    "30,2,10 30,1,30 30,2,80",
)


def build_inputs(spark, example, targets=(30,)):
    def parse_rows(text):
        records = [record.split(",") for record in text.split()]
        return with_seq([(*map(int, ids), float(rating)) for *ids, rating in records])

    return (
        input_frame(spark, "track_ratings", parse_rows(example[0])),
        input_frame(spark, "artist_ratings", parse_rows(example[1])),
        input_frame(spark, "target_users", [(target,) for target in targets]),
    )


def recommended_track_ids(recs, target=30):
    return [
        track
        for _, track in sorted_rows(
            recs.filter(f"target_id = {target}"), "rec_rank", "track_id"
        )
    ]


def test_pipeline_step_by_step(spark):
    ratings, artist_ratings, targets = build_inputs(spark, BASIC_EXAMPLE)
    holdout = holdout_tracks(ratings, targets)
    assert sorted_rows(holdout) == [(30, 102), (30, 104)]
    train = training_ratings(ratings, holdout)
    assert train.count() == 13
    profile = track_profile(train, targets)
    assert sorted_rows(profile) == [(30, 101, 80), (30, 103, 40)]

    user_pairs = (
        ratings.filter("user_id != 30")
        .selectExpr("30 AS target_id", "user_id AS neighbour_id")
        .distinct()
    )
    neighbours = select_top_neighbours(
        compute_user_similarity(get_co_ratings(ratings, profile, user_pairs))
    ).cache()
    # User 4 shares only a held-out track with the target.
    assert sorted_rows(neighbours) == [
        (30, 1, 1, 220, 3),
        (30, 2, 2, 100, 3),
        (30, 3, 3, 80, 3),
    ]

    scored = score_by_artist(
        join_neighbour_tracks(ratings, neighbours),
        artist_profile(artist_ratings, targets),
    )
    ranked = rank_neighbour_tracks(scored, depth=100)
    ranked_track_ids = [
        track
        for *_, track in sorted_rows(ranked, "neighbour_rank", "track_rank", "track_id")
    ]
    assert ranked_track_ids == [102, 101, 103, 105] + [106, 104, 101] + [104, 103]

    # Three neighbours give three diagonals, which excludes track 105.
    recs = distinct_top_n(diagonal_interleave(ranked))
    assert recommended_track_ids(recs) == [102, 101, 106, 103, 104]
    assert sorted_rows(holdout_hits(recs, holdout, targets)) == [(30, 2, 5, 2)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [102, 101, 106, 103, 104]),
        ({"k": 1}, [102]),
        ({"k": 2}, [102, 101, 106]),
        ({"n": 3}, [102, 101, 106]),
    ],
)
def test_recommendations_are_independent_of_other_targets(spark, settings, expected):
    ratings, artist_ratings, targets = build_inputs(
        spark, BASIC_EXAMPLE, targets=(1, 2, 30, 99)
    )
    recs = recommend(
        ratings, artist_ratings, targets, holdout_tracks(ratings, targets), **settings
    )
    assert recommended_track_ids(recs) == expected
    assert recommended_track_ids(recs, target=99) == []


def test_keeps_neighbour_duplicates_but_only_latest_target_rating(spark):
    ratings, artist_ratings, targets = build_inputs(spark, EXAMPLE_WITH_DUPLICATES)
    holdout = holdout_tracks(ratings, targets)
    profile = track_profile(training_ratings(ratings, holdout), targets)
    assert sorted_rows(profile) == [(30, 201, 60), (30, 202, 10)]
    neighbours = nearest_neighbours(ratings, profile)
    assert sorted_rows(neighbours, "neighbour_rank", "neighbour_id", "similarity") == [
        (1, 6, 140),
        (2, 7, 140),
        (3, 8, 0),
    ]
    # User 7's duplicate rating takes the candidate slot that track 203 would have had.
    assert recommended_track_ids(
        recommend(ratings, artist_ratings, targets, holdout)
    ) == [205, 201, 202, 204]


def test_earlier_rating_of_held_out_track_is_also_excluded(spark):
    ratings, artist_ratings, targets = build_inputs(
        spark, ("30,301,1,50 30,301,1,70 9,301,1,40", "30,1,10")
    )
    holdout = holdout_tracks(ratings, targets)
    recs = recommend(ratings, artist_ratings, targets, holdout)
    assert sorted_rows(holdout_hits(recs, holdout, targets)) == [(30, 1, 0, 0)]


@pytest.mark.parametrize(
    ("neighbours", "last"), [(9, (45, 9, 1)), (10, (50, 5, 6)), (100, (50, 5, 6))]
)
def test_diagonal_interleave_traverses_upper_left_triangle(spark, neighbours, last):
    ranked = spark.range(20 * neighbours).selectExpr(
        "30 AS target_id",
        "id div 20 + 1 AS neighbour_rank",
        "id % 20 + 1 AS track_rank",
        f"{neighbours} AS n_neighbours",
        "id AS track_id",
    )
    assert (
        sorted_rows(
            distinct_top_n(diagonal_interleave(ranked)),
            "rec_rank",
            "neighbour_rank",
            "track_rank",
        )[-1]
        == last
    )


def test_neutral_track_outranks_any_number_of_disliked_tracks(spark):
    disliked = " ".join(f"1,{track},{track % 3},50" for track in range(100, 400))
    ratings, artist_ratings, targets = build_inputs(
        spark, (f"30,100,1,50 {disliked} 1,999,9,50", "30,0,-1 30,1,-2 30,2,-3")
    )
    assert recommended_track_ids(recommend(ratings, artist_ratings, targets)) == [999]


@pytest.mark.parametrize("settings", [{"k": 0}, {"n": 0}])
def test_sizes_must_be_positive(spark, settings):
    with pytest.raises(ValueError, match="at least 1"):
        recommend(*build_inputs(spark, BASIC_EXAMPLE), **settings)
