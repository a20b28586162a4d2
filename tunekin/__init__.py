"""Music recommendations using user-based collaborative filtering, built on PySpark."""

from tunekin.operators.holdout import holdout_hits, holdout_tracks, training_ratings
from tunekin.operators.neighbours import nearest_neighbours
from tunekin.operators.profiles import artist_profile, track_profile
from tunekin.operators.recommend import Recommender, recommend
from tunekin.session import build_session
from tunekin.sources.rating_files import read_artist_ratings, read_track_ratings
from tunekin.sources.stored import read_table, write_recommendations

__all__ = [
    "Recommender",
    "artist_profile",
    "build_session",
    "holdout_hits",
    "holdout_tracks",
    "nearest_neighbours",
    "read_artist_ratings",
    "read_table",
    "read_track_ratings",
    "recommend",
    "track_profile",
    "training_ratings",
    "write_recommendations",
]
