"""Jobs that ingest raw rating files. The line tables archive these files and are extracted to text before loading."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.functions.parsing import ARTIST_FIELDS, TRACK_FIELDS
from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.holdout import holdout_tracks, mark_hits
from tunekin.operators.neighbours import NEIGHBOURS
from tunekin.operators.recommend import recommend
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    resolve_output_folder,
    save,
    create_scratch_folder,
)
from tunekin.sources.inputs import read_input
from tunekin.sources.rating_files import (
    load_rating_files,
    malformed_lines,
    parse_lines,
    valid_lines,
)
from tunekin.sources.stored import publish
from tunekin.sources.text_files import write_lines

DEFAULT_USER = 30

log = logging.getLogger(__name__)


def load_track_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load track-rating files into the table `track_ratings`, and list refused files in `refused_track_files`."""
    return _load(spark, data_dir, "track", TRACK_FIELDS, output)


def load_artist_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load artist-rating files into the `artist_ratings` table and record rejected files in `refused_artist_files`."""
    return _load(spark, data_dir, "artist", ARTIST_FIELDS, output)


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed lines to the `quarantine` table and rewrite the valid lines as loadable files.

    Each run writes its repaired files to a new `repaired-*` folder.
    """
    folder = resolve_output_folder(spark, output, "quarantine")
    repaired_folder = f"{folder}/repaired-{uuid.uuid4().hex}"
    malformed_dfs = []
    for source, fields in (("track", TRACK_FIELDS), ("artist", ARTIST_FIELDS)):
        parsed = checkpoint(
            parse_lines(
                read_input(spark, data_dir, f"{source}_rating_lines"), fields
            ).drop(*fields)
        )
        write_lines(valid_lines(parsed), f"{repaired_folder}/{source}")
        malformed_dfs.append(
            malformed_lines(parsed, fields).select(F.lit(source).alias("source"), "*")
        )
    log.info("The repaired files are in %s", repaired_folder)
    return publish(DataFrame.union(*malformed_dfs), f"{folder}/quarantine")


def recommend_for_user(
    spark: SparkSession,
    track_path: str,
    artist_path: str,
    user: int = DEFAULT_USER,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Generate one user's recommendations from rating files, holding out about half of their tracks.

    Writes the `list` table in rank order, with the number of holdout hits in `quality`. For folder inputs, rejected
    files are recorded as in the loading jobs. A malformed file passed directly by path raises an error and leaves
    the existing `list` table unchanged.
    """
    folder = resolve_output_folder(spark, output, "user-list")
    ratings = checkpoint(
        _load_accepted_rows(spark, track_path, "track", TRACK_FIELDS, folder)
    )
    artist_ratings = _load_accepted_rows(
        spark, artist_path, "artist", ARTIST_FIELDS, folder
    )
    target = SizedFrame(
        spark.sql("VALUES (bigint(:user)) AS targets(target_id)", {"user": user}),
        rows=1,
    )
    holdout = save(holdout_tracks(ratings, target)).lookup
    labelled_recs = mark_hits(
        recommend(ratings, artist_ratings, target, holdout, k, n), holdout
    )
    labelled_recs = save(labelled_recs.drop("target_id"), hits=F.count_if("is_hit"))
    log.info(
        "%d of the %d tracks listed for user %d were hidden ones",
        labelled_recs.metrics["hits"],
        labelled_recs.rows,
        user,
    )
    result_df = labelled_recs.frame.withColumn(
        "quality", F.lit(labelled_recs.metrics["hits"]).cast("long")
    )
    return publish(result_df.orderBy("rec_rank").limit(n), f"{folder}/list")


def recommend_from_files(
    spark: SparkSession,
    data_dir: str,
    user: int = DEFAULT_USER,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Run `recommend_for_user` on the archived rating files."""
    with _extract_archived_files(
        spark, data_dir, "track"
    ) as track_path, _extract_archived_files(spark, data_dir, "artist") as artist_path:
        return recommend_for_user(spark, track_path, artist_path, user, k, n, output)


def _load(
    spark: SparkSession,
    data_dir: str,
    source: str,
    fields: Sequence[str],
    output: str | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, output, f"{source}-ratings")
    with _extract_archived_files(spark, data_dir, source) as path:
        return publish(
            _load_accepted_rows(spark, path, source, fields, folder),
            f"{folder}/{source}_ratings",
        )


@contextmanager
def _extract_archived_files(
    spark: SparkSession, data_dir: str, source: str
) -> Iterator[str]:
    """Extract the archived files to a temporary folder, yield its path and delete it on exit."""
    folder, delete_folder = create_scratch_folder(spark, f"{source}-files")
    try:
        write_lines(
            read_input(spark, data_dir, f"{source}_rating_lines"), f"{folder}/text"
        )
        yield f"{folder}/text"
    finally:
        delete_folder()


def _load_accepted_rows(
    spark: SparkSession, path: str, source: str, fields: Sequence[str], folder: str
) -> DataFrame:
    load_result = load_rating_files(spark, path, fields)
    report_path = f"{folder}/refused_{source}_files"
    publish(load_result.refused.frame, report_path)
    if rejected_count := load_result.refused.rows:
        log.warning(
            "Refused %d %s files; the table %s has the first malformed line of each",
            rejected_count,
            source,
            report_path,
        )
    return load_result.rows
