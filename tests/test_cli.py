"""Tests for the command-line interface."""

from tests.compare import sorted_rows
from tunekin import cli, read_table


def test_generates_recommendations_from_csv_files(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "tracks.csv").write_text(
        "5,101,1,80\n5,102,2,90\n1,101,1,100\n1,102,2,20\n2,101,1,50\n2,106,2,10\n"
    )
    (tmp_path / "artists.csv").write_text("5,2,90\n")
    paths = [str(tmp_path / "tracks.csv"), str(tmp_path / "artists.csv")]
    cli.main(
        [
            "recommend_for_user",
            *paths,
            "--user",
            "5",
            "--n",
            "2",
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted_rows(read_table(spark, f"{tmp_path}/list")) == [
        (1, 102, True, 1),
        (2, 101, False, 1),
    ]
    assert "102" in capsys.readouterr().out
