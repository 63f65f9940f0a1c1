"""Tests for the CLI commands, chained as in a nightly run."""

from pathlib import Path

import pytest

from quayside.cli import main, snapshot_queries
from quayside.schemas import RAW_READINGS
from quayside.sources.csv_folders import read_by_name
from tests.odd_rows import CSV_HEADER
from tests.support import read_table_rows, collect_sorted_tuples, write_parquet


def test_clean_handles_na_tokens_and_fails_on_malformed_input(spark, tmp_path):
    raw_path = tmp_path / "raw.csv"
    output_paths = [f"{tmp_path}/clean", f"{tmp_path}/report"]
    raw_path.write_text(f"{CSV_HEADER}\nr1,NA,1-3-2024 8:00,20,In")
    for options, expected_room in (([], None), (["--no-na-tokens"], "NA")):
        assert main(["clean", str(raw_path), *output_paths, *options]) == 0
        assert collect_sorted_tuples(
            read_by_name(spark, output_paths[0]), "room_id"
        ) == [(expected_room,)]
    raw_path.write_text(f"{CSV_HEADER}\nr1,lab,1-3-2024 8:00,20,In,one too many")
    assert main(["clean", str(raw_path), *output_paths]) == 1


def test_stream_processes_available_files_and_matches_batch_query(
    spark, tmp_path, odd_snapshot
):
    write_parquet(
        tmp_path / "landing" / "0.parquet",
        RAW_READINGS,
        read_table_rows(odd_snapshot, "raw_readings"),
    )
    stream_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    assert (
        main(
            [
                "stream",
                "clean",
                *stream_args,
                "--warehouse",
                str(tmp_path),
                "--namespace",
                "live",
            ]
        )
        == 0
    )
    assert (
        main(["query", "clean_readings", odd_snapshot, "--output", f"{tmp_path}/batch"])
        == 0
    )
    streamed_df = spark.table("live.clean_readings")
    batch_df = spark.read.parquet(f"{tmp_path}/batch")
    assert collect_sorted_tuples(streamed_df, "line_id") == collect_sorted_tuples(
        batch_df, "line_id"
    )


def test_queries_are_discovered_by_signature():
    queries = snapshot_queries()
    assert {"ingest_pets", "daily_means", "cluster_foods"} <= set(queries)
    assert not {"stored_tables", "sandbox", "read_snapshot"} & set(queries)
    with pytest.raises(SystemExit):
        main(["query", "unknown", "anywhere"])


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in snapshot_queries()
        if name not in usage or f".{name}`" not in readme
    ] == []
