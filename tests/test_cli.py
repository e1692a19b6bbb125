"""End-to-end CLI tests, from loading feed files to applying audited changes."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import bag, publish, write_landing
from tests.shop import CLEAN_FEEDS, ECHO_CD, make_sample_feeds
from waxledger.cli import main
from waxledger.plans.normalize import normalize


def write_csv_feeds(output_dir, feeds) -> str:
    output_dir.mkdir()
    for name, rows in feeds.items():
        lines = [
            ";".join("NULL" if value is None else value for value in row)
            for row in rows
        ]
        (output_dir / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return str(output_dir)


def test_load_stream_apply_and_query(spark, store, tmp_path, capsys):
    files = {
        name.replace("tracks", "songs"): rows for name, rows in CLEAN_FEEDS.items()
    }
    feeds_dir = write_csv_feeds(tmp_path / "feeds", files)
    purchase = (1, datetime(2025, 1, 1), "ann", "owned", "INSERT", "ann", *ECHO_CD, "M")
    rename = (1, "users", "UPDATE", "ann", *[None] * 4, "anna", *[None] * 4)
    logs = {"collection_changes": [purchase], "key_requests": [rename]}
    path_args = [
        "--landing",
        write_landing(tmp_path / "landing", logs),
        "--store",
        store.root,
    ]
    output_dir = str(tmp_path / "output")

    main(
        [
            "load",
            "--strict",
            "--feeds",
            feeds_dir,
            "--tracks-file=songs.csv",
            "--store",
            store.root,
        ]
    )
    main(["show", "users", "--store", store.root])
    stdout = capsys.readouterr().out
    assert "Ann Ash" in stdout and "pw-" not in stdout

    main(["stream", "owned-merge", *path_args])
    main(["compact", "--store", store.root])
    assert not store.snapshot().tables["owned"].patches
    main(["check", "--store", store.root])
    main(["apply", "rekey-users", "--audit-as", "operator", *path_args])
    main(
        [
            "query",
            "reports.top_collectors",
            "--data",
            store.root,
            "--output",
            output_dir,
        ]
    )

    assert bag(spark.read.parquet(output_dir)) == bag([("anna", 2)])
    audit_df = store.snapshot().read("audit").filter("table_name = 'owned'")
    assert bag(audit_df.select("operation", "actor", "n_rows")) == bag(
        [("DELETE", "operator", 2), ("INSERT", "operator", 2)]
    )


def test_sql_merge_and_export(spark, store, tmp_path, capsys):
    publish(store, normalize(make_sample_feeds(spark)))
    report_args = ["--owner", "Ann Ash", "--wisher", "Bo Birch", "--name-like", "%"]
    main(["merge-albums", "--store", store.root])
    main(
        [
            "export",
            "--store",
            store.root,
            "--output",
            str(tmp_path / "out"),
            *report_args,
        ]
    )
    main(
        [
            "sql",
            "SELECT * FROM users JOIN owned USING (user_name)",
            "--store",
            store.root,
        ]
    )

    stdout = capsys.readouterr().out
    assert "Ann Ash" in stdout and "Vinyl" in stdout and "pw-" not in stdout
    files = sorted(tmp_path.glob("out/report_top_collectors/part-*"))
    assert files[-1].read_text() == "user_name;n_editions\nann;1\n"


def test_first_readme_python_example_runs(spark, tmp_path, capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    example = readme.split("```python")[1].split("```")[0]
    write_csv_feeds(tmp_path / "feeds", CLEAN_FEEDS)
    exec(example.replace("/data", str(tmp_path)), {})
    assert "Echo" in capsys.readouterr().out


def test_malformed_feed_exits_with_error_message(store, tmp_path):
    feeds_dir = write_csv_feeds(
        tmp_path / "feeds", {**CLEAN_FEEDS, "tracks": [("1", "No duration")]}
    )
    with pytest.raises(SystemExit, match="nothing was published: .*tracks.csv, line 2"):
        main(["load", "--feeds", feeds_dir, "--store", store.root])


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "reports.top_collectors: The users who own the most copies."
        in capsys.readouterr().out
    )
