from __future__ import annotations

import pytest

from foliolake import cli
from tests.support import data_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_all_commands_run_end_to_end(lake, capsys, tmp_path):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "one.txt").write_text("A report.")
    input_args = ["--input", data_dir("sf0.001")]
    commands = [
        (["ingest", data_dir("sf0.001")], "boardapprovaldate"),
        (["transform"], "feature_funnel"),
        (["upsert"], "unchanged"),
        (["dashboards"], "headline"),
        (["train", "--trees", "3", "--depth", "2"], "rf_no_leakage"),
        (["evaluate"], "roc_auc"),
        (["score"], "Active"),
        (["index", data_dir("sf0.001")], "1024"),
        (["sync", *input_args], "replaced"),
        (["repair"], "1024"),
        (["cells"], "n_chunks"),
        (["search", "What delayed the works?"], "|1          |5   |"),
        (["ask", "What delayed the works?", "-k", "3"], "[Project "),
        (["brief"], "lowest_region"),
        (["brief", "--sector", "Unknown"], "is_lowest"),
        (["grade", *input_args], "mean_correctness"),
        (
            ["audit", *input_args, "--after", "2026-07-20", "--recent-rows", "3"],
            "recent_billing",
        ),
        (["stream", "silver", *input_args], "MERGE"),
        (["stream", "chunks", *input_args], "MERGE"),
        (["stream", "passages", *input_args], "docs.best_passages"),
        (["stream", "bronze", *input_args], "APPEND"),
        (["upsert", "--streamed"], "change"),
        (["reindex", "--size", "800"], "1024"),
        (["extract", str(tmp_path / "reports")], "|ok "),
        (["history", "--table", "silver.projects"], "REPLACE"),
        (["weekly", *input_args, "--trees", "3", "--depth", "2"], "eval_results"),
    ]
    assert {args[0] for args, _ in commands} == set(cli.JOBS)
    for args, expected in commands:
        cli.main(["--root", lake.root, "--offline", "--rows", "500", *args])
        assert expected in capsys.readouterr().out


def test_command_reports_missing_table(lake):
    with pytest.raises(SystemExit, match="no table silver.projects"):
        cli.main(["--root", lake.root, "dashboards"])


def test_offline_models_require_explicit_opt_in(lake):
    with pytest.raises(SystemExit, match="embedding.url"):
        cli.main(["--root", lake.root, "index", data_dir("sf0.001")])
