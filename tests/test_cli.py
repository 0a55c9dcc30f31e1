"""End-to-end CLI tests, from reading a checkout on disk to auditing the index."""

import json

import pytest

from codeweft import schemas
from codeweft.cli import main
from tests import samples
from tests.models import audits
from tests.support import assert_same_rows, write_files, write_table

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def read_json_lines(output_dir):
    part_files = sorted(output_dir.glob("commit=*"))[-1].glob("part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def checkout(tmp_path):
    return write_files(
        tmp_path / "shop",
        {"app/__init__.py": b"price = 1\n", "tests/check.py": b"pass\n"},
    )


def test_discover_defaults_repo_id_to_directory_name(checkout, tmp_path):
    assert run("discover", checkout, "--output", tmp_path / "out") == 0
    (entry,) = read_json_lines(tmp_path / "out")
    assert (entry["repo_id"], entry["file_path"]) == ("shop", "app/__init__.py")


def test_explicit_paths_bypass_discovery_and_invalid_input_exits_with_2(
    checkout, tmp_path, capsys
):
    assert run("publish", checkout, "tests/check.py", "--dry-run") == 0
    assert "tests/check.py" in capsys.readouterr().out
    assert run("parse", checkout, "../secret.py", "--output", tmp_path / "out") == 2
    assert run("discover", tmp_path / "absent", "--output", tmp_path / "out") == 2
    assert "outside_root" in capsys.readouterr().err


def test_sync_removes_deleted_file_and_keeps_stores_consistent(
    checkout, tmp_path, capsys
):
    assert run("sync", checkout, "--index", tmp_path / "index") == 0
    assert "added" in capsys.readouterr().out
    assert (
        run(
            "compare-stores",
            "--index",
            tmp_path / "index",
            "--documents",
            tmp_path / "no",
        )
        == 1
    )
    (checkout / "app/__init__.py").unlink()
    assert run("sync", checkout, "--folder", "app", "--index", tmp_path / "index") == 0
    assert "removed" in capsys.readouterr().out
    assert run("compare-stores", "--index", tmp_path / "index") == 0


def test_publication_can_be_monitored_and_tracked(checkout, tmp_path, capsys):
    topic_args = ["--topics", tmp_path / "topics"]
    assert run("publish", checkout, *topic_args) == 0
    option_names = ("store", "checkpoint", "progress", "rejects")
    path_args = [f"--{name}={tmp_path / name}" for name in option_names]
    assert run("monitor-graph", *topic_args, *path_args) == 0
    assert "cpg.edges" in capsys.readouterr().out
    path_args = ["--output", tmp_path / "reports", "--checkpoint", tmp_path / "tracked"]
    assert run("track-publications", *topic_args, *path_args) == 0
    assert "|complete|1 " in capsys.readouterr().out


def test_end_to_end_replay_passes_all_checks(checkout, tmp_path):
    edit = (
        1,
        "shop",
        "app/__init__.py",
        samples.START_TIME,
        b"price = 2\nprint(price)\n",
    )
    edits_path = write_table(tmp_path / "edits.parquet", [edit], schemas.FILE_EDITS)
    index_dir = tmp_path / "index"
    assert run("experiment", checkout, "--edits", edits_path, "--index", index_dir) == 0
    (report,) = read_json_lines(index_dir / "acceptance")
    assert (report["status"], report["check_count"], len(report["checks"])) == (
        "passed",
        89,
        89,
    )
    (snapshot,) = read_json_lines(index_dir / "snapshots/restart/snapshots")
    assert snapshot["graph"]["edge_types"] == {
        "AST_CHILD": 10,
        "CALL_EXTERNAL": 1,
        "CFG_NEXT": 1,
        "DFG_USE": 1,
    }
    assert snapshot["docs"]["collection_document_count"] == 1

    assert run("verify-graph", "--index", index_dir) == 0
    assert (
        run(
            "snapshot",
            "never/indexed.py",
            "--index",
            index_dir,
            "--output",
            tmp_path / "out",
        )
        == 1
    )


@pytest.mark.parametrize(
    "restart, code",
    [
        (samples.make_snapshot("modified"), 0),
        (samples.make_snapshot("restart"), 1),
        ([], 2),
    ],
    ids=["passed", "failed", "unusable"],
)
def test_verify_replay_returns_distinct_exit_code_per_outcome(tmp_path, restart, code):
    snapshots = {
        phase: samples.make_snapshot(phase)
        for phase in ("baseline", "exact_replay", "modified")
    }
    options = []
    for phase, snapshot in (snapshots | {"restart": restart}).items():
        (tmp_path / phase).write_text(json.dumps(snapshot, indent=2))
        options += [f"--{phase.replace('_', '-')}", tmp_path / phase]
    assert run("verify-replay", *options, "--output", tmp_path / "out") == code


def test_named_query_writes_parquet_output(spark, odd_tables, tmp_path):
    assert run("query", "classify_files", odd_tables.folder, "--output", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path)).count() == len(odd_tables.repo_files)


def test_reconcile_reads_output_of_bucket_graph(spark, odd_tables, tmp_path):
    documents_path = f"{odd_tables.folder}/metadata_docs.parquet"
    reconcile_args = [
        "reconcile",
        tmp_path / "graph",
        documents_path,
        "--output",
        tmp_path / "faults",
    ]
    assert run(*reconcile_args) == 2
    assert run("bucket-graph", odd_tables.folder, "--output", tmp_path / "graph") == 0
    assert run(*reconcile_args) == 1
    expected_mismatches = [
        row for row in audits.reconcile_stores(odd_tables) if not row[-1]
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "faults" / "commit=000001")),
        expected_mismatches,
    )
