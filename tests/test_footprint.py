"""Test the jobs' shuffle volume and disk usage, which limit the corpus size they can process."""

import gzip
import json
import random
import re
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from codeweft import schemas, topics
from codeweft.functions.identity import pack_id, unpack_id
from codeweft.operators import call_flow
from codeweft.plans.auditing import capture_snapshots

SAMPLE_PROGRAM = "".join(
    f"def f{n}(a):\n    b = a + {n}\n    return f0(b)\n" for n in range(20)
).encode()


def make_repo_files_df(spark, num_files):
    rows = [("org/repo", f"src/m{n}.py", SAMPLE_PROGRAM) for n in range(num_files)]
    return spark.createDataFrame(rows, schemas.to_ddl(schemas.REPO_FILES))


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def read_stored_keys(directory):
    tables = (
        pq.ParquetFile(path).read(["record_key"])
        for path in directory.rglob("part-*.parquet")
    )
    return {key for table in tables for key in table["record_key"].to_pylist()}


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch):
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "codeweft.storage.scratch.shared_root", lambda spark: str(scratch_dir)
    )
    return scratch_dir


def read_parquet_columns(directory):
    return {
        name
        for path in directory.rglob("part-*.parquet")
        for name in pq.read_schema(path).names
    }


def condense_steps(steps):
    return [
        row[2:]
        for row in call_flow._condense_group(*zip(*((0, 0, *step) for step in steps)))
    ]


def test_assignment_chain_condenses_to_one_step():
    chain = [(n, n + 1, None, None) for n in range(1000)]
    assert condense_steps([(0, 500, None, "p"), *chain]) == [
        (0, 500, None, "p"),
        (0, 500, None, None),
    ]


def test_condensing_steps_preserves_parameter_propagation():
    def propagate(steps):
        return set(call_flow._propagate_parameters([0], *zip(*steps)))

    rng = random.Random(1)
    function_offsets = range(0, 100, 20)
    for _ in range(300):
        steps = [
            (offset + n, offset + 12, None, f"p{offset + n}")
            for offset in function_offsets
            for n in range(2)
        ]
        callees = [None] * 30 + [step[-1] for step in steps]
        for offset in rng.choices(function_offsets, k=80):
            endpoints = (offset + rng.randrange(12), offset + rng.randrange(2, 13))
            steps.append((*endpoints, rng.choice(callees), None))
        assert propagate(condense_steps(steps)) == propagate(steps)


def make_file_edits_df(spark, *contents):
    saved_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (n, "org/repo", "src/m0.py", saved_at, content)
        for n, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, schemas.to_ddl(schemas.FILE_EDITS))


def assert_keys_are_stored_once(topic_log, path):
    assert read_stored_keys(path) == {None}
    for row in topic_log.read().collect():
        assert (
            row.record_key == json.loads(row.record_value)[topics.KEY_FIELDS[row.topic]]
        )


def test_pack_id_halves_hashed_ids_and_round_trips_all_ids(spark):
    digest = "0123456789abcdef" * 4
    ids = [
        f"node_{digest}",
        digest,
        f"é{digest}",
        digest.upper(),
        f"{digest}\n",
        "\x01x",
        "",
        None,
    ]
    df = spark.createDataFrame([(raw_id,) for raw_id in ids], "id STRING")
    rows = df.withColumn("id", pack_id("id")).select("id", unpack_id("id")).collect()
    assert [unpacked_id for _, unpacked_id in rows] == ids
    assert len(rows[0].id) == 38


def test_bulk_audit_writes_one_compressed_snapshot_per_target(
    spark, odd_tables, scratch
):
    audit_ids = [
        row.audit_id for row in capture_snapshots(spark, odd_tables.folder).collect()
    ]
    contents = (
        gzip.decompress(path.read_bytes()) for path in scratch.rglob("part-*.gz")
    )
    stored_ids = [
        json.loads(line)["audit_id"]
        for content in contents
        for line in content.splitlines()
    ]
    assert audit_ids and sorted(stored_ids) == sorted(audit_ids)
