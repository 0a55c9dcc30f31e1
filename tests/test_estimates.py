"""Test sketches against their error bounds and ML models against simple baselines."""

from collections import Counter
from math import exp, log1p
from random import Random

import numpy as np
import pytest

from codeweft import schemas
from codeweft.plans import log
from tests import samples
from tests.models.terms import EDGE_TOTAL_COLUMNS, METADATA, Tables, group_by
from tests.support import write_table

SIZE_COLUMNS = f"file_size_bytes total_nodes {EDGE_TOTAL_COLUMNS}"


@pytest.fixture(scope="module")
def workload(spark, tmp_path_factory):
    """Generate metadata for three file profiles, with parse time a noisy power law of file size."""
    rng, events = Random(11), []
    for _ in range(6000):
        node_count = int(exp(rng.uniform(3, 8)))
        edge_ratios = rng.choice(
            [(0.02, 0.01, 0.0), (0.15, 0.03, 0.1), (0.1, 0.5, 0.03)]
        )
        edge_counts = [
            node_count - 1,
            *(int(node_count * ratio * rng.uniform(0.7, 1.3)) for ratio in edge_ratios),
        ]
        events.append(
            samples.make_event(
                METADATA,
                path=f"{int(rng.paretovariate(0.25))}.py",
                repo=rng.choice(["large"] * 30 + ["small"]),
                file_size_bytes=int(node_count * rng.uniform(4, 9)),
                total_nodes=rng.choice([node_count] * 50 + [0, -1, None]),
                total_edges=dict(zip(schemas.EDGE_FAMILIES, edge_counts)),
                parse_status=rng.choice(["success"] * 20 + ["error"]),
                parse_duration_ms=rng.choice(
                    [0.05 * node_count**0.9 * rng.lognormvariate(0, 0.5)] * 50 + [-1]
                ),
            )
        )
    data_dir = tmp_path_factory.mktemp("workload")
    write_table(
        data_dir / "topic_log.parquet", samples.records(events), schemas.TOPIC_LOG
    )
    return Tables(data_dir)


@pytest.fixture(params=["workload", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["workload", "provided_tables"])
def varied(request):
    """Return tables with enough distinct files to train a model."""
    return request.getfixturevalue(request.param)


def get_successful_events(tables, non_negative_columns):
    successful = (event for event in tables.complete if event.parse_status == "success")
    return [event for event in successful if min(event.pick(non_negative_columns)) >= 0]


def get_keyed_records(tables):
    return [record for record in tables.topic_log if record.record_key is not None]


def test_key_cardinality_is_within_five_percent(spark, tables):
    by_period = group_by(
        get_keyed_records(tables),
        lambda record: (record.topic, str(record.logged_at.date())),
    )
    by_period |= group_by(
        get_keyed_records(tables), lambda record: (record.topic, "all")
    )
    rows = log.approx_topic_cardinality(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(by_period)
    for row in rows:
        exact_count = len({record.record_key for record in by_period[row[:2]]})
        assert row.records == len(by_period[row[:2]])
        assert abs(row.distinct_keys - exact_count) <= max(2, 0.05 * exact_count)


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, tables):
    hot_keys_by_topic = group_by(
        log.hot_record_keys(spark, tables.folder).collect(), "topic"
    )
    for topic, records in group_by(get_keyed_records(tables), "topic").items():
        counts, total = Counter(record.record_key for record in records), len(records)
        assert {row.record_key for row in hot_keys_by_topic[topic]} >= {
            k for k in counts if counts[k] >= total / 100
        }
        for row in hot_keys_by_topic[topic]:
            assert row.topic_records == total
            assert (
                abs(row.records - counts[row.record_key])
                <= total / 200
                <= counts[row.record_key]
            )


def test_quantiles_are_within_rank_error_bound(spark, tables):
    events_by_repo = group_by(
        get_successful_events(tables, "parse_duration_ms"), "repo_id"
    )
    rows = log.parse_duration_quantiles(spark, tables.folder).collect()
    assert sorted(row.repo_id for row in rows) == sorted(events_by_repo)
    for row in rows:
        durations = sorted(
            event.parse_duration_ms for event in events_by_repo[row.repo_id]
        )
        assert (row.records, row.max_ms) == (len(durations), durations[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * row.records) for rank in ranks)
                <= 0.005 * row.records + 1
            )


def test_predictions_on_held_out_files_match_least_squares(spark, varied):
    splits = group_by(
        get_successful_events(varied, f"{SIZE_COLUMNS} parse_duration_ms"),
        lambda e: e.file_id[-1] in "012",
    )
    features = {
        is_test: np.array(
            [[1, *map(log1p, e.pick(SIZE_COLUMNS))] for e in splits[is_test]]
        )
        for is_test in splits
    }
    targets = {
        is_test: np.log1p([e.parse_duration_ms for e in splits[is_test]])
        for is_test in splits
    }
    baseline_errors = (
        features[True] @ np.linalg.lstsq(features[False], targets[False])[0]
        - targets[True]
    )

    rows = (
        log.predict_parse_duration(spark, varied.folder)
        .orderBy("record_offset")
        .collect()
    )
    assert [row.record_offset for row in rows] == [
        event.record_offset for event in splits[True]
    ]
    errors = np.log1p([row.predicted_ms for row in rows]) - targets[True]
    assert np.linalg.norm(errors) == pytest.approx(
        np.linalg.norm(baseline_errors), rel=1e-3
    )
    assert all(row.is_slow == (row.actual_ms > 3 * row.predicted_ms) for row in rows)


def test_clusters_converge_and_beat_quartile_baseline(spark, varied):
    latest = {
        e.file_id: e
        for e in get_successful_events(varied, EDGE_TOTAL_COLUMNS)
        if e.total_nodes > 0
    }
    rows = log.cluster_file_shapes(spark, varied.folder).collect()
    expected_features = {
        file_id: tuple(n / e.total_nodes for n in e.pick(EDGE_TOTAL_COLUMNS)[1:])
        for file_id, e in latest.items()
    }
    assert {row.file_id: row[1:4] for row in rows} == expected_features

    def compute_inertia(groups):
        return sum(((members - members.mean(0)) ** 2).sum() for members in groups)

    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    clusters = [points[labels == label] for label in range(4)]
    nearest_cluster = np.argmin(
        [((points - members.mean(0)) ** 2).sum(1) for members in clusters], 0
    )
    assert (nearest_cluster == labels).mean() >= 0.95
    quartiles = np.array_split(points[points[:, points.var(0).argmax()].argsort()], 4)
    assert compute_inertia(clusters) <= compute_inertia(quartiles)


@pytest.mark.parametrize("files", [0, 1, 40])
def test_models_handle_few_or_identical_files(spark, tmp_path, files):
    events = [samples.make_event(METADATA, path=f"{i}.py") for i in range(files)]
    write_table(
        tmp_path / "topic_log.parquet", samples.records(events), schemas.TOPIC_LOG
    )
    labels = [
        row.cluster_id
        for row in log.cluster_file_shapes(spark, str(tmp_path)).collect()
    ]
    assert labels == labels[:1] * files
    predictions = [
        row.predicted_ms
        for row in log.predict_parse_duration(spark, str(tmp_path)).collect()
    ]
    assert predictions == pytest.approx(
        [1.5] * sum(event["file_id"][-1] in "012" for event in events)
    )
