"""Test that ordered scans match plain window functions while splitting hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from codeweft.operators import ordering
from tests.models.terms import sha256_hex
from tests.support import assert_same_rows, make_df, get_physical_plan


@pytest.fixture(scope="module")
def values():
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 5 + ["a", "z"]
    return [
        (rng.choice(keys), step, rng.choice([None, rng.randrange(1000)]))
        for step in range(600)
    ]


@pytest.fixture
def rows(spark, values):
    return make_df(spark, values, "key STRING, step INT, value INT")


def test_running_aggregates_accumulate_across_slices(rows, values):
    value_col = F.col("value")
    aggregates = {
        "sum": ordering.total(value_col),
        "max": ordering.running_max(value_col),
        "min": ordering.running_min(value_col),
    }
    expected = []
    for row in values:
        preceding = [
            v
            for key, step, v in values
            if key == row[0] and step > row[1] and v is not None
        ]
        expected.append(
            (
                *row,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
    assert_same_rows(
        ordering.with_running_aggregates(rows, ["key"], [F.desc("step")], **aggregates),
        expected,
    )


def test_hot_key_is_split_across_slices(rows):
    sliced_rows = ordering.assign_range_slices(rows, ["key"], ["step"]).collect()
    assert (
        len({row[ordering.SLICE_COLUMN] for row in sliced_rows if row.key == "hot"}) > 1
    )


def test_top_n_and_latest_per_key_reduce_before_shuffle(rows):
    assert "Partial" in get_physical_plan(
        ordering.top_n_per_key(rows, ["key"], ["step"], 3, "rank")
    )
    assert "partial_max_by" in get_physical_plan(
        ordering.latest_per_key(rows, ["key"], ["step"])
    )
