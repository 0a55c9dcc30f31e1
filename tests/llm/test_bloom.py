import pytest

from codeweft.llm import bloom
from tests.support import get_physical_plan, collect_tuples


@pytest.mark.parametrize(
    ("most_words", "most_suspects"), [(bloom.MOST_WORDS, 1400), (2, 10_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, most_words, most_suspects
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    splits = bloom.split_by_bloom_filter(spark.range(10_000), spark.range(1000), "id")
    candidates, non_members = ([key for (key,) in collect_tuples(df)] for df in splits)
    assert sorted(candidates + non_members) == list(range(10_000))
    assert min(non_members, default=1000) >= 1000 and len(candidates) <= most_suspects
    assert "Exchange hashpartitioning" not in get_physical_plan(splits[1])
