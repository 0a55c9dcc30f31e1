"""Test that a skewed join key is split across tasks even when neither side can be broadcast."""

from codeweft.operators.joins import skewed_join
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def test_skewed_join_is_split_between_aggregations_on_join_key(as_if_large):
    df = as_if_large.range(60_000).selectExpr(
        "IF(id % 10 = 0, id % 300, -1) AS key", "id"
    )
    means_df = df.groupBy("key").agg({"id": "avg"}).toDF("key", "mean")

    def count_above_mean(joined_df):
        return joined_df.where("id > mean").groupBy("key").count()

    plain_join_df = count_above_mean(df.join(means_df, "key"))
    skew_join_df = count_above_mean(skewed_join(df, means_df, ["key"]))
    assert "skew=true" not in get_physical_plan(plain_join_df)
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert_same_rows(skew_join_df, collect_tuples(plain_join_df))
