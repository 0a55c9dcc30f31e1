"""Test column functions against their Python equivalents."""

from pyspark.sql import functions as F
from codeweft.functions.strict_json import is_json, sum_of_integers, with_parsed_json
from codeweft.functions.times import format_time, parse_time, utc_date
from tests.models.terms import parse_timestamp, normal
from tests.samples import EDGE_CASE_TIMESTAMPS, at
from tests.support import assert_same_rows, make_df


def assert_maps_values(spark, data_type, column_fn, cases):
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert_same_rows(df.select("value", column_fn(F.col("value"))), cases.items())


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    texts = [
        *EDGE_CASE_TIMESTAMPS,
        "0000-01-01T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        None,
    ]
    offsets = ("+19:00", "-23:59", "-00:30", "+24:00", "+05:60")
    texts += [
        f"2025-02-{day}T00:00:00.25{offset}" for offset in offsets for day in (28, 29)
    ]
    assert_maps_values(
        spark,
        "STRING",
        lambda _: parse_time("value"),
        {text: parse_timestamp(text) for text in texts},
    )


def test_timestamps_are_formatted_in_utc_across_dst_transition(spark):
    timestamps = [at(minutes + 0.001) for minutes in range(-420, 240, 30)]
    assert_maps_values(
        spark,
        "TIMESTAMP",
        format_time,
        {ts: f"{ts:%Y-%m-%dT%H:%M}:00.06Z" for ts in timestamps},
    )
    assert_maps_values(
        spark, "TIMESTAMP", utc_date, {ts: ts.date() for ts in timestamps}
    )


def test_json_must_be_exactly_one_value(spark):
    # These malformed inputs are synthetic.
    malformed = [
        '{"a":1} x',
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        '{"a":1}],"x":[1',
        '{"a":1},{}],"x":[1',
        '{"a":1}],"closed":true} junk',
        '{"a":1},"closed"] junk',
        "{'a':1}",
        '{"a":01}',
        '{"a":tru,"b":1}',
        "",
        None,
    ]
    type_mismatches = {
        '{"a":"7","b":7}': (None, "7"),
        '{"a":2.5,"b":[1, 2]}': (None, "[1,2]"),
    }
    type_mismatches['{"a":"7","b":1,"b":2}'] = (None, "2")
    cases = (
        dict.fromkeys(malformed)
        | type_mismatches
        | {' {"b":"\\u00e9","a":1} ': (1, "é")}
    )
    df = make_df(spark, [(text,) for text in cases], "text STRING")
    assert_same_rows(
        with_parsed_json(df, "read", "text", "STRUCT<a INT, b STRING>"), cases.items()
    )
    assert_maps_values(
        spark,
        "STRING",
        is_json,
        {text: text not in malformed for text in [*cases, "null", "3"]},
    )


def test_sum_of_integers_ignores_keys_strings_floats_and_booleans(spark):
    cases = {'{"1":{"2":30,"x\\"4":"5"},"y":[-7,2.5,1e3,true]}': 23, "{}": 0, None: 0}
    cases |= {
        f"[{2**70}, {5 - 2**70}]": 5,
        f"[{2**63}, 1]": None,
        f"[{10**40}, 1]": None,
    }
    assert_maps_values(spark, "STRING", sum_of_integers, cases)
