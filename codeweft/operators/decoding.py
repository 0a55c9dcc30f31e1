"""Decode topic records into typed events. Supports batch and streaming input without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft import schemas, topics
from codeweft.functions.strict_json import (
    mark_scalars,
    marked_member_to_json,
    unmark_scalars,
    with_parsed_json,
)
from codeweft.functions.times import parse_time

_ALL_PROPERTIES = {
    "properties": schemas.to_struct_type(
        {**schemas.NODE_PROPERTIES, **schemas.EDGE_PROPERTIES}
    )
}
_PAYLOAD_FIELDS = {
    topics.NODES: {**schemas.NODE_PAYLOAD, **_ALL_PROPERTIES},
    topics.EDGES: {**schemas.EDGE_PAYLOAD, **_ALL_PROPERTIES},
    topics.METADATA: schemas.METADATA_PAYLOAD,
    topics.ERRORS: schemas.ERROR_PAYLOAD,
}


def _property_columns(fields: schemas.Fields) -> dict[str, str]:
    return {schemas.property_column(name): f"properties.{name}" for name in fields}


# Maps graph table columns to event fields that are nested or named differently.
_TABLE_COLUMNS = {
    topics.NODES: {"ast_label": "label", **_property_columns(schemas.NODE_PROPERTIES)},
    topics.EDGES: {"edge_type": "type", **_property_columns(schemas.EDGE_PROPERTIES)},
    topics.METADATA: {
        name: f"total_edges.{key}" for key, name in schemas.EDGE_TOTALS.items()
    },
    topics.ERRORS: {},
}
_ELEMENT_ID_COLUMNS = {
    topics.NODES: ["node_id"],
    topics.EDGES: ["edge_id", "source_id", "target_id"],
}
_EXPECTED_JSON_PREFIX = f'{{"schema_version":"{schemas.EVENT_SCHEMA_VERSION}"'
_PROPERTIES_MARKER = ',"properties":{'
_ESCAPED_LETTER_PATTERN = r"\\u00[5-7]"


def _parse_event_fields(
    records: DataFrame,
    payload_fields: schemas.Fields,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Parse the event JSON into columns. Missing fields and type mismatches become null."""
    fields = {**schemas.ENVELOPE_FIELDS, **payload_fields}
    events = with_parsed_json(
        records, "event", "record_value", schemas.to_struct_type(fields)
    ).selectExpr(
        *schemas.TOPIC_LOG,
        f"struct({', '.join(schemas.ARRIVAL_ORDER_FIELDS)}) AS arrival",
        "event IS NOT NULL AS is_object",
        "event.topic AS declared_topic",
        *(f"event.{name}" for name in fields if name != "topic"),
        *(f"event.{field} AS {name}" for name, field in column_mapping.items()),
    )
    return events.withColumn("event_ts", parse_time("event_time"))


def _build_validation_rules(topic_names: Sequence[str]) -> list[tuple[str, str]]:
    """Return the (SQL condition, rejection reason) pairs a record must pass to reach a sink."""
    element_topics = [topic for topic in topic_names if topic in _ELEMENT_ID_COLUMNS]
    required_ids = [
        (topic, name) for topic in element_topics for name in _ELEMENT_ID_COLUMNS[topic]
    ]
    return [
        ("record_value IS NOT NULL", "no_value"),
        ("is_object", "not_object"),
        ("file_id IS NOT NULL", "no_id"),
        *(
            (f"topic != '{t}' OR {name} IS NOT NULL", "no_id")
            for t, name in required_ids
        ),
        ("event_ts IS NOT NULL", "bad_time"),
        *(
            (f"topic != '{t}' OR properties IS NOT NULL", "no_properties")
            for t in element_topics
        ),
    ]


def _decode_topics(records: DataFrame, topic_names: Sequence[str]) -> DataFrame:
    payload_fields, column_mapping = {}, {}
    for topic in topic_names:
        payload_fields |= _PAYLOAD_FIELDS[topic]
        column_mapping |= _TABLE_COLUMNS[topic]
    return _parse_event_fields(
        records.where(F.col("topic").isin(*topic_names)), payload_fields, column_mapping
    )


def decode(records: DataFrame, *topic_names: str) -> DataFrame:
    """Decode the records of the given topics, including invalid records.

    Each row has the record columns, the event fields, the columns of the matching graph
    table, ``event_ts`` and ``arrival``. ``reason`` holds the validation failure that prevents
    any sink from applying the record, and is null for valid records.
    """
    cases = (
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for condition, reason in _build_validation_rules(topic_names)
    )
    return _decode_topics(records, topic_names).withColumn(
        "reason", F.expr(f"CASE {' '.join(cases)} END")
    )


def decode_valid_events(records: DataFrame, *topic_names: str) -> DataFrame:
    """Decode the records of the given topics and keep only those that pass validation."""
    conditions = (
        f"({condition})" for condition, _ in _build_validation_rules(topic_names)
    )
    return _decode_topics(records, topic_names).where(" AND ".join(conditions))


def decode_complete_metadata(
    records: DataFrame, topic: str = topics.METADATA
) -> DataFrame:
    """Decode a metadata topic, keeping events that declare that topic and have no null fields.

    The document store requires no other validation, so an invalid timestamp, for example, passes.
    """
    edge_total_cols = _TABLE_COLUMNS[topics.METADATA]
    # Avoid ``dropna``: Catalyst derives a constraint per subset of the fields in one predicate.
    required_cols = (
        *schemas.ENVELOPE_FIELDS,
        *schemas.METADATA_PAYLOAD,
        *edge_total_cols,
    )
    not_null_checks = (f"{name} IS NOT NULL" for name in required_cols)
    return (
        _parse_event_fields(
            records.where(F.col("topic") == topic),
            schemas.METADATA_PAYLOAD,
            edge_total_cols,
        )
        .where(" AND ".join(["declared_topic = topic", *not_null_checks]))
        .withColumn("document_id", F.col("file_id"))
    )


def with_raw_properties(events: DataFrame) -> DataFrame:
    """Add ``sent``, the raw schema version and properties, to the valid rows from ``decode``.

    The column is a single JSON object that preserves every value as sent. The version comes first,
    so a property with the same name overrides it. Records in the publisher's layout (version first,
    flat properties last) take a substring fast path. All others are parsed a second time.
    """
    value = F.col("record_value")
    is_element = F.col("topic").isin(*topics.ELEMENT_TOPICS)
    tail = F.substring_index(value, _PROPERTIES_MARKER, -1)
    ends_with_flat_object = tail.endswith("}}") & (
        F.instr(tail, "}") == F.length(tail) - 1
    )
    # A later duplicate schema_version key would take precedence, and may use Unicode escapes.
    after_prefix = F.substr(
        value.cast("binary"), F.lit(len(_EXPECTED_JSON_PREFIX))
    ).cast("string")
    may_repeat_version = after_prefix.contains(
        "schema_version"
    ) | after_prefix.contains("\\u00") & after_prefix.rlike(_ESCAPED_LETTER_PATTERN)
    has_expected_version = value.startswith(_EXPECTED_JSON_PREFIX) & ~may_repeat_version
    has_standard_layout = has_expected_version & (
        ~is_element | tail.startswith('"') & ends_with_flat_object
    )
    properties_fragment = F.when(
        is_element, F.concat(F.lit(","), F.rtrim(tail, F.lit("}")))
    )
    fast_path_json = F.when(
        has_standard_layout,
        F.concat_ws("", F.lit(_EXPECTED_JSON_PREFIX), properties_fragment, F.lit("}")),
    )

    needs_parse = F.isnull("reason") & F.isnull("_usual")
    parsed = F.from_json(
        mark_scalars(value), "schema_version STRING, properties STRING"
    )
    members = F.when(
        is_element & (F.col("_parsed.properties") != "{}"),
        F.concat(F.lit(","), F.substr(F.col("_parsed.properties"), F.lit(2))),
    ).otherwise("}")
    version = marked_member_to_json(F.col("_parsed.schema_version"))
    rebuilt_json = F.concat(F.lit('{"schema_version":'), version, members)
    return (
        events.withColumn("_usual", fast_path_json)
        .withColumn("_parsed", F.when(needs_parse, parsed))
        .withColumn(
            "sent",
            F.when(needs_parse, unmark_scalars(rebuilt_json)).otherwise(
                F.col("_usual")
            ),
        )
        .drop("_usual", "_parsed")
    )


def stored_properties_to_json(fields: schemas.Fields) -> Column:
    """Serialize a stored row's non-null properties to JSON, using their event field names."""
    return F.to_json(
        F.struct(*(F.col(schemas.property_column(n)).alias(n) for n in fields))
    )


def as_baseline_versions(stored: DataFrame) -> DataFrame:
    """Add ordering columns to stored rows: their event time, and an arrival before all events."""
    return stored.withColumns(
        {
            "event_ts": parse_time("event_time"),
            "arrival": F.lit(None).cast(schemas.RECENCY_FIELDS["arrival"]),
        }
    )
