"""Strict JSON parsing on top of ``from_json``.

``from_json`` alone ignores any content after the first value, and reports a type mismatch in
the same way as a syntax error. Here a string is valid only if it is exactly one JSON value,
while a field of the wrong type is simply parsed as null.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_OBJECT = "MAP<STRING, STRING>"
STRING_MARKER = "~"
_NUMBER_MARKER = "#"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UNTIL_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"(?=\s*:))*+)'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Randomly generated per process and never persisted, so no input can contain it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def evaluate_once(value: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    Catalyst inlines an aliased expression into every filter that it pushes down past the alias,
    but it does not push filters through a generator.
    """
    return F.explode(F.array(value))


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap ``text`` in a sentinel-keyed JSON array, followed by a sentinel element.

    Trailing content causes a syntax error, adds elements, or closes the array before the sentinel.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col`` using ``schema``, a STRUCT or ``RAW_OBJECT``.

    Invalid JSON gives null. A second parse distinguishes syntax errors from type mismatches, and
    runs only on rows that the first parse flagged as corrupt.
    """
    items = F.col("_frame")[_SENTINEL]
    value = F.get(items, 0)
    if schema != RAW_OBJECT:
        schema = f"{schema.removesuffix('>')}, {_SENTINEL} BOOLEAN>"
        value = value.dropFields(_SENTINEL)
    parsed = F.from_json(
        _wrap_with_sentinel(text),
        f"{_SENTINEL} ARRAY<{schema}>, flaw STRING",
        _JSON_OPTIONS,
    )
    is_single_value = (F.size(items) == 2) & F.isnotnull(F.get(items, 1)[_SENTINEL])
    syntax_error = F.from_json(_wrap_with_sentinel(text), "flaw STRING", _JSON_OPTIONS)[
        "flaw"
    ]
    is_well_formed = F.isnull("_frame.flaw") | F.isnull(syntax_error)
    return (
        df.withColumn("_frame", evaluate_once(parsed))
        .withColumn(
            output_col, evaluate_once(F.when(is_single_value & is_well_formed, value))
        )
        .drop("_frame")
    )


def with_raw_object(df: DataFrame, output_col: str, text: str) -> DataFrame:
    """Parse the JSON object in column ``text`` into a map ``output_col`` that preserves JSON types.

    String members are prefixed with ``STRING_MARKER``, nulls stay null, and any other value is
    kept as JSON text, in which strings are marked too. Parsing members as variants would also
    preserve the types, but at several times the cost.
    """
    return with_parsed_json(df, output_col, _mark_strings(text), RAW_OBJECT)


def _mark_strings(text: Column | str) -> Column:
    string_pattern = f'{_UNTIL_STRING_VALUE}"({_STRING_BODY}")'
    return F.regexp_replace(text, string_pattern, f'$1"{STRING_MARKER}$2')


def mark_scalars(text: Column | str) -> Column:
    """Encode the strings and numbers in valid JSON as marked strings, so parsing cannot alter them."""
    number_pattern = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([-\d][-+.eE\d]*+)'
    return F.regexp_replace(
        _mark_strings(text), number_pattern, f'$1"{_NUMBER_MARKER}$2"'
    )


def unmark_scalars(text: Column) -> Column:
    """Undo ``mark_scalars``."""
    scalar_pattern = (
        f'(?:("){STRING_MARKER}({_STRING_BODY}")|"{_NUMBER_MARKER}([^"]*+)")'
    )
    return F.regexp_replace(text, _UNTIL_STRING_VALUE + scalar_pattern, "$1$2$3$4")


def marked_member_to_json(member: Column) -> Column:
    """Serialize a member of ``mark_scalars`` output, parsed as a string, back to JSON."""
    quoted = F.btrim(F.to_json(F.array(member)), F.lit("[]"))
    is_scalar = F.isnull(member) | F.substring(member, 1, 1).isin(
        STRING_MARKER, _NUMBER_MARKER
    )
    return F.when(is_scalar, quoted).otherwise(member)


def parse_raw_members(text: Column | str) -> Column:
    """Parse a valid JSON object into an array of ``name``, ``type``, ``value`` structs.

    Member order and duplicate keys are preserved. Strings are unquoted, nulls stay null, and any
    other value is compact JSON with its numbers unchanged.
    """

    def to_member_struct(member: Column) -> Column:
        value = member["value"]
        first_char = F.substring(member["value"], 1, 1)
        json_type = (
            F.when(first_char == STRING_MARKER, "string")
            .when(first_char == _NUMBER_MARKER, "number")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(F.isnotnull(value), "boolean")
        )
        scalar = F.when(
            first_char.isin(STRING_MARKER, _NUMBER_MARKER), F.substr(value, F.lit(2))
        )
        unmarked = scalar.otherwise(unmark_scalars(value))
        return F.struct(
            member["key"].alias("name"),
            json_type.alias("type"),
            unmarked.alias("value"),
        )

    return F.transform(
        F.map_entries(F.from_json(mark_scalars(text), RAW_OBJECT)), to_member_struct
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type."""

    def is_single_value(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return (
            F.isnull(parsed["flaw"])
            & (F.size(items) == 2)
            & F.get(items, 1).contains(_SENTINEL)
        )

    parsed = F.from_json(
        _wrap_with_sentinel(text),
        f"{_SENTINEL} ARRAY<STRING>, flaw STRING",
        _JSON_OPTIONS,
    )
    return F.exists(F.array(parsed), is_single_value).eqNullSafe(True)


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant with normalized key order and no null members. JSON null gives null."""
    null_member_pattern = rf'(?<=[{{,])"{_STRING_BODY}":null,?'
    text = F.regexp_replace(
        F.regexp_replace(F.to_json(value), null_member_pattern, ""), ",}", "}"
    )
    return F.when(~F.is_variant_null(value), text)


def sum_of_integers(text: Column) -> Column:
    """Sum the integers at any depth of a JSON string. Null input gives 0.

    Strings are matched as whole tokens so that digits inside keys and string values are skipped.
    Returns null, never a partial sum, if the total exceeds 64 bits or an integer exceeds 38 digits.
    """
    token_pattern = F.lit(rf'"{_STRING_BODY}"|-?\d[-+.eE\d]*')
    decimal_type = "decimal(38, 0)"
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), token_pattern, 0)
    return F.aggregate(
        F.filter(tokens, lambda token: token.rlike(r"\A-?\d+\z")),
        F.lit(0).cast(decimal_type),
        lambda acc, x: F.try_add(acc, x.try_cast(decimal_type)),
    ).try_cast("bigint")


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
