"""Strict parsing of JSON strings into typed values.

By itself, ``from_json`` accepts trailing content, returns partial results for malformed records
and rejects quoted numbers. This module wraps the input in an envelope whose final sentinel field
is reached only if the input is exactly one value. Integers are read as strings, then validated.

Input could inject JSON that closes the envelope's array and spoofs the remaining fields. Such
input is also parsed as an object field value. No trailing content is valid in both an array and
an object, so only a single JSON value passes both checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def decode(text: Column, data_type: StructType | ArrayType) -> Column:
    """Parse ``text`` as a JSON object or array of objects, returning null for any other input.

    Missing fields and type mismatches become null without affecting other fields.
    """

    def unwrap(envelope: Column) -> Column:
        # A corrupt record may be a syntax error or just a field type mismatch. The second parse
        # distinguishes the two and runs only for those few rows.
        is_valid = _is_valid_envelope(envelope, data_type) | _matches_top_level_type(
            text, data_type
        )
        value = _cast_to_schema(get(envelope["body"], 0), data_type)
        return when(is_valid & _is_envelope_intact(text), value)

    # Wrap the envelope in a single-element array so it is parsed once for all references.
    return transform(
        array(_parse(text, _integers_to_string_schema(data_type))), unwrap
    )[0]


def is_valid_json(text: Column, data_type: StructType | ArrayType) -> Column:
    """Check that ``text`` is one valid JSON object or array of objects, ignoring field types."""
    return _matches_top_level_type(text, data_type) & _is_envelope_intact(text)


def _is_envelope_intact(text: Column) -> Column:
    """Check that ``text`` does not break out of the envelope.

    Only input with a comma after a closing bracket can do so, so other rows skip this parse.
    """
    wrapped = concat(lit('{"body":'), text, lit(',"end_of_body":true}'))
    parsed = array(
        from_json(wrapped, "end_of_body boolean, problem string", _STRICT_JSON_OPTIONS)
    )
    is_complete = exists(parsed, lambda x: x["end_of_body"] & x["problem"].isNull())
    return ~text.rlike(r"\]\s*,") | coalesce(is_complete, lit(False))


def _matches_top_level_type(text: Column, data_type: StructType | ArrayType) -> Column:
    schema = (
        ArrayType(StructType()) if isinstance(data_type, ArrayType) else StructType()
    )
    return exists(
        array(_parse(text, schema)),
        lambda parsed: _is_valid_envelope(parsed, data_type),
    )


def _parse(text: Column, data_type: DataType) -> Column:
    envelope_schema = (
        StructType()
        .add("body", ArrayType(data_type))
        .add("end_of_body", BooleanType())
        .add("problem", StringType())
    )
    wrapped = concat(lit('{"body":['), text, lit('],"end_of_body":true}'))
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_envelope(envelope: Column, data_type: DataType) -> Column:
    value = get(envelope["body"], 0)
    is_valid = (
        envelope["problem"].isNull()
        & envelope["end_of_body"].isNotNull()
        & value.isNotNull()
        & (size(envelope["body"]) == 1)
    )
    if isinstance(data_type, ArrayType):
        return is_valid & forall(value, lambda element: element.isNotNull())
    return is_valid


def _integers_to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, _integers_to_string_schema(f.dataType))
            for f in data_type
        ]
        return StructType(fields)
    if isinstance(data_type, ArrayType):
        return ArrayType(_integers_to_string_schema(data_type.elementType))
    return StringType() if isinstance(data_type, IntegralType) else data_type


def _cast_to_schema(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_to_schema(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_to_schema(element, data_type.elementType)
        )
    if isinstance(data_type, IntegralType):
        return when(value.rlike(_INTEGER_PATTERN), value.try_cast(data_type))
    return value
