"""Strict, lossless JSON parsing with Spark's built-in parser.

This module works around two ``from_json`` limitations. First, it ignores content after the first
value, so the input is wrapped in an envelope that is valid only for a single complete value.
Second, when returning values as strings it reformats decimals and strips the quotes from array
elements, so these are masked as sentinel-tagged strings before parsing and restored afterwards.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomly generated per process to avoid collisions with payload data. Never appears in the output.
_SENTINEL = f"m{secrets.token_hex(12)}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_MEMBER_PATTERN = rf'"{_STRING_BODY_PATTERN}"\s*+:\s*+(?:"{_STRING_BODY_PATTERN}")?+'
_INTEGER_PATTERN = r"(?:0|-?+[1-9]\d*+)(?![.eE])"
_NEXT_MASK_TARGET_PATTERN = rf'\G((?:{_MEMBER_PATTERN}|[^"\d-]++|{_INTEGER_PATTERN})*+)(?:({_NUMBER_PATTERN})(?!\s*+:)|"({_STRING_BODY_PATTERN})")'
# Masking is only needed for input with an array, an unquoted float or a negative zero.
_NEEDS_MASK_PATTERN = r"\[|:\s*+(?:-0|-?+\d++[.eE])"
_MASK_PATTERN = rf'"?{_SENTINEL}([-+.\deE]+){_SENTINEL}"?|{_SENTINEL}{_SENTINEL}'


def _unmask(text: Column) -> Column:
    return F.when(
        text.contains(_SENTINEL), F.regexp_replace(text, _MASK_PATTERN, "$1")
    ).otherwise(text)


def _parse_masked_object(
    text: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Mask and parse ``text``, then apply ``extract``. ``schema`` must allow a ``_SENTINEL`` field."""
    masked = F.regexp_replace(
        text, _NEXT_MASK_TARGET_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}$3"'
    )
    masked = F.when(text.rlike(_NEEDS_MASK_PATTERN), masked).otherwise(text)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), masked, F.lit(f',{{"{_SENTINEL}":"end"}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, broken string", _STRICT_JSON_OPTIONS
    )

    def unwrap(envelope: Column) -> Column:
        payload, end_marker = (F.get(envelope[_SENTINEL], index) for index in range(2))
        is_valid = envelope["broken"].isNull() & end_marker[_SENTINEL].isNotNull()
        return F.when(is_valid & payload.isNotNull(), extract(payload))

    return F.get(F.transform(F.array(parsed), unwrap), 0)


def parse_object(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse ``text`` into a struct of ``field_names``, or a map of all fields by default. Return null
    unless it is a single complete JSON object. Values are strings; numbers keep their formatting.
    """
    if field_names is None:
        return _parse_masked_object(
            text,
            "map<string, string>",
            lambda fields: F.transform_values(fields, lambda _, value: _unmask(value)),
        )
    return _parse_masked_object(
        text,
        f"struct<{', '.join(f'{name}: string' for name in (*field_names, _SENTINEL))}>",
        lambda fields: F.struct(
            *(_unmask(fields[name]).alias(name) for name in field_names)
        ),
    )


def extract_array_field(text: Column, field_name: str) -> Column:
    """Extract the elements of ``field_name`` as JSON strings. Return null unless ``text`` is a
    single complete JSON object and the field is an array."""

    def serialize_element(element: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(element)), F.lit("[]"))
        is_string = element.startswith(_SENTINEL * 2)
        return F.coalesce(
            _unmask(F.when(is_string, quoted).otherwise(element)), F.lit("null")
        )

    schema = f"struct<{field_name}: array<string>, {_SENTINEL}: string>"
    return _parse_masked_object(
        text, schema, lambda fields: F.transform(fields[field_name], serialize_element)
    )
