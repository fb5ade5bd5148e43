"""Parsing of JSON text that should be an array of objects but may be any value or malformed.

All parsing uses ``from_json``, which would convert numbers to doubles and reformat them. To avoid
this, numbers are wrapped in marker-prefixed strings before parsing and restored afterwards. A value
therefore has the same text on every parsing path, and numbers keep their original digits.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_TYPES = ("array", "boolean", "number", "object", "string")

# Schemas that read all top-level fields of an object, as strings or as type-preserving variants.
STRING_MAP_TYPE = "map<string, string>"
VARIANT_MAP_TYPE = "map<string, variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON token patterns. Integers other than -0 round-trip through the parser unchanged.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?+"
_NUMBER = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+{_EXPONENT}"
_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"

# Empty values that an API may return to signal the end of pagination.
_EMPTY = rf'\[{_SPACE}\]|\{{{_SPACE}\}}|""|-?0(?:\.0++)?+{_EXPONENT}|false|null'
_VALUE_END = rf"(?={_SPACE}[,\]}}])"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER})*+)({_NUMBER}){_VALUE_END}'
)
# Cheap pre-check: every number that needs a marker ends with this pattern.
_NUMBER_END = rf"[.eE+-][0-9]++{_VALUE_END}"
# Random, so a collision with input data is extremely unlikely.
_NUMBER_MARKER = uuid.uuid4().hex


def string_struct_schema(keys: Iterable[str]) -> str:
    """Build a DDL schema that reads ``keys``: strings unescaped, other values as JSON text."""
    return "struct<{}>".format(", ".join(f"{key}: string" for key in keys))


def parse_array(text: Column, object_type: str) -> Column:
    """Parse ``text`` as a JSON array and return a struct with the following fields.

    * ``is_json``: whether the text is exactly one complete JSON value.
    * ``is_empty``: whether that value is [], {}, "", 0, false or null.
    * ``elements``: the array elements parsed as ``object_type``, with null for non-objects.
      Null if the value is not an array.

    ``object_type`` must be a map type or a ``string_struct_schema`` that includes ``id``.
    """

    def parse_elements(source: Column) -> Column:
        return F.coalesce(
            _parse_objects(source, object_type), _parse_mixed(source, object_type)
        )

    def build_result(source: Column, objects: Column) -> Column:
        is_empty = F.coalesce(
            source.rlike(rf"\A{_SPACE}(?:{_EMPTY}){_SPACE}\z"), F.lit(False)
        )
        is_json = objects.isNotNull() | _is_single_json_value(source)
        return F.struct(
            is_json.alias("is_json"),
            is_empty.alias("is_empty"),
            objects.alias("elements"),
        )

    def parse(source: Column) -> Column:
        if object_type == VARIANT_MAP_TYPE:
            return parse_elements(source)
        restore = (
            _restore_map_numbers
            if object_type == STRING_MAP_TYPE
            else _make_struct_restorer(object_type)
        )
        return _parse_preserving_numbers(
            source, parse_elements, lambda parsed: F.transform(parsed, restore)
        )

    return let(
        text,
        lambda source: let(
            parse(source), lambda objects: build_result(source, objects)
        ),
    )


def parse_object_fields(object_text: Column) -> Column:
    """Parse a JSON object into a map, with strings unescaped and other values as JSON text."""
    return _parse_preserving_numbers(
        object_text,
        lambda text: F.from_json(text, STRING_MAP_TYPE),
        _restore_map_numbers,
    )


def get_nested_field(object_text: Column, parent_key: str, key: str) -> Column:
    """Extract ``parent_key.key`` in a single parse, formatted as in ``parse_object_fields``."""
    schema = f"struct<{parent_key}: {string_struct_schema([key])}>"
    return _parse_preserving_numbers(
        object_text,
        lambda text: F.from_json(text, schema)[parent_key][key],
        _restore_numbers,
    )


def object_texts(array_text: Column) -> Column:
    """Split a JSON array, with strings unescaped and other elements as single-line JSON."""
    return _parse_preserving_numbers(
        array_text,
        _split_json_array,
        lambda texts: F.transform(texts, _restore_numbers),
    )


def element_texts(array_text: Column) -> Column:
    """Split a JSON array into single-line JSON elements, including strings and nulls."""

    def as_json(text: Column, blanked: Column) -> Column:
        return F.when(
            blanked.isNull() | (blanked == ""), to_json_string(text)
        ).otherwise(text)

    return F.zip_with(
        object_texts(array_text), _split_with_blanked_strings(array_text), as_json
    )


def to_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal, or as ``null`` if it is null."""
    array_text = F.to_json(F.array(text))
    return F.substring(array_text, 2, F.length(array_text) - 2)


def to_json_line(envelope_cols: Iterable[str], record_text: Column) -> Column:
    """Build a JSON object with ``record_text`` under "record", followed by ``envelope_cols``."""
    members = F.substr(
        F.to_json(F.struct(*envelope_cols), {"ignoreNullFields": "false"}), F.lit(2)
    )
    return F.concat(F.lit('{"record":'), record_text, F.lit(","), members)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def variant_to_json_type(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to one of ``JSON_TYPES``, or to null for JSON null."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type != "VOID", "number")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced.

    Bind any other columns that ``func`` needs the same way: inside it, they can be shadowed by
    aliases in the same select.
    """
    return F.transform(F.array(value), func)[0]


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Wrap ``text`` in a JSON array ending in a sentinel, and return the array and the sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel, a hash
    of the text, appears in the second element only if exactly one value precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    return (
        F.concat(F.lit("["), text, F.lit(',[{"id":"'), sentinel, F.lit('"}]]')),
        sentinel,
    )


def _is_single_json_value(text: Column) -> Column:
    wrapped, sentinel = _wrap_with_sentinel(text)
    return F.get(_split_json_array(wrapped), 1).eqNullSafe(
        F.format_string('[{"id":"%s"}]', sentinel)
    )


def _parse_objects(text: Column, object_type: str) -> Column:
    """Parse a single array of objects and nulls in one pass; return null for other input."""
    wrapped, sentinel = _wrap_with_sentinel(text)

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.get(F.get(parsed, 1), 0)["id"].cast("string") == sentinel,
            F.get(parsed, 0),
        )

    return let(
        F.from_json(wrapped, f"array<array<{object_type}>>", _STRICT_JSON_OPTIONS),
        unwrap,
    )


def _parse_mixed(text: Column, object_type: str) -> Column:
    """Parse a single array of any values element by element; return null for other input."""
    objects = F.zip_with(
        _split_json_array(text),
        _split_with_blanked_strings(text),
        lambda item, blanked: F.when(
            blanked.startswith("{"), F.from_json(item, object_type)
        ),
    )
    return F.when(text.rlike(rf"\A{_SPACE}\[") & _is_single_json_value(text), objects)


def _split_json_array(array_text: Column) -> Column:
    return F.from_json(array_text, "array<string>", _STRICT_JSON_OPTIONS)


def _split_with_blanked_strings(array_text: Column) -> Column:
    """Split a JSON array with all strings emptied, so they cannot be mistaken for other types."""
    return _split_json_array(F.regexp_replace(array_text, _STRING, '""'))


def _parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column], restore: Callable[[Column], Column]
) -> Column:
    """Mark the numbers in ``text``, apply ``parse``, then apply ``restore`` if any were marked."""

    def parse_marked(marked: Column, has_markers: Column) -> Column:
        return let(
            parse(marked),
            lambda value: F.when(has_markers, restore(value)).otherwise(value),
        )

    def mark_and_parse(raw_text: Column) -> Column:
        marked_text = F.regexp_replace(
            raw_text, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
        )
        marked_text = F.when(raw_text.rlike(_NUMBER_END), marked_text).otherwise(
            raw_text
        )
        return let(marked_text, lambda marked: parse_marked(marked, marked != raw_text))

    return let(text, mark_and_parse)


def _restore_numbers(value: Column) -> Column:
    unmarked = F.regexp_replace(
        value, rf'"{_NUMBER_MARKER}([^"]*+)"|\A{_NUMBER_MARKER}', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def _restore_map_numbers(fields: Column) -> Column:
    return F.transform_values(fields, lambda _, value: _restore_numbers(value))


def _make_struct_restorer(struct_type: str) -> Callable[[Column], Column]:
    names = StructType.fromDDL(struct_type).names
    return lambda fields: F.when(
        fields.isNotNull(),
        F.struct(*(_restore_numbers(fields[name]).alias(name) for name in names)),
    )
