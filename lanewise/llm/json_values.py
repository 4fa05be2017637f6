"""Canonical JSON and JSON Schema validation, as native expressions on VARIANT values.

Spark decodes VARIANT strings with the JVM's default charset. To prevent an executor's locale from corrupting them,
parsed values are kept in ASCII: every non-ASCII byte is escaped as DEL plus two hex digits. DEL is the highest ASCII
character, so keys still sort by code point.
"""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    ltrim,
    map_contains_key,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    right,
    rtrim,
    sha1,
    size,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from lanewise.llm.rows import let

_ESCAPE_MARKER = "\x7f"
_NON_ASCII_PATTERN = r"(?:[^\x00-\x7e]|\\u(?!00(?:[0-6]|7[^fF]))\p{XDigit}{4})++"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?"
# Spark parses a number losslessly if it has no exponent and at most this many digits.
_MAX_EXACT_DIGITS = 38
_EXPONENT_OR_LONG_NUMBER_PATTERN = r"\d[eE][+-]?\d|\d{19}"
_LONE_SURROGATE_PATTERN = r"(?si)\A(?:[^\\]++|\\ud[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}|\\(?!ud[89a-f]).)*+\\u"

# Regex matching the canonical JSON text of each JSON Schema type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"[-\d]",
    "integer": r"-?\d+(\.\d+E\d+)?\z",
}
# Maps each limit keyword to the type it applies to and the comparison a valid value must satisfy.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    *_LIMIT_KEYWORDS,
    *_OBJECT_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def parse(text: Column) -> Column:
    """Parse ``text`` into this module's escaped VARIANT form, or null unless it is a single, lossless JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an array and followed
    by a sentinel: its own hash, which it cannot contain. Duplicate keys are treated as malformed unless the session
    sets ``spark.sql.variant.allowDuplicateKeys``.
    """

    def escape_segment(segment: Column) -> Column:
        decoded = get(
            from_json(concat(lit('["'), segment, lit('"]')), "array<string>"), 0
        )
        escaped = translate(url_encode(decoded), "%", _ESCAPE_MARKER)
        return when(segment.rlike(rf"\A{_NON_ASCII_PATTERN}"), escaped).otherwise(
            segment
        )

    segments = regexp_extract_all(
        _normalize_numbers(text),
        lit(rf"(?s){_NON_ASCII_PATTERN}|\\.?|[\x00-\x5b\x5d-\x7e]++"),
        0,
    )
    sentinel = concat(lit('"'), sha1(text), lit('"'))
    wrapped = concat(
        lit("["),
        array_join(transform(segments, escape_segment), ""),
        lit(","),
        sentinel,
        lit("]"),
    )
    return let(
        array_elements(try_parse_json(wrapped)),
        lambda elements: when(
            (size(elements) == 2) & (to_json(get(elements, 1)) == sentinel),
            get(elements, 0),
        ),
    )


def is_lossy(text: Column) -> Column:
    """Check whether parsing would alter a value: a number that does not fit a double, or an unpaired surrogate."""
    return text.isNotNull() & _normalize_numbers(text).isNull()


def get_member(value: Column, key: str) -> Column:
    """Return the object member named ``key``, or null if it is missing. The key must be plain ASCII."""
    return try_variant_get(value, f"$.{key}", "variant")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return when(
        _has_type(value, "string"), _unescape_non_ascii(value.try_cast("string"))
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize to JSON with sorted keys, normalized numbers, and no whitespace or unnecessary escapes."""
    return _unescape_non_ascii(to_json(value))


def to_json_literal(text: Column) -> Column:
    """Serialize a scalar or an array of scalars to JSON text. Null input returns null."""
    return when(
        text.isNotNull(), regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)
    )


def json_array(items: Column) -> Column:
    """Build a JSON array from serialized JSON values."""
    return concat(lit("["), array_join(items, ","), lit("]"))


def json_object(**members: Column) -> Column:
    """Build a canonical JSON object from serialized JSON values, omitting null members."""
    pairs = [concat(lit(f'"{name}":'), members[name]) for name in sorted(members)]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a value's JSON Schema violations, such as ``required: $.city``. A missing value has none.

    Unsupported keywords raise ``ValueError`` rather than silently passing validation.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    keyword_violations = [
        when(~is_valid, f"{keyword}: {path}")
        for keyword, is_valid in _keyword_conditions(value, schema)
    ]
    violations = [array_compact(array(*keyword_violations).cast("array<string>"))]
    if "items" in schema:
        violations.append(
            flatten(
                transform(
                    array_elements(value),
                    lambda item: schema_violations(item, schema["items"], f"{path}[]"),
                )
            )
        )
    if schema.keys() & _OBJECT_KEYWORDS:
        violations.append(
            let(
                value.try_cast("map<string, variant>"),
                lambda members: _member_violations(members, schema, path),
            )
        )
    return array_distinct(flatten(array_compact(array(*violations))))


def _normalize_numbers(text: Column) -> Column:
    """Rewrite the numbers in JSON text so that Spark parses them exactly. Return null if any value would be altered."""

    def normalize_token(token: Column) -> Column:
        return when(
            token.rlike(rf"\A{_NUMBER_PATTERN}\z"), _normalize_number(token)
        ).otherwise(token)

    def join_tokens(tokens: Column) -> Column:
        return when(forall(tokens, isnotnull), array_join(tokens, ""))

    tokens = regexp_extract_all(
        text, lit(rf'(?s){STRING_PATTERN}?|[-\d][-+.\deE]*+|[^-"\d]++'), 0
    )
    normalized = when(
        text.rlike(_EXPONENT_OR_LONG_NUMBER_PATTERN),
        let(transform(tokens, normalize_token), join_tokens),
    ).otherwise(text)
    return when(~text.rlike(_LONE_SURROGATE_PATTERN), normalized)


def _normalize_number(number: Column) -> Column:
    """Format a number as a plain decimal if it fits, else as a double if that is lossless. Otherwise return null."""

    def format_number(value: Column) -> Column:
        digits = value["digits"]
        exponent = value["exponent"]
        n_integer_digits = greatest(length(digits) + exponent, lit(1))
        scale = greatest(-exponent, lit(0))
        padded = lpad(
            concat(digits, repeat(lit("0"), exponent)), n_integer_digits + scale, "0"
        )
        unsigned = concat_ws(
            ".", left(padded, n_integer_digits), when(scale > 0, right(padded, scale))
        )
        as_double = number.try_cast("double").cast("string")
        fits_decimal = exponent.isNotNull() & (
            n_integer_digits + scale <= _MAX_EXACT_DIGITS
        )
        as_decimal = when(fits_decimal, concat(value["sign"], unsigned))
        return when(digits == "", "0").otherwise(
            as_decimal.when(_decompose_number(as_double) == value, as_double)
        )

    return let(_decompose_number(number), format_number)


def _decompose_number(number: Column) -> Column:
    """Split a number into ``sign``, ``digits`` without leading or trailing zeros, and the last digit's ``exponent``."""
    sign, integer_part, fraction_part, exponent_part = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    right_trimmed = rtrim(concat(integer_part, fraction_part), lit("0"))
    exponent = when(exponent_part == "", 0).otherwise(
        exponent_part.try_cast("int")
    ).cast("long") + length(integer_part)
    digits = ltrim(right_trimmed, lit("0")).alias("digits")
    return struct(
        sign.alias("sign"), digits, (exponent - length(right_trimmed)).alias("exponent")
    )


def _member_violations(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    missing = [
        when(
            ~map_contains_key(members, _escape_non_ascii(name)),
            f"required: {path}.{name}",
        )
        for name in schema.get("required", [])
    ]
    violations = [array_compact(array(*missing).cast("array<string>"))]
    violations += [
        schema_violations(members[_escape_non_ascii(name)], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]

    def validate_additional_property(key: Column) -> Column:
        if additional_schema is False:
            return array(
                concat(lit(f"additionalProperties: {path}."), _unescape_non_ascii(key))
            )
        return schema_violations(
            element_at(members, key), additional_schema, f"{path}.*"
        )

    if additional_schema is not True:
        declared_keys = array(
            *(lit(_escape_non_ascii(name)) for name in properties)
        ).cast("array<string>")
        violations.append(
            flatten(
                transform(
                    array_except(map_keys(members), declared_keys),
                    validate_additional_property,
                )
            )
        )
    return concat(*violations)


def _keyword_conditions(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, condition)`` for each constraint on the value itself. Inapplicable conditions are null."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", reduce(
            operator.or_, (_has_type(value, name) for name in allowed_types)
        )
    if "enum" in schema:
        dump_options = {
            "ensure_ascii": False,
            "sort_keys": True,
            "separators": (",", ":"),
        }
        choices = [
            int(choice) if isinstance(choice, float) and choice.is_integer() else choice
            for choice in schema["enum"]
        ]
        yield "enum", to_canonical_json(value).isin(
            [json.dumps(choice, **dump_options) for choice in choices]
        )
    if "pattern" in schema:
        yield "pattern", string(value).rlike(schema["pattern"])
    for keyword, (json_type, compare) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield keyword, compare(_value_length(value, json_type), schema[keyword])


def _value_length(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return when(_has_type(value, json_type), value.try_cast("double"))
    return (
        length(string(value))
        if json_type == "string"
        else array_size(array_elements(value))
    )


def _has_type(value: Column, json_type: str) -> Column:
    return to_json(value).rlike(rf"\A{_TYPE_PATTERNS[json_type]}")


def _escape_non_ascii(text: str) -> str:
    return "".join(
        chr(byte) if byte < ord(_ESCAPE_MARKER) else f"{_ESCAPE_MARKER}{byte:02X}"
        for byte in text.encode()
    )


def _unescape_non_ascii(text: Column) -> Column:
    url_escaped = replace(replace(text, lit("%"), lit("%25")), lit("+"), lit("%2B"))
    return url_decode(replace(url_escaped, lit(_ESCAPE_MARKER), lit("%")))
