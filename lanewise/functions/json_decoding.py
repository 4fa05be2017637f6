"""Schema validation and decoding of JSON feeds, using native expressions generated from the declared schema.

``from_json`` cannot distinguish a missing value from a type mismatch, so documents are validated as VARIANTs. Values
are still parsed with ``from_json``, because Spark reads VARIANT strings in the JVM's default charset, which corrupts
them on executors without a UTF-8 locale. All functions take column names.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType, StructType

from lanewise.schemas import BOOLEAN, DOUBLE, LONG, TEXT
from lanewise.session import session_setting

_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Regex per field type, matching JSON literals that need no further validation.
_SCALAR_PATTERNS = {
    TEXT: r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    LONG: r"-?(?:0|[1-9]\d{0,17}+)",
    DOUBLE: r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?+",
    BOOLEAN: "(?:true|false)",
}
SCALAR_TYPES = tuple(_SCALAR_PATTERNS)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# SQL templates for casting a string to each field type. Integers may be written as 2.0 or 1e3.
_CAST_TEMPLATES = {
    TEXT: "{0}",
    LONG: "coalesce(try_cast({0} AS bigint), try_cast(try_cast({0} AS double) AS bigint))",
    DOUBLE: "try_cast({0} AS double)",
    BOOLEAN: "try_cast({0} AS boolean)",
}


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(json_col: str) -> Column:
    """Parse ``json_col`` as a VARIANT, returning null unless the entire string is a single JSON value.

    The parser ignores trailing content. To detect it, the string is wrapped in an array and followed by a sentinel:
    its own hash, which it cannot contain.
    """
    parts_sql = f"""try_cast(try_parse_json(concat('[', {json_col}, ',"', sha1({json_col}), '"]')) AS array<variant>)"""
    is_complete = (
        f"size(parts) = 2 AND try_cast(get(parts, 1) AS string) = sha1({json_col})"
    )
    return expr(_let("parts", parts_sql, f"CASE WHEN {is_complete} THEN parts[0] END"))


@dataclass(frozen=True)
class JsonFormat:
    """Rules for mapping a feed's JSON objects to ``schema``.

    ``feed_keys`` maps stored field names to source keys. Both are accepted, and the source key takes precedence. With
    ``lenient_keys``, unknown keys are ignored, camelCase aliases are accepted, and ``+key`` overrides ``key``.
    Otherwise, an unknown key is a validation error.
    """

    schema: StructType
    feed_keys: Mapping[str, str] = field(default_factory=dict)
    lenient_keys: bool = False

    def decode(self, json_col: str) -> Column:
        """Decode JSON validated by :meth:`problem`. Missing arrays become empty; other missing values become null."""
        if self.lenient_keys:
            # A null +key still overrides key. Add a flag, since explicit nulls look like missing values once parsed.
            json_col = rf"""regexp_replace({json_col}, r'"(\+\w+)"\s*:\s*null', '$0,"$1 is null":true')"""
        parsed_sql = f"from_json({json_col}, '{self._feed_type(self.schema)}')"
        return expr(self._normalize_keys(parsed_sql, self.schema, 0)).cast(self.schema)

    def plainly_fits(self, json_col: str) -> Column:
        """Check that ``json_col`` is well-formed, with only known keys and unquoted numbers. Never returns null.

        Nearly all documents pass this regex fast path and can skip the much slower validation in :meth:`problem`.
        """
        return (
            col(json_col)
            .rlike(rf"\A{self._plain_json(self.schema)}{_WHITESPACE_PATTERN}\z")
            .eqNullSafe(True)
        )

    def problem(self, variant_col: str) -> Column:
        """One way in which a VARIANT departs from the schema, such as ``wrong_type: $.wind.deg``, or null."""
        return expr(self._problem(variant_col, self.schema, 0, "'$'"))

    def _spellings(self, name: str) -> list[str]:
        """Return the JSON keys accepted for a field in order of precedence, without the ``+`` prefix."""
        if name in self.feed_keys:
            return [self.feed_keys[name], name]
        camel_case = re.sub("_(.)", lambda match: match[1].upper(), name)
        return (
            [name, camel_case] if self.lenient_keys and camel_case != name else [name]
        )

    def _feed_type(self, data_type: DataType) -> str:
        """Build the source DDL type, with one field per accepted key and string scalars to support quoted numbers."""
        if isinstance(data_type, ArrayType):
            return f"array<{self._feed_type(data_type.elementType)}>"
        if not isinstance(data_type, StructType):
            return "string"
        ddl_by_key = {
            key: self._feed_type(f.dataType)
            for f in data_type
            for key in self._spellings(f.name)
        }
        fields = [f"`{key}`: {ddl}" for key, ddl in ddl_by_key.items()]
        if self.lenient_keys:
            fields += [
                f"`+{key}`: {ddl}, `+{key} is null`: boolean"
                for key, ddl in ddl_by_key.items()
            ]
        return f"struct<{', '.join(fields)}>"

    def _normalize_keys(self, value_sql: str, data_type: DataType, depth: int) -> str:
        """Build SQL that converts a value from its :meth:`_feed_type` to the stored type."""
        item = f"item{depth}"
        if isinstance(data_type, ArrayType):
            element_sql = self._normalize_keys(item, data_type.elementType, depth + 1)
            return f"coalesce(transform({value_sql}, {item} -> {element_sql}), array())"
        if not isinstance(data_type, StructType):
            return _CAST_TEMPLATES[data_type].format(value_sql)

        def build_key_lookup(key: str) -> str:
            if self.lenient_keys:
                return f"coalesce({item}.`+{key}`, if({item}.`+{key} is null`, NULL, {item}.`{key}`))"
            return f"{item}.`{key}`"

        fields = []
        for f in data_type:
            field_sql = (
                f"coalesce({', '.join(map(build_key_lookup, self._spellings(f.name)))})"
            )
            fields.append(
                f"'{f.name}', {self._normalize_keys(field_sql, f.dataType, depth + 1)}"
            )
        return _let(
            item,
            value_sql,
            f"if({item} IS NULL, NULL, named_struct({', '.join(fields)}))",
        )

    def _plain_json(self, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return _delimited_list_pattern(
                r"\[", self._plain_json(data_type.elementType), r"\]"
            )
        if not isinstance(data_type, StructType):
            return _SCALAR_PATTERNS[data_type]
        prefix_pattern = r"\+?" if self.lenient_keys else ""
        member_pattern = "|".join(
            f'{key}":{_WHITESPACE_PATTERN}(?:{self._plain_json(f.dataType)}|null)'
            for f in data_type
            for key in self._spellings(f.name)
        )
        return _delimited_list_pattern(
            r"\{", f'"{prefix_pattern}(?:{member_pattern})', r"\}"
        )

    def _problem(self, node: str, data_type: DataType, depth: int, path: str) -> str:
        """Build SQL that returns a validation error for the VARIANT ``node``. ``path`` is SQL for its JSON path."""
        type_error = f"concat('wrong_type: ', {path})"
        key = f"key{depth}"
        item = f"item{depth}"
        if isinstance(data_type, ArrayType):
            element_error = self._problem(
                item, data_type.elementType, depth + 1, f"concat({path}, '[]')"
            )
            errors = f"transform(try_cast({node} AS array<variant>), {item} -> {element_error})"
        elif isinstance(data_type, StructType):
            members = f"members{depth}"
            member_error = self._member_problem(
                members, key, item, data_type, depth, f"concat({path}, '.', {key})"
            )
            member_errors = f"map_values(transform_values({members}, ({key}, {item}) -> {member_error}))"
            errors = _let(
                members, f"try_cast({node} AS map<string, variant>)", member_errors
            )
        else:
            return f"if({_matches_type(node, data_type)}, NULL, {type_error})"
        return f"array_min(coalesce({errors}, array({type_error})))"

    def _member_problem(
        self,
        members: str,
        key: str,
        item: str,
        schema: StructType,
        depth: int,
        path: str,
    ) -> str:
        prefixes, skip, key_error = (
            [""],
            f"is_variant_null({item})",
            f"concat('unknown_key: ', {path})",
        )
        if self.lenient_keys:
            prefixes, skip, key_error = (
                ["", "+"],
                f"{skip} OR map_contains_key({members}, concat('+', {key}))",
                "NULL",
            )
        keys_by_type = defaultdict(list)
        for f in schema:
            keys_by_type[f.dataType] += [
                f"'{prefix}{name}'"
                for name in self._spellings(f.name)
                for prefix in prefixes
            ]
        cases = [
            f"WHEN {key} IN ({', '.join(keys)}) THEN if({skip}, NULL, {self._problem(item, data_type, depth + 1, path)})"
            for data_type, keys in keys_by_type.items()
        ]
        return f"CASE {' '.join(cases)} ELSE {key_error} END"


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    """Build a regex matching zero or more comma-separated items between ``opening`` and ``closing``."""
    return f"{opening}{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!{closing})|(?={closing})))*+{closing}"


def _let(name: str, value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``name`` within ``body_sql``."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _matches_type(node: str, data_type: DataType) -> str:
    """Build a SQL type check for a scalar. Numbers may be quoted, but must be finite, and whole for integer fields."""
    if data_type in (TEXT, BOOLEAN):
        return f"schema_of_variant({node}) = '{data_type.simpleString().upper()}'"
    as_string = f"try_cast({node} AS string)"
    as_double = f"try_cast({node} AS double)"
    is_number = f"{as_string} RLIKE r'{_NUMBER_PATTERN}'"
    if data_type == LONG:
        in_range = f"(try_cast({as_string} AS bigint) IS NOT NULL OR abs({as_double}) < {2**63}D)"
        return f"{is_number} AND {_CAST_TEMPLATES[LONG].format(as_string)} = {as_double} AND {in_range}"
    return f"{is_number} AND abs({as_double}) < double('Infinity')"
