"""Strict JSON record decoding and encoding as Spark column expressions.

Each log value or file element is parsed once with ``try_parse_json`` into a
VARIANT, then viewed as a ``map<string,string>`` whose values are the exact
JSON text of each field (numbers keep every digit, JSON null stays null).
That one parse answers every strictness question without a Python UDF:

* the value is a JSON object (the map is non-null; duplicate keys, truncated
  text and arrays fail the parse);
* every field name is documented (``map_keys`` minus the allowed names is
  empty);
* required fields are present and non-null;
* every present, non-null field converts to its declared type.

Timestamps arrive either as ISO-8601 text or as epoch seconds with any
fraction; both are truncated to microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "string"
INT = "int"
MONEY = "money"
TIMESTAMP = "timestamp"

MONEY_TYPE = "decimal(19,4)"



@dataclass(frozen=True)
class RecordSpec:
    """Wire layout of one record kind: (json name, column name, kind) triples."""

    fields: tuple[tuple[str, str, str], ...]
    required: frozenset[str] = field(default_factory=frozenset)

    @property
    def json_names(self) -> list[str]:
        return [j for j, _, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        return [c for _, c, _ in self.fields]


def whole_json_sql(text: str, kind: str) -> str:
    """``text`` as the SQL type ``kind``, an object or array of objects, or null unless it is one such JSON value with nothing behind it.

    The parser stops after the first value. Followed by a marker of its own type in
    an array, the value must leave exactly two elements, the second being the marker.
    """
    marker, key = ('[{"~end~":0}]', "a[1][0]") if kind.startswith("array") else ('{"~end~":0}', "a[1]")
    parsed = f"""try_variant_get(try_parse_json(concat('[', {text}, ',{marker}]')), '$', 'array<{kind}>')"""
    return f"transform(array({parsed}), a -> CASE WHEN size(a) = 2 AND {key}['~end~'] = '0' THEN a[0] END)[0]"


def json_object_fields_sql(text: str) -> str:
    """``map<string,string>`` of a JSON object's fields, or null if ``text`` is not one object."""
    return whole_json_sql(text, "map<string,string>")


# Longest text, in bytes, that is parsed whole. A VARIANT holds at most 128 MiB.
WHOLE_TEXT = 32 << 20
_TEXT = r'"(?:[^"\\\\]++|\\\\.)*+"'
# A JSON object, with objects in its fields but none in theirs. Nothing is matched twice, so long texts take neither stack nor time.
_OBJECT = rf"\\{{(?:[^{{}}\"]++|{_TEXT}|\\{{(?:[^{{}}\"]++|{_TEXT})*+\\}})*+\\}}"


def json_array_of_objects_sql(text: str, whole_text: int = WHOLE_TEXT) -> str:
    """``array<map<string,string>>`` of a JSON array of objects, or null for anything else.

    A text longer than ``whole_text`` is cut into its objects, which are parsed
    in arrays of about that size. What is left without them must be the
    brackets and commas of an array.
    """
    kind = "array<map<string,string>>"
    part = "concat('[', array_join(slice(s.found, i + 1, s.each), ','), ']')"
    cut = f"""transform(
        transform(array({text}), t -> named_struct('found', regexp_extract_all(t, '{_OBJECT}', 0), 'rest', regexp_replace(t, '{_OBJECT}', '@'),
            'each', cast(greatest(1, floor({whole_text}L * regexp_count(t, '{_OBJECT}') / octet_length(t))) AS int))),
        s -> CASE WHEN regexp_replace(s.rest, '[ \\t\\r\\n]', '') = concat('[', array_join(array_repeat('@', size(s.found)), ','), ']')
            THEN flatten(transform(filter(sequence(0, size(s.found), s.each), i -> i < size(s.found)), i -> {whole_json_sql(part, kind)})) END)[0]"""
    return f"CASE WHEN octet_length({text}) <= {whole_text} THEN {whole_json_sql(text, kind)} ELSE {cut} END"


# The decoders below are written as SQL expression text and turned into one
# Column each: a record layout has dozens of conversions and checks, and
# building them call by call from Python costs a round trip per call.

_SQL_TYPE = {STRING: "STRING", INT: "INT", MONEY: "DECIMAL(19,4)", TIMESTAMP: "TIMESTAMP"}
_SQL_NUMBER = "'^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$'"
_SQL_INTEGER = "'^-?[0-9]+$'"
# Date and time of day, seconds optional, with an offset, Z or none. Spark's own cast also takes a bare time, as today's.
_SQL_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[-+][0-9]{2}:?[0-9]{2})?$'"


def _typed_sql(raw: str, kind: str) -> str:
    if kind == STRING:
        return raw
    if kind == INT:
        return f"CASE WHEN {raw} RLIKE {_SQL_INTEGER} THEN try_cast({raw} AS INT) END"
    if kind == MONEY:
        return f"try_cast({raw} AS DECIMAL(19,4))"
    if kind == TIMESTAMP:
        micros = f"try_cast(floor(try_cast({raw} AS DECIMAL(38,9)) * 1000000) AS BIGINT)"
        text = f"regexp_replace({raw}, '^(.{{16}})(Z|[-+].*)?$', '$1:00$2')"
        return f"CASE WHEN {raw} RLIKE {_SQL_NUMBER} THEN timestamp_micros({micros}) WHEN {raw} RLIKE {_SQL_ISO} THEN try_cast({text} AS TIMESTAMP) END"
    raise ValueError(f"unknown field kind {kind!r}")


def _known_keys_sql(fields: str, spec: RecordSpec) -> str:
    allowed = ", ".join(f"'{n}'" for n in spec.json_names)
    return f"size(array_except(map_keys({fields}), array({allowed}))) = 0"


@lru_cache(maxsize=None)
def typed_struct_sql(fields: str, spec: RecordSpec) -> str:
    """``named_struct`` of typed values and validity flags from the field map ``fields``."""
    parts = [f"'_is_object', {fields} IS NOT NULL", f"'_known_keys', {_known_keys_sql(fields, spec)}"]
    for json_name, col_name, kind in spec.fields:
        raw = f"{fields}['{json_name}']"
        parts.append(f"'{col_name}', CAST({_typed_sql(raw, kind)} AS {_SQL_TYPE[kind]})")
        parts.append(f"'_has_{col_name}', {raw} IS NOT NULL")
    return "named_struct(" + ", ".join(parts) + ")"


@lru_cache(maxsize=None)
def validity_sql(spec: RecordSpec) -> str:
    """Strict validity over the columns of :func:`typed_struct_sql`."""
    checks = ["_is_object", "coalesce(_known_keys, false)"]
    for json_name, col_name, _ in spec.fields:
        checks.append(f"(NOT _has_{col_name} OR {col_name} IS NOT NULL)")
        if json_name in spec.required:
            checks.append(f"_has_{col_name}")
    return "coalesce(" + " AND ".join(checks) + ", false)"


@lru_cache(maxsize=None)
def fields_ok_sql(fields: str, spec: RecordSpec) -> str:
    """Strict validity of one field map, for use inside higher-order functions."""
    checks = [f"{fields} IS NOT NULL", f"coalesce({_known_keys_sql(fields, spec)}, false)"]
    for json_name, _, kind in spec.fields:
        raw = f"{fields}['{json_name}']"
        checks.append(f"({raw} IS NULL OR ({_typed_sql(raw, kind)}) IS NOT NULL)")
        if json_name in spec.required:
            checks.append(f"{raw} IS NOT NULL")
    return "coalesce(" + " AND ".join(checks) + ", false)"


def typed_columns(fields: str, spec: RecordSpec) -> Column:
    """Struct column of typed values and flags from the map column named ``fields``."""
    return F.expr(typed_struct_sql(fields, spec))


def validity(spec: RecordSpec) -> Column:
    return F.expr(validity_sql(spec))


def encode_json_object(pairs: list[tuple[str, Column]]) -> Column:
    """JSON object text with the given (wire name, value) pairs; nulls are written, not omitted.

    Timestamps are written as ISO-8601 UTC with six fractional digits and 'Z';
    decimals keep their scale, so money is written with four decimals.
    """
    return F.to_json(
        F.struct(*[v.alias(k) for k, v in pairs]),
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )
