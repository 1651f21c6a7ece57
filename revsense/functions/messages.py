"""Strict JSON message checks, typed field decoding and encoding.

A message value is accepted when its bytes are valid UTF-8 and hold exactly
one strict JSON value (double-quoted keys, no NaN, nothing but white space
after it) whose top level is an object. The checks run as Spark expressions:
``try_parse_json`` parses into a VARIANT, and two cheap scans reject what the
parser tolerates, namely text after a complete value.

Fields are decoded from the VARIANT with their JSON type checked, so a value
of the wrong JSON type (``"5.0"`` for a rating, ``5`` for a name) decodes to
null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON insignificant white space.
JSON_SPACE = r"[ \t\r\n]"
# A complete JSON string literal (possessive loops keep long strings cheap).
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A complete JSON scalar: string, number, true, false or null. Patterns end in \z,
# because $ also matches before a line end such as U+2028.
JSON_SCALAR = (r'^(?:' + r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
               r'|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
               r'|true|false|null)\z')

REASONS = ("blank", "not_utf8", "not_json", "not_object")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def message_text(value: Column) -> Column:
    """The message bytes as a string (bytes are kept as they are)."""
    return value.cast("string")


def _strip_json_space(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{JSON_SPACE}+|{JSON_SPACE}+\z", "")


def _single_container(trimmed: Column) -> Column:
    """True when the first object or array ends exactly at the end of the text.

    String literals are blanked first so brackets inside them do not count;
    then the bracket depth may return to zero only at the last bracket.
    """
    brackets = F.regexp_replace(F.regexp_replace(trimmed, JSON_STRING, '""'),
                                r"[^\[\]{}]", "")
    scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (acc["closed"] + F.when((acc["depth"] + F.when(ch.isin("{", "["), 1)
                                     .otherwise(-1)) == 0, 1).otherwise(0)).alias("closed")),
    )
    last = F.substring(trimmed, -1, 1)
    return (scan["closed"] == 1) & scan["depth"].eqNullSafe(F.lit(0)) & last.isin("}", "]")


def parse_message(value: Column) -> Column:
    """The message parsed into a VARIANT; null when the parser rejects it.

    A repeated key is valid JSON and its last value counts, which the parser
    has to be told before the expression is built.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(message_text(value))


def rejection_reason(value: Column, parsed: Column | None = None) -> Column:
    """'blank', 'not_utf8', 'not_json', 'not_object' or null when accepted.

    Checks run in that order: null, empty or only space/tab/CR/LF; invalid
    UTF-8; not exactly one strict JSON value; a top level other than an object.
    Pass ``parsed`` (from :func:`parse_message`) when it is also needed for
    decoding, so each message is parsed once.
    """
    text = message_text(value)
    trimmed = _strip_json_space(text)
    first = F.substring(trimmed, 1, 1)
    parsed_ok = (parsed if parsed is not None else parse_message(value)).isNotNull()
    well_formed = parsed_ok & F.when(first.isin("{", "["), _single_container(trimmed)) \
        .otherwise(trimmed.rlike(JSON_SCALAR))
    return (F.when(value.isNull() | text.rlike(rf"^{JSON_SPACE}*\z"), F.lit("blank"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(~F.coalesce(well_formed, F.lit(False)), F.lit("not_json"))
            .when(first != "{", F.lit("not_object")))


def parse_accepted(parsed: Column, reason: Column) -> Column:
    """VARIANT of an accepted message, null for a rejected one."""
    return F.when(reason.isNull(), parsed)


def json_type(parsed: Column, field: str) -> Column:
    """JSON type name of a top-level field: 'STRING', 'BIGINT', 'DECIMAL(2,1)',
    'DOUBLE', 'BOOLEAN', 'OBJECT<...>', 'ARRAY<...>', 'VOID' (null) or null
    when the key is missing."""
    return F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant"))


def _is_number(t: Column) -> Column:
    return t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\()")


def _is_integral(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def field_as(parsed: Column, field: str, kind: str) -> Column:
    """Decode one top-level field, null on a missing key, JSON null or a value
    of another JSON type.

    ``kind``: 'string'; 'double' (any JSON number); 'bigint' and 'int'
    (integral numbers that fit); 'number_int' (any number truncated toward
    zero); 'string_array' (an array whose elements are strings or null).
    """
    t = json_type(parsed, field)
    path = f"$.{field}"
    if kind == "string":
        return F.when(t == "STRING", F.variant_get(parsed, path, "string"))
    if kind == "double":
        return F.when(_is_number(t), F.try_variant_get(parsed, path, "double"))
    if kind in ("bigint", "int"):
        return F.when(_is_integral(t), F.try_variant_get(parsed, path, kind))
    if kind == "number_int":
        return F.when(_is_number(t),
                      F.try_variant_get(parsed, path, "double").try_cast("long")).try_cast("int")
    if kind == "string_array":
        return F.when(t.rlike(r"^ARRAY<(STRING|VOID)>$") | (t == "ARRAY<>"),
                      F.try_variant_get(parsed, path, "array<string>"))
    raise ValueError(f"unknown field kind {kind!r}")


def number_or_text(parsed: Column, field: str) -> Column:
    """A number, also where it is given as text such as "5.0"; null for anything else."""
    text = field_as(parsed, field, "string")
    return F.coalesce(field_as(parsed, field, "double"), F.when(text.rlike(JSON_SCALAR) & text.rlike("^[-0-9]"), text.try_cast("double")))


def encode_json(*cols: Column | str, keep_nulls: bool = False) -> Column:
    """One JSON object per row; null fields are left out unless ``keep_nulls``."""
    options = {"ignoreNullFields": "true" if not keep_nulls else "false"}
    return F.to_json(F.struct(*cols), options)
