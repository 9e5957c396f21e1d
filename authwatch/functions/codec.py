"""Decoding of wire formats: strict base64, UTF-8 and typed JSON fields.

JSON is parsed once into a VARIANT (``try_parse_json``); each field is then
taken only when its JSON type is the one the event schema expects, so a
number where a string belongs, or a string where an integer belongs, reads as
null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Standard (RFC 4648) base64 with padding: whole quads, optional final padded quad.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# The six fields of an authentication event and their JSON types.
EVENT_FIELDS = [
    ("producer_ts", "string"),
    ("source_ip", "string"),
    ("status", "string"),
    ("user", "string"),
    ("port", "bigint"),
    ("host", "string"),
]

_END = "end of text"

# A flat JSON object of up to 20 members: port is an integer, all others are strings without escapes, and any may be null.
_STRING = r'"[^"\\\x00-\x1F]*+"'
_MEMBER = rf'[ \t]*+(?:"port"[ \t]*+:[ \t]*+(?:-?(?:0|[1-9][0-9]{{0,17}}+)|null)|(?!"port"){_STRING}[ \t]*+:[ \t]*+(?:{_STRING}|null))[ \t]*+'
PLAIN_EVENT = rf"^\{{{_MEMBER}(?:,{_MEMBER}){{0,19}}+\}}\r?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_base64_bytes(col) -> Column:
    """Bytes of standard base64 text; null when the text is not standard base64."""
    text = _c(col)
    return F.when(text.rlike(STRICT_BASE64), F.try_to_binary(text, F.lit("base64")))


def utf8_text(raw) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(_c(raw)), _c(raw).cast("string"))


def json_object(col) -> Column:
    """Parse text as JSON; null unless the whole text is one JSON object.

    The parser stops after the first value and accepts whatever follows.  So
    the text is parsed as the first item of an array that ends in a marker:
    trailing text breaks the array or moves the marker.  Valid JSON is an
    object exactly when its first non-blank character is a brace.  An object
    that repeats a key is still one, and its last value counts; the session is
    set to read it so.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _c(col)
    parsed = F.when(text.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "string") == _END) & F.variant_get(v, "$[2]", "variant").isNull()
    # Through an array, so that the text is parsed once for all three looks at it.
    return F.transform(F.array(parsed), lambda v: F.when(alone(v), F.variant_get(v, "$[0]", "variant")))[0]


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def typed_field(obj, key: str, sql_type: str) -> Column:
    """A key of a JSON object when its JSON type matches; else null.

    ``string`` takes JSON strings only; ``bigint`` takes JSON integers that
    fit in 64 bits; ``double`` takes any JSON number.
    """
    value = F.variant_get(_c(obj), _path(key), "variant")
    kind = F.schema_of_variant(value)
    if sql_type == "string":
        ok = kind == "STRING"
    elif sql_type == "bigint":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    elif sql_type == "double":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        raise ValueError(sql_type)
    return F.when(ok, F.try_variant_get(value, "$", sql_type))


def event_fields(obj) -> list[Column]:
    """The six event columns out of a parsed JSON object column."""
    return [typed_field(obj, name, t).alias(name) for name, t in EVENT_FIELDS]


def event_record(col) -> Column:
    """The six event fields of a JSON text as one struct; null unless the whole text is one JSON object.

    Nearly all lines are flat objects with values of the right types.  One
    pattern tells so, and they are read straight into the fields, which takes
    about 60 % of the time.  Any other text is parsed to a variant, whose
    types are looked at.
    """
    text = _c(col)
    schema = ", ".join(f"{name} {kind}" for name, kind in EVENT_FIELDS)
    typed = F.transform(F.array(json_object(text)), lambda obj: F.when(obj.isNotNull(), F.struct(*event_fields(obj))))[0]
    return F.when(text.rlike(PLAIN_EVENT), F.from_json(text, schema)).otherwise(typed)
