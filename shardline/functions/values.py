"""Type-tagged values: tag, payload and payload type of one value object.

An item image is a JSON object mapping attribute names to value objects such
as ``{"S": "x"}``.  A value's tag is the first member name, upper-cased; its
payload is that member's value.  Later members are ignored.

Values are taken apart with ``from_json`` into ``map<string,string>``: member
order and repeated names are kept, and nested objects and arrays come back as
their JSON text, so decoding one nesting level at a time needs no schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten tags of the item format, in the order the format documents them.
KNOWN_TAGS = ("S", "N", "B", "BOOL", "NULL", "SS", "NS", "BS", "L", "M")
SCALAR_TAGS = ("S", "BOOL", "NULL", "B")
SET_TAGS = ("SS", "NS", "BS")

STRMAP = "map<string,string>"

# JSON kind of the first member's payload, read from the text: the first
# non-space character after the first member name.
_FIRST_MEMBER = r'(?s)\A\s*\{\s*"(?:[^"\\]|\\.)*"\s*:\s*(\S)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_map(text) -> Column:
    """Members of a JSON object as an ordered map of name to JSON text; null when not an object."""
    return F.from_json(_col(text), STRMAP)


def image_map(text) -> Column:
    """Attributes of an item image, as :func:`as_map`; null also when anything follows the object.

    ``from_json`` stops at the object's end.  As the member of an array, the text must be one value.
    """
    members = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), f"array<{STRMAP}>")
    return F.get(F.get(F.filter(F.array(members), lambda m: F.size(m) == 1), F.lit(0)), F.lit(0))


def raw_tag(value) -> Column:
    """First member name as written; '' for an empty object, null for a non-object."""
    m = as_map(value)
    return F.when(m.isNull(), None).otherwise(F.coalesce(F.try_element_at(F.map_keys(m), F.lit(1)), F.lit("")))


def tag_of(value) -> Column:
    """Upper-cased first member name ('' for ``{}``, null when not an object)."""
    return F.upper(raw_tag(value))


def payload_text(value) -> Column:
    """First member's value: string contents unquoted, other JSON as text."""
    m = as_map(value)
    return F.try_element_at(F.map_values(m), F.lit(1))


def payload_kind(value) -> Column:
    """JSON kind of the first member's value: string, number, bool, null, object or array."""
    ch = F.regexp_extract(_col(value), _FIRST_MEMBER, 1)
    return (F.when(ch == '"', "string")
            .when(ch == "{", "object")
            .when(ch == "[", "array")
            .when(ch.isin("t", "f"), "bool")
            .when(ch == "n", "null")
            .when(ch.rlike(r"[-0-9]"), "number"))


def quote_json_string(c) -> Column:
    """JSON text of a string value (with quotes and escapes)."""
    return F.regexp_extract(F.to_json(F.array(_col(c))), r"(?s)\A\[(.*)\]\z", 1)


def payload_json(value) -> Column:
    """First member's value as JSON text equal in value to the input."""
    kind = payload_kind(value)
    text = payload_text(value)
    return F.when(kind == "string", quote_json_string(text)).when(kind == "null", "null").otherwise(text)


def payload_ok(tag: Column, kind: Column) -> Column:
    """Whether the payload's JSON kind suits the tag (NULL accepts any payload)."""
    return (F.when(tag.isin("S", "N", "B"), kind == "string")
            .when(tag == "BOOL", kind == "bool")
            .when(tag == "NULL", F.lit(True))
            .when(tag.isin("SS", "NS", "BS", "L"), kind == "array")
            .when(tag == "M", kind == "object")
            .otherwise(F.lit(False)))


def all_strings(array_text) -> Column:
    """True when a JSON array's members are all JSON strings."""
    arr = F.from_json(_col(array_text), "array<variant>")
    return F.coalesce(F.forall(arr, lambda x: F.schema_of_variant(x) == F.lit("STRING")), F.lit(False))


def string_members(array_text) -> Column:
    """Members of a JSON array of strings, in order."""
    return F.from_json(_col(array_text), "array<string>")


def canonical_json(text) -> Column:
    """A canonical text for comparing JSON values: sorted members, no spacing.

    Used to identify items by their keys "as JSON values".  Text that does not
    parse (for example with repeated member names) is kept as written.
    """
    t = _col(text)
    return F.coalesce(F.to_json(F.try_parse_json(t)), t)


# Standard base64 with padding.
BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_base64(c) -> Column:
    """Bytes of standard base64 text; null when the text is not valid base64."""
    c = _col(c)
    return F.when(c.rlike(BASE64_PATTERN), F.unbase64(c))
