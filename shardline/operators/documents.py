"""Plain JSON documents from type-tagged images, through one converter per tag.

An image nests as deep as its writer liked, which no fixed set of column expressions can follow. So a small
recursive function converts each image, inside a vectorised function that Spark runs on all executors. The
converters are ordinary Python functions, and a user may replace any of them.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shardline.functions.numbers import NUMBER_PATTERN
from shardline.functions.values import BASE64_PATTERN, KNOWN_TAGS, SET_TAGS

Converter = Callable[[Any], Any]

_NUMBER, _BASE64 = (re.compile(pattern.replace(r"\z", r"\Z")) for pattern in (NUMBER_PATTERN, BASE64_PATTERN))
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_PAYLOADS = {"S": str, "N": str, "B": str, "BOOL": bool, "NULL": object, "SS": list, "NS": list, "BS": list, "L": list, "M": tuple}


def exact_number(text: str) -> Decimal:
    """The value of a number's text, with all its digits."""
    if not _NUMBER.match(text):
        raise ValueError(f"not a number: {text!r}")
    return Decimal(text) or Decimal(0)


def hex_bytes(text: str) -> str:
    """Base64 text as lower-case hex."""
    if not _BASE64.match(text):
        raise ValueError(f"not base64: {text!r}")
    return b64decode(text).hex()


def _unchanged(value: Any) -> Any:
    return value


def distinct_members(members: list) -> list:
    return sorted(set(members))


# What a converter gets: the payload for S, N, B and BOOL; None for NULL; for sets the members, each converted as a
# value of its kind; for L a list and for M a dict of converted values.
PLAIN: Mapping[str, Converter] = {
    "S": _unchanged, "N": exact_number, "B": hex_bytes, "BOOL": _unchanged, "NULL": _unchanged,
    "SS": distinct_members, "NS": distinct_members, "BS": distinct_members, "L": _unchanged, "M": _unchanged}


def _convert(value: Any, converters: Mapping[str, Converter], failures: list[str]) -> Any:
    """A parsed tagged value as a plain one; what can't be converted becomes None and is added to `failures`."""
    try:
        if not isinstance(value, tuple) or not value:
            raise ValueError("not a tagged value")
        tag, payload = value[0][0].upper(), value[0][1]
        if not isinstance(payload, _PAYLOADS.get(tag, ())):
            raise ValueError(f"wrong payload or unknown tag: {tag}")
        if tag == "NULL":
            payload = None
        elif tag == "L":
            payload = [_convert(member, converters, failures) for member in payload]
        elif tag == "M":
            payload = {name: _convert(member, converters, failures) for name, member in dict(payload).items()}
        elif tag in SET_TAGS:
            if not all(isinstance(member, str) for member in payload):
                raise ValueError("set members must be strings")
            payload = [converters[tag[0]](member) for member in payload]
        return converters[tag](payload)
    except (ValueError, ArithmeticError) as error:
        failures.append(str(error))
        return None


def _json(value: Any) -> str:
    """JSON text in which decimals are numbers with all their digits."""
    if isinstance(value, dict):
        return "{" + ",".join([f"{_json(str(name))}:{_json(member)}" for name, member in value.items()]) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join([_json(member) for member in value]) + "]"
    if isinstance(value, Decimal):
        return str(value)
    return json.dumps(value, ensure_ascii=isinstance(value, str) and _LONE_SURROGATE.search(value) is not None)


def document_of(image: str, converters: Mapping[str, Converter] = PLAIN) -> tuple[str | None, int]:
    """An image's plain document as JSON text, and how many of its values could not be converted."""
    failures: list[str] = []
    try:
        attributes = json.loads(image, object_pairs_hook=tuple, parse_int=float)
        if not isinstance(attributes, tuple):
            return None, 1
        return _json({name: _convert(value, converters, failures) for name, value in dict(attributes).items()}), len(failures)
    except (json.JSONDecodeError, RecursionError):
        return None, 1


def plain_document(image: str | Column, converters: Mapping[str, Converter] | None = None) -> Column:
    """A struct of ``document``, the image as plain JSON text, and ``n_errors``.

    ``converters`` replaces the converters of some tags (see ``PLAIN``), at every depth. One that raises
    ValueError or ArithmeticError rejects the value, which becomes null and counts as an error. Other exceptions
    stop the job. An image that is no JSON object, or nests deeper than Python's recursion limit, gives a null
    document and one error; a null image gives nulls. Of attributes with one name, the last counts.
    """
    unknown = sorted(set(converters or ()) - set(KNOWN_TAGS))
    if unknown:
        raise ValueError(f"no such tags: {', '.join(unknown)}")
    chosen = {**PLAIN, **(converters or {})}

    @F.pandas_udf("document string, n_errors long")
    def convert(images: pd.Series) -> pd.DataFrame:
        rows = [(None, None) if found is None else document_of(found, chosen) for found in images]
        return pd.DataFrame(rows, columns=["document", "n_errors"]).astype({"n_errors": "Int64"})
    return convert(image)
