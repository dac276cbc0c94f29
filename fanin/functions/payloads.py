"""Payload formats: functions that turn a column of payload bytes into typed columns.

A format takes the ``value`` column and returns a struct, null where the payload doesn't fit. Spark's own
decoders, such as ``from_avro`` with mode PERMISSIVE, can serve as formats too.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PayloadFormat = Callable[[Column], Column]

# A mark, string, number or word of JSON, after white space.
JSON_TOKEN = re.compile(
    r'[ \t\r\n]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|(true|false|null))"
)
# Python's type for each JSON type. Decimal: a number without fraction or exponent, of any length.
JSON_TYPES = {str: "string", Decimal: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse(text: str) -> object:
    return json.loads(text, parse_constant=_refuse, parse_int=Decimal)


def deep_members(text: str) -> dict[str, object]:
    """The top-level members of one JSON object, however deep it is nested. Raises ValueError for other texts.

    Objects and arrays among them are returned empty.
    """
    found: dict[str, object] = {}
    closers, place, wanted, name = [], 0, "value", None
    while token := JSON_TOKEN.match(text, place):
        place, (mark, string, number, word) = token.end(), token.groups()
        scalar = string or number or word
        if wanted == "colon" and mark == ":":
            wanted = "value"
        elif wanted in ("name", "name or end") and string is not None:
            name, wanted = string, "colon"
        elif wanted in ("value", "value or end") and (scalar or mark in ("{", "[")):
            if len(closers) == 1:
                found[json.loads(name)] = _parse(scalar) if scalar else {} if mark == "{" else []
            if mark:
                closers.append("}" if mark == "{" else "]")
                if closers == ["]"]:
                    break  # not an object
                wanted = "name or end" if mark == "{" else "value or end"
            else:
                wanted = "comma or end"
        elif wanted == "comma or end" and mark == "," and closers:
            wanted = "name" if closers[-1] == "}" else "value"
        elif wanted.endswith("or end") and closers and mark == closers[-1]:
            closers.pop()
            wanted = "comma or end"
            if not closers:
                if text[place:].strip(" \t\r\n"):
                    break
                return found
        else:
            break
    raise ValueError("not one JSON object")


def json_object(value: bytes) -> dict[str, object] | None:
    """The members of a payload that is exactly one JSON object in UTF-8, else None."""
    try:
        text = value.decode()
        try:
            parsed = _parse(text)
        except RecursionError:
            parsed = deep_members(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_utf8(text: str) -> str:
    """``text`` with a question mark for each lone surrogate, which has no UTF-8 form."""
    return text.encode("utf-8", "replace").decode()


def _bigint(number: object) -> int:
    if type(number) is Decimal and -(2**63) <= number < 2**63:
        return int(number)
    raise ValueError("not a whole number of 64 bits")


def _double(number: object) -> float:
    if type(number) in (Decimal, float):
        return float(number)
    raise ValueError("not a number")


def _string(text: object) -> str:
    if type(text) is str:
        return as_utf8(text)
    raise ValueError("not a string")


READERS = {"string": (_string, pa.string()), "double": (_double, pa.float64()), "bigint": (_bigint, pa.int64())}


def json_fields(fields: Mapping[str, str]) -> PayloadFormat:
    """A format for JSON objects with the given fields, each a string, a double or a bigint.

    A payload fits if it is one JSON object and each field is absent, null or of its type: a bigint is a number of
    64 bits without fraction or exponent, a double any number. Absent fields give null, other members are ignored.
    """
    if unknown := set(fields.values()) - set(READERS):
        raise ValueError(f"unknown field types: {sorted(unknown)}")
    readers = [(name, READERS[kind][0]) for name, kind in fields.items()]
    struct = pa.struct([(name, READERS[kind][1]) for name, kind in fields.items()])

    def read(value: bytes | None) -> dict | None:
        members = None if value is None else json_object(value)
        if members is None:
            return None
        try:
            return {name: None if members.get(name) is None else reader(members[name]) for name, reader in readers}
        except ValueError:
            return None

    def decode(values: pa.Array) -> pa.Array:
        return pa.array([read(v) for v in values.to_pylist()], struct)

    decode.__annotations__ = {"values": pa.Array, "return": pa.Array}
    returned = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    return F.arrow_udf(decode, f"struct<{returned}>")
