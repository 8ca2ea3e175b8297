"""Strict JSON checks and one-level unwrapping of JSON text.

Spark's JSON readers are lenient (single quotes, trailing text after a
value), so validity is decided by Python's standard-library parser inside a
vectorized (Arrow-batched) UDF.  The helper is small and stateless; Spark
does the splitting, projection and everything around it.

A text is JSON when, apart from surrounding spaces, tabs and line breaks,
it is exactly one JSON value.  Its kind is 'object', 'array', 'string',
'scalar' (number, true, false, null) or 'invalid'.  Unwrapping a JSON string
gives its content with escapes resolved; any other value gives its text with
the whitespace outside strings removed, keys and strings as written.
"""

from __future__ import annotations

import json
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INSPECT_TYPE = "kind string, unwrapped string, inner_kind string"

# A JSON string literal, or a run of JSON whitespace outside strings.
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+', re.S)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


# One step of a JSON text: an opening or closing bracket, a comma, a key with its colon, or a plain value.
_STEP = re.compile(r'''[ \t\n\r]*(?:
    (?P<open>[\[{]) | (?P<close>[\]}]) | (?P<comma>,)
  | (?P<string>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")(?P<colon>[ \t\n\r]*:)?
  | (?P<plain>true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)
)[ \t\n\r]*''', re.X)


def _is_nested_json(text: str) -> bool:
    """Whether ``text`` is one JSON array or object, nested to any depth."""
    brackets: list[str] = []
    # What may come next: a value, a key, or what follows a value; an empty bracket may also close.
    expected, may_close, at = "value", False, 0
    while at < len(text):
        step = _STEP.match(text, at)
        if not step:
            return False
        at = step.end()
        if step["close"]:
            if not brackets or brackets.pop() + step["close"] not in ("[]", "{}") or not (
                    expected == "after" or may_close):
                return False
            expected, may_close = "after", False
            if not brackets:
                return at == len(text)
        elif step["comma"]:
            if expected != "after" or not brackets:
                return False
            expected, may_close = "key" if brackets[-1] == "{" else "value", False
        elif step["colon"]:
            if expected != "key":
                return False
            expected, may_close = "value", False
        elif expected != "value":
            return False
        elif step["open"]:
            brackets.append(step["open"])
            expected, may_close = "key" if step["open"] == "{" else "value", True
        else:
            expected, may_close = "after", False
    return False


def parse(text):
    """(True, value) for a JSON text, else (False, None).

    Only the value's kind, and a string's content, can be relied on: integers
    are not converted, as they may have any number of digits, and a value
    nested too deeply for the parser is given as an empty one.
    """
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant, parse_int=lambda digits: 0)
    except RecursionError:
        found = _is_nested_json(text)
        return found, ([] if text.lstrip(" \t\n\r").startswith("[") else {}) if found else None
    except ValueError:
        return False, None


def kind_of(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    return "scalar"


def _safe(text: str) -> str:
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def inspect_text(text):
    """(kind, unwrapped, inner_kind) of one text; NULL text gives all NULL."""
    if text is None:
        return None, None, None
    ok, value = parse(text)
    if not ok:
        return "invalid", None, None
    kind = kind_of(value)
    if kind == "string":
        inner_ok, inner = parse(value)
        return kind, _safe(value), kind_of(inner) if inner_ok else "invalid"
    return kind, _STRING_OR_SPACE.sub(lambda m: m.group(1) or "", text.strip(" \t\n\r")), None


def _inspect_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [inspect_text(t) for t in texts]
    return pd.DataFrame(rows, columns=["kind", "unwrapped", "inner_kind"], dtype=object)


_UDF = None


def json_inspect(text: str | Column) -> Column:
    """Struct (kind, unwrapped, inner_kind) for a text column."""
    global _UDF
    if _UDF is None:
        _UDF = F.pandas_udf(_inspect_batch, INSPECT_TYPE)
    c = F.col(text) if isinstance(text, str) else text
    return _UDF(c)


FIELDS_TYPE = "array<struct<field:string,kind:string>>"


def _value_kind(value) -> str:
    if isinstance(value, str):
        return "string"
    if isinstance(value, (dict, list)):
        return "nested"
    return "other" if value is None or isinstance(value, bool) else "number"


def _outer_fields(text: str) -> dict[str, str]:
    """The fields of an object that is nested too deeply for the parser, with a character of their kind."""
    fields, depth, at, name = {}, 0, 0, None
    while at < len(text):
        step = _STEP.match(text, at)
        at = step.end()
        if depth == 1 and step["colon"]:
            name = json.loads(step["string"])
        elif depth == 1 and name is not None:
            plain = step["plain"]
            fields[name] = ("nested" if step["open"] else "string" if step["string"] else
                            "other" if plain in ("true", "false", "null") else "number")
            name = None
        depth += bool(step["open"]) - bool(step["close"])
    return fields


def object_fields(text: str | None) -> dict[str, str]:
    """The top-level fields of a JSON object, or of one inside a JSON string, with the kind of each value.

    Kinds are string, number, nested (an object or array) and other (true,
    false, null).  A repeated name has its last value; any other text has no fields.
    """
    for _ in range(2):
        _, value = parse(text)
        if isinstance(value, dict):
            return {name: _value_kind(kind) for name, kind in value.items()} or (
                _outer_fields(text) if text.strip(" \t\n\r") != "{}" else {})
        if not isinstance(value, str):
            return {}
        text = value
    return {}


def json_fields(text: Column) -> Column:
    """``array<struct<field, kind>>``: what ``object_fields`` finds in each text."""
    @F.arrow_udf(FIELDS_TYPE)
    def fields(texts: pa.Array) -> pa.Array:
        found = [object_fields(text) for text in texts.to_pylist()]
        offsets = [0]
        for each in found:
            offsets.append(offsets[-1] + len(each))
        names = pa.array([_safe(name) for each in found for name in each], pa.string())
        kinds = pa.array([kind for each in found for kind in each.values()], pa.string())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([names, kinds], ["field", "kind"]))

    return fields(text)
