"""Decoding record values into typed columns, and telling why a record fails.

Each decoder returns expressions rather than a finished frame, so a job
decodes inside its own projection and Catalyst keeps the whole chain in one
code-generated stage.  ``fits`` says whether a record conforms; ``reason``
names the first rule it breaks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtable.functions import json as J

#: An integer literal, optionally signed; range is checked by the cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_SQL_TYPES = {"bigint": "bigint", "int": "int", "string": "string"}


@dataclass
class Decoded:
    """Typed field expressions of one record, with its fit and failure reason."""

    fields: dict[str, Column]
    fits: Column
    reason: Column


def delimited(text: Column, fields: list[tuple[str, str]], sep: str = ",") -> Decoded:
    """Values split on ``sep`` and mapped to ``fields`` by position.

    ``fields`` lists ``(name, kind)`` with kind ``bigint``, ``int`` or
    ``string``.  Each piece is trimmed of blanks; an empty string field is
    NULL; a numeric field must be an integer literal in range.  A record fits
    when it is not NULL, has exactly ``len(fields)`` pieces, and every numeric
    piece reads.  ``reason`` is ``null_value``, ``field_count`` or the name of
    the first numeric field that does not read.
    """
    parts = F.split(text, re.escape(sep), -1)
    out: dict[str, Column] = {}
    reason = F.when(text.isNull(), F.lit("null_value")).when(
        F.size(parts) != F.lit(len(fields)), F.lit("field_count"))
    for i, (name, kind) in enumerate(fields):
        raw = F.trim(F.get(parts, i))
        if kind == "string":
            out[name] = F.when(raw != F.lit(""), raw)
        else:
            value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(_SQL_TYPES[kind]))
            out[name] = value
            reason = reason.when(value.isNull(), F.lit(name))
    return Decoded(out, reason.isNull(), reason)


def json_fields(text: Column, fields: dict[str, str], parsed: Column) -> Decoded:
    """A JSON object value read by a declared schema.

    ``fields`` maps a dotted path to a kind (``integer``, ``int32``,
    ``number``, ``string``).  Names are case-sensitive, extra fields are
    ignored, and a field may be missing or JSON null (it reads as NULL).  A
    record fits when the value is a JSON object and every declared field that
    is present has its kind.  ``reason`` is ``null_value``, ``not_json``,
    ``not_object`` or ``type:<path>`` for the first field of the wrong kind.
    ``parsed`` is the parsed ``text`` (see
    :func:`streamtable.functions.json.with_parsed`).
    """
    reason = (F.when(text.isNull(), F.lit("null_value"))
              .when(parsed.isNull(), F.lit("not_json"))
              .when(~J.is_object(text, parsed), F.lit("not_object")))
    out: dict[str, Column] = {}
    for path, kind in fields.items():
        reason = reason.when(~J.kind_fits(parsed, path, kind), F.lit("type:" + path))
        out[path] = J.typed_field(parsed, path, kind)
    return Decoded(out, reason.isNull(), reason)


def split_key(text: Column, sep: str = ":") -> tuple[Column, Column]:
    """``key<sep>rest`` split at the first separator.

    The key is trimmed of blanks; the rest is kept exactly.  Both are NULL when
    there is no separator or the key is empty.
    """
    pos = F.instr(text, sep)
    key = F.trim(F.substring_index(text, sep, 1))
    ok = (pos > 0) & (key != F.lit(""))
    rest = F.substr(text, pos + F.lit(len(sep)))
    return F.when(ok, key), F.when(ok, rest)
