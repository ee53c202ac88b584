"""JSON payloads read through Spark's variant type.

A payload is parsed once and every field is then read from the parsed value, so
a record costs one parse however many fields a job needs.  Text that is not
exactly one JSON value parses to NULL, which is how records that do not fit are
recognised.  Where an object repeats a name, the last value counts.

Field text follows one rule everywhere: strings as they are, numbers by the
digits they were written with, objects and arrays as compact JSON, missing or
JSON null as NULL.  A variant stores numbers by their value, so in payloads with
fractions, exponents or very long numbers these travel as strings behind a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT_START = r"^[ \t\r\n]*\{"
#: Stands before the digits of a number that travels as a string.
MARK, ESCAPED_MARK = "\x01", r"\u0001"
#: Follows the payload in what is parsed, and is missing there if the payload ended early.
END = "end of payload 5b1c6f0e"
#: Numbers whose value alone does not tell how they were written.
_LONG_NUMBER = r"[0-9][.eE][0-9+-]|[0-9]{19}"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: The next number outside all strings, after what lies before it.
_NUMBER = (rf'(?s)\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\r\n,}\]]|\z)")
_LAST_NAME_COUNTS = "spark.sql.variant.allowDuplicateKeys"


def parse(text: Column) -> Column:
    """Parsed variant, or NULL when ``text`` is not one valid JSON value."""
    marked = F.when(text.rlike(_LONG_NUMBER), F.regexp_replace(text, _NUMBER, rf'$1"\\{ESCAPED_MARK}$2"')).otherwise(text)
    whole = F.array(F.try_parse_json(F.concat(F.lit("["), marked, F.lit(f',"{END}"]'))))
    return F.transform(whole, lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END, F.variant_get(v, "$[0]", "variant")))[0]


def with_parsed(df: DataFrame, text: Column, name: str = "_json") -> DataFrame:
    """Adds the parsed variant of ``text`` as column ``name``, parsed once.

    The parse sits in a one-element ``explode``, which Catalyst does not
    inline into later filters and projections; otherwise every field check
    would parse the payload again (measured at over three times the cost).
    The session is told to accept repeated names.
    """
    df.sparkSession.conf.set(_LAST_NAME_COUNTS, "true")
    return df.select("*", F.explode(F.array(parse(text))).alias(name))


def _unmarked(text: Column) -> Column:
    """Numbers as they were written, alone or within compact JSON."""
    return F.regexp_replace(text, r'^\x01|"\\u0001([^"]*)"', "$1")


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and its top level is a JSON object."""
    return parsed.isNotNull() & text.rlike(_OBJECT_START)


def _path(path: str) -> str:
    return "$." + path if path else "$"


def field_text(parsed: Column, path: str) -> Column:
    """Text at a dotted path (see the module rule); NULL if absent."""
    return _unmarked(F.variant_get(parsed, _path(path), "string"))


def _variant_type(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, _path(path), "variant"))


def _raw_text(parsed: Column, path: str) -> Column:
    """Text with the mark of a number kept; NULL for a value that is missing or JSON null."""
    return F.variant_get(parsed, _path(path), "string")


#: Field kinds a declared JSON schema may use, with the Spark type each reads as.
KIND_TYPES = {"integer": "bigint", "int32": "int", "number": "double", "string": "string"}


def is_absent(parsed: Column, path: str) -> Column:
    """True without a value at the path; JSON null is a value."""
    return _variant_type(parsed, path).isNull()


def is_string(parsed: Column, path: str) -> Column:
    return (_variant_type(parsed, path) == "STRING") & ~_raw_text(parsed, path).startswith(MARK)


def kind_fits(parsed: Column, path: str, kind: str) -> Column:
    """True when the field is absent, JSON null, or of the declared kind.

    Integers are written without fraction or exponent and fit 64 or 32 bits.
    """
    raw = _raw_text(parsed, path)
    if kind in ("integer", "int32"):
        # A string of digits has another type, a marked number has the mark.
        marked = raw.rlike(rf"^{MARK}-?[0-9]+\z") & F.ltrim(raw, F.lit(MARK)).try_cast(KIND_TYPES[kind]).isNotNull()
        plain = _variant_type(parsed, path) == "BIGINT"
        if kind == "int32":
            plain = plain & raw.try_cast("int").isNotNull()
        ok = plain | marked
    elif kind == "number":
        ok = raw.startswith(MARK) | _variant_type(parsed, path).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    elif kind == "string":
        ok = is_string(parsed, path)
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return raw.isNull() | ok


def typed_field(parsed: Column, path: str, kind: str) -> Column:
    """The field cast to its kind's Spark type; call after :func:`kind_fits`."""
    return field_text(parsed, path).try_cast(KIND_TYPES[kind])


def text_or_missing(parsed: Column, path: str) -> Column:
    """The string at a path; NULL for a value of any other type."""
    return F.when(is_string(parsed, path), _raw_text(parsed, path))


def text_list(parsed: Column, path: str) -> Column:
    """The array of strings at a path; NULL for a value of any other type."""
    values = F.when(_variant_type(parsed, path).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                    F.try_variant_get(parsed, _path(path), "array<string>"))
    return F.when(~F.exists(values, lambda v: F.coalesce(v.startswith(MARK), F.lit(False))), values)


def json_object(*cols: Column | str) -> Column:
    """A JSON object text built from columns, keeping null fields as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_subtree(parsed: Column, path: str) -> Column:
    """The value at a path as compact JSON text."""
    return _unmarked(F.to_json(F.variant_get(parsed, _path(path), "variant")))
