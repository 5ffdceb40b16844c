"""JSON payload handling as built-in column expressions.

A payload is *valid* when the whole text is exactly one JSON value of any type
(object, array, string, number, ``true``/``false`` or ``null``).  Repeated
object fields are allowed and the last one wins.  Null, empty or blank text,
truncated text, single-quoted pseudo-JSON and text with trailing content are
invalid.

The text is parsed once into a ``VARIANT`` wrapped in a one-element array:
``[`` + text + ``]``.  The wrapper turns trailing content and empty text into
parse errors, which ``try_parse_json`` alone would accept or ignore.  Texts
that contain ``]`` are checked a second time inside an object wrapper, which
rejects a text that closes the array wrapper early.  All field paths in this
module therefore start at ``$[0]``.

Field readers follow one set of rules:

* text: a string as is, a number or boolean as its JSON text; missing or null
  gives ``''``.
* int: a JSON integer that fits in 32 bits; anything else gives ``0``.
* strict readers return null unless the field has exactly the wanted JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON number without fraction or exponent that fits in 64 bits reports this
# variant type; decimals such as 12.0 report DECIMAL(p,s) and floats DOUBLE.
_INTEGER_TYPE = "BIGINT"
_STRING_TYPE = "STRING"

# Whitespace allowed around a JSON text: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# ISO-8601 instant: date, 'T', time, optional fraction, then 'Z' or +hh:mm/-hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


# Epoch milliseconds of the first and last instant that a timestamp can hold.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped_parse(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _doc_if_valid(wrapped: Column, text: Column) -> Column:
    # The wrapper parses to an array with exactly one element: not blank (an
    # empty array) and no second element (a top-level comma).
    one_value = (F.trim(text, F.lit(JSON_WHITESPACE)) != F.lit("")) \
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    # Only texts holding ']' can close the array wrapper early; re-check them
    # as the value of an object, where an early ']' is a syntax error.
    closes_early = F.instr(text, "]") > 0
    object_ok = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(wrapped.isNotNull() & one_value & (~closes_early | object_ok), wrapped)


def with_json_doc(df: DataFrame, text: str = "value", name: str = "doc") -> DataFrame:
    """Add the parsed document ``name`` of column ``text`` (null when invalid).

    The text is parsed by a one-element generator, so each text is parsed
    exactly once per row; the validity checks then read the generated column.
    A plain projected parse would be repeated in every filter the optimizer
    pushes below the projection.
    """
    parsed = df.select("*", F.explode(F.array(_wrapped_parse(F.col(text)))).alias("_wrapped"))
    return parsed.withColumn(name, _doc_if_valid(F.col("_wrapped"), F.col(text))).drop("_wrapped")


def valid_json_rows(df: DataFrame, text: str = "value", name: str = "doc") -> DataFrame:
    """Rows whose ``text`` is valid JSON, with the parsed document ``name``."""
    return with_json_doc(df, text, name).where(F.col(name).isNotNull())


def json_path(*names: str | int) -> str:
    """Variant path inside a wrapped document: object fields by name, array elements by position from 0."""
    steps = (f"[{n}]" if isinstance(n, int) else '["' + n.replace('"', '\\"') + '"]' for n in names)
    return "$[0]" + "".join(steps)


def field(doc: Column | str, *names: str | int) -> Column:
    """The raw variant at ``names``; SQL null when the path is missing."""
    return F.try_variant_get(_col(doc), json_path(*names), "variant")


def field_text(doc: Column | str, *names: str | int) -> Column:
    """Text of a field: strings as is, numbers and booleans as JSON text, else ''."""
    return F.coalesce(F.try_variant_get(_col(doc), json_path(*names), "string"), F.lit(""))


def field_string(doc: Column | str, *names: str | int) -> Column:
    """The field's value when it is a JSON string, else null."""
    v = field(doc, *names)
    return F.when(F.schema_of_variant(v) == _STRING_TYPE, F.try_variant_get(v, "$", "string"))


def field_long(doc: Column | str, *names: str | int) -> Column:
    """The field's value when it is a JSON integer within 64 bits, else null."""
    v = field(doc, *names)
    return F.when(F.schema_of_variant(v) == _INTEGER_TYPE, F.try_variant_get(v, "$", "bigint"))


def array_length(doc: Column | str, *names: str | int) -> Column:
    """Number of elements of a JSON array; null for anything else."""
    return F.size(F.try_variant_get(_col(doc), json_path(*names), "array<variant>"))


def field_int_or_null(doc: Column | str, *names: str | int) -> Column:
    """The field's value when it is a JSON integer within 32 bits, else null."""
    v = field(doc, *names)
    return F.when(F.schema_of_variant(v) == _INTEGER_TYPE, F.try_variant_get(v, "$", "int"))


def field_int(doc: Column | str, *names: str | int) -> Column:
    """The field's value when it is a JSON integer within 32 bits, else 0."""
    return F.coalesce(field_int_or_null(doc, *names), F.lit(0))


def iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 'yyyy-MM-ddTHH:mm:ss[.f](Z|+hh:mm)' text to a UTC timestamp.

    Other forms (a space instead of 'T', a date only, no offset) give null.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def epoch_millis_instant(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999, where no timestamp exists."""
    millis = _col(millis)
    return F.when(millis.between(*EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits of a timestamp."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))
