"""Per-row helpers as Column expressions over whole tables or streams.

All of them compose Spark built-ins, so they stay inside whole-stage code
generation. Numbers parsed from text are accepted only when the text is
exactly a base-10 integer; everything else gives null instead of failing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exactly a base-10 integer with an optional leading minus sign.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def md5_hex(col: str | Column) -> Column:
    """MD5 of the UTF-8 bytes as 32 lower-case hex digits; null stays null."""
    return F.md5(_c(col))


def md5_unpadded(col: str | Column) -> Column:
    """MD5 printed as an unsigned hex number: leading zeros dropped, an all-zero digest is '0'."""
    return F.regexp_replace(F.md5(_c(col)), r"^0+(?!$)", "")


def strict_integer(text: str | Column, type_name: str = "bigint") -> Column:
    """``text`` as an integer when it is exactly a base-10 integer, else null (overflow included)."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def split_fields(col: str | Column, sep: str, fields: list[tuple[str, str]]) -> list[Column]:
    """Split text on the regex ``sep`` and type the pieces by position.

    ``fields`` lists (name, type) for the leading pieces; extra pieces are
    ignored and missing ones give null. Integer types use strict parsing,
    strings are kept unchanged.
    """
    parts = F.split(_c(col), sep, -1)
    out = []
    for i, (name, type_name) in enumerate(fields):
        piece = F.get(parts, i)
        if type_name in ("string", "str"):
            out.append(piece.alias(name))
        elif type_name in ("bigint", "int", "smallint", "tinyint", "long"):
            out.append(strict_integer(piece, type_name).alias(name))
        else:
            out.append(piece.try_cast(type_name).alias(name))
    return out


def strip_space(col: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def clean_cast(col: str | Column, type_name: str = "bigint") -> Column:
    """Trim white space, delete every double quote, then parse a strict integer."""
    cleaned = F.regexp_replace(strip_space(col), '"', "")
    return strict_integer(cleaned, type_name)


def compose_key(parts: list[str | Column], sep: str = ":", prefix: str = "") -> Column:
    """``prefix`` followed by the parts joined with ``sep``; null when any part is null."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_c(p).cast("string"))
    return F.concat(F.lit(prefix), *pieces)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: A field that no message has. An object with it is put behind each text, to see where the text ends.
JSON_END = "end of text 5d1f0c"


def with_json_object(col: str | Column, schema: T.StructType, use: Callable[[Column], Column]) -> Column:
    """``use(fields)`` for text that is exactly one JSON object, ``fields`` being a struct of ``schema``; null for any other text.

    The text is parsed once, as the first of two objects in a list. Whatever follows it
    makes the list longer, shorter or invalid.
    """
    marked = T.ArrayType(T.StructType([*schema, T.StructField(JSON_END, T.IntegerType())]))
    found = F.from_json(F.concat(F.lit("["), _c(col), F.lit(f',{{"{JSON_END}":1}}]')), marked, STRICT_JSON)

    def exact(two: Column) -> Column:
        first = F.get(two, 0)
        ends = (F.size(two) == 2) & first.isNotNull() & first[JSON_END].isNull() & (F.get(two, 1)[JSON_END] == 1)
        return F.when(ends, use(first))

    return F.get(F.transform(F.array(found), exact), 0)


def json_object(col: str | Column, schema: T.StructType) -> Column:
    """Text that is exactly one JSON object, as a struct of ``schema``; null for any other text."""
    return with_json_object(col, schema, lambda fields: F.struct(*[fields[f.name].alias(f.name) for f in schema]))


def variant_text(value: Column) -> Column:
    """A parsed JSON value if it is a text, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_text(col: str | Column, field: str) -> Column:
    """A field of a JSON object if it is a text; null for numbers, other values and other texts."""
    schema = T.StructType([T.StructField(field, T.VariantType())])
    return with_json_object(col, schema, lambda fields: variant_text(fields[field]))


def json_fields(col: str | Column, fields: dict[str, str]) -> Column:
    """Extract fields of a JSON object as a struct, parsing the text once.

    Every field is read as text first (a JSON number keeps its digits), then
    integer fields are parsed strictly, so a number written as a string is
    accepted. Text that is not exactly one JSON object gives a null struct.
    """

    def typed(parsed: Column) -> Column:
        out = []
        for name, type_name in fields.items():
            raw = parsed[name]
            if type_name in ("bigint", "int", "long"):
                out.append(strict_integer(raw, type_name).alias(name))
            elif type_name == "string":
                out.append(raw.alias(name))
            else:
                out.append(raw.try_cast(type_name).alias(name))
        return F.struct(*out)

    return with_json_object(col, T.StructType([T.StructField(name, T.StringType()) for name in fields]), typed)


def is_json_object(col: str | Column) -> Column:
    """True when the text is exactly one JSON object; false for other JSON, bad JSON and null."""
    return F.coalesce(with_json_object(col, T.StructType([]), lambda _: F.lit(True)), F.lit(False))


def json_encode(cols: list[str]) -> Column:
    """Pack the columns into one JSON object; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def parse_timestamp(col: str | Column, fmt: str = "yyyyMMddHHmmss", zone: str = "UTC") -> Column:
    """Parse text written in ``fmt`` in time zone ``zone`` into an instant; bad text gives null."""
    local = F.try_to_timestamp(_c(col), F.lit(fmt))
    return F.to_utc_timestamp(local, zone) if zone != "UTC" else local


def format_timestamp(col: str | Column, fmt: str = "yyyyMMddHHmmss", zone: str = "UTC") -> Column:
    """Write an instant as text in ``fmt`` as seen in time zone ``zone``."""
    return F.date_format(F.from_utc_timestamp(_c(col), zone), fmt)


def date_stamp(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds to a UTC yyyy-MM-dd date text."""
    return F.date_format(F.timestamp_millis(_c(epoch_ms)), "yyyy-MM-dd")


def bytes_to_hex(col: str | Column) -> Column:
    """Lower-case hex, two digits per byte."""
    return F.lower(F.hex(_c(col)))


def bytes_to_text(col: str | Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def text_to_bytes(col: str | Column) -> Column:
    """UTF-8 bytes of text."""
    return _c(col).cast("binary")


def add_constant(col: str | Column, n: int, type_name: str = "bigint") -> Column:
    """``col + n``; null stays null."""
    return (_c(col).cast(type_name) + F.lit(n).cast(type_name)).cast(type_name)


def range_map(col: str | Column, lo, hi, target, default=None) -> Column:
    """``target`` when lo <= col <= hi, else ``default`` (or the input when there is no default); null stays null."""
    c = _c(col)
    other = c if default is None else F.lit(default)
    return F.when(c.isNull(), F.lit(None)).when(c.between(lo, hi), F.lit(target)).otherwise(other)


def split_drop_trailing(col: str | Column, pattern: str) -> Column:
    """Split on the regex ``pattern`` the way Java's String.split does: trailing empty pieces are
    dropped, a value with no match is one piece ('' gives ['']), and a value made only of
    separators gives no piece."""
    c = _c(col)
    parts = F.split(c, pattern, -1)
    last = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    return (F.when(c == "", F.array(F.lit("")))
            .when(last == 0, F.array().cast("array<string>"))
            .otherwise(F.slice(parts, 1, F.size(parts) - last + 1)))


def fields_on_whitespace(col: str | Column) -> Column:
    """The non-empty pieces of text split on runs of white space."""
    return F.filter(F.split(_c(col), r"\s+", -1), lambda x: x != "")
