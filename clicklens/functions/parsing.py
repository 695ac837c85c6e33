"""Lenient parsing of dates, integers and JSON objects.

Bad input never fails a job here: it yields null, and callers that must set
rows aside test for that null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year-month-day date with or without zero padding, e.g. 2026-03-05 or 2026-3-5.
# \z is the very end of the text; $ would also match before a last line feed.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# An optional minus sign followed by decimal digits.
INTEGER_SHAPE = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """The calendar date written as year-month-day, padded or not.

    Null for other shapes and for impossible dates such as 2026-02-30.
    """
    text = _col(text)
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "y-M-d"))


def strict_integer(text: Column | str, type_name: str = "bigint",
                   trim: bool = True) -> Column:
    """Text read as an integer: optional minus sign and digits only.

    Surrounding blanks are removed first when ``trim`` is set. Values out of
    the range of ``type_name`` give null.
    """
    text = _col(text)
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast(type_name))


def json_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is one complete JSON object.

    The parser ignores what follows a complete value. Text after the object
    breaks an array or an object around it, so both must parse.
    """
    text = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(F.schema_of_variant(listed).startswith("ARRAY<OBJECT"),
                  F.try_variant_get(member, "$.k", "variant"))


# JSON kinds as reported by schema_of_variant, and the Spark type to read them as.
_JSON_KINDS = {
    "string": ("STRING", "string"),
    "integer": ("BIGINT", "bigint"),
    "boolean": ("BOOLEAN", "boolean"),
}


def json_member(obj: Column, name: str, kind: str) -> Column:
    """Member ``name`` of a parsed object when its JSON kind is ``kind``.

    ``kind`` is ``string``, ``integer`` or ``boolean``; a member of another
    kind (for example a quoted number where an integer is expected) is null.
    """
    kind_name, spark_type = _JSON_KINDS[kind]
    path = "$." + name
    member = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(member) == F.lit(kind_name),
                  F.variant_get(obj, path, spark_type))
