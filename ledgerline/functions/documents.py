"""JSON document expressions.

Card documents arrive as JSON text. They are parsed once into a VARIANT with
``try_parse_json``, which is strict about repeated keys (anywhere in the
document) and about truncated text, and every field is then read with
``variant_get``. The parser stops behind the first value, so a text is parsed
as the first of two array elements: anything that follows the document then
breaks the array or moves the marker behind it. All of it stays inside the JVM and whole-stage codegen.

Field values follow one rule: a field is read as its text, the null tokens
below turn into SQL NULL, and the text is converted with ``try_cast`` so that a
value that does not convert becomes NULL instead of failing the job.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that the landing format treats as SQL NULL (case-sensitive).
NULL_TOKENS = ("NULL", "")

# Reasons a landed document is rejected.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
REPEATED_KEY = "repeated_key"

_STARTS_WITH_BRACE = r"^[ \t\r\n]*\{"


_END = "#end#"


def _with_end(raw: Column) -> Column:
    """``raw`` as the first element of a JSON array whose second is the end marker."""
    return F.concat(F.lit("["), raw, F.lit(f',"{_END}"]'))


def parse_document(raw: Column) -> Column:
    """VARIANT of ``raw``, or NULL when it is not exactly one JSON value or repeats a key."""
    both = F.try_parse_json(_with_end(raw))
    alone = (F.variant_get(both, "$[1]", "string") == _END) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(both, "$[0]", "variant"))


def is_json(raw: Column) -> Column:
    """Whether ``raw`` is exactly one JSON value; repeated keys are allowed."""
    both = F.from_json(_with_end(raw), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == _END), F.lit(False))


def refuse_constant(name: str) -> None:
    """For Python's JSON parser, which otherwise reads NaN and Infinity."""
    raise ValueError(f"{name} is not JSON")


def last_values(text: str | None) -> str | None:
    """JSON text in which every key keeps its last value only; NULL when ``text`` is not one JSON value."""
    try:
        return json.dumps(json.loads(text or "", parse_constant=refuse_constant))
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(StringType())
def last_value_texts(texts: pd.Series) -> pd.Series:
    """:func:`last_values` for texts that the strict parser rejects."""
    return texts.map(last_values)


def rejection_reason(raw: Column, doc: Column) -> Column:
    """Why a document is rejected, or NULL when it is one JSON object.

    ``doc`` is ``parse_document(raw)``. Order of reasons: text that is not JSON
    at all, then JSON that is not an object, then an object that repeats a key
    at any depth.
    """
    is_object_text = raw.rlike(_STARTS_WITH_BRACE)
    return (
        F.when(doc.isNotNull(), F.when(is_object_text, F.lit(None)).otherwise(F.lit(NOT_OBJECT)))
        .when(~is_json(raw), F.lit(INVALID_JSON))
        .when(~is_object_text, F.lit(NOT_OBJECT))
        .otherwise(F.lit(REPEATED_KEY))
        .cast("string")
    )


def null_tokens(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """``text`` with the null tokens replaced by SQL NULL."""
    return F.when(~text.isin(*tokens), text)


def field_text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text, null tokens applied; NULL when absent."""
    return null_tokens(F.variant_get(doc, path, "string"))


def field_as(doc: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` converted to ``type_name``; NULL when it does not convert.

    A time needs its date: the cast alone would read ``10:00`` as today's.
    """
    text = field_text(doc, path)
    if type_name == "timestamp":
        text = F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text)
    return text.try_cast(type_name)


def whole_units(doc: Column, path: str) -> Column:
    """A money field rounded half away from zero to whole units, as decimal(38,0).

    The decimal cast of the exact decimal text rounds half up on magnitude,
    so 599.50 gives 600 and -2.5 gives -3.
    """
    return field_as(doc, path, "decimal(38,0)")


def integer_digits(doc: Column, path: str) -> Column:
    """A JSON string exactly as written, or a JSON integer as its decimal digits.

    Null tokens give NULL, and so does any other JSON type. Integers wider than
    64 bits are held as decimal(p,0) in a VARIANT and keep every digit.
    """
    value = F.variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    is_integer = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.when(kind == "STRING", null_tokens(F.variant_get(value, "$", "string")))
        .when(is_integer, F.variant_get(value, "$", "string"))
    )
