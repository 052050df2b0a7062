"""Finding and parsing JSON that is embedded in HTML, without leaving the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wickwork.functions import ColumnOrName
from wickwork.functions.numbers import is_decimal, parse_integer

# Every repetition is possessive or over single characters, so long pages cannot overflow the stack.
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[\s/]*+(?:>|\z)"
_SCRIPT_START = r"<(?i:script)(?=[\s/>])"
_SCRIPT_END = r"(?:</(?i:script)[\s/>]|\z)"
_SCRIPT_TEXT = rf"(?:[^<]++|(?!{_SCRIPT_END})<)*+"
_COMMENT = r"<!--.*?(?:-->|\z)"


def extract_script_text(html: ColumnOrName, element_id: str) -> Column:
    """Text of the first ``<script>`` whose id is exactly ``element_id``; null without one.

    Attribute order, quoting and the case of names don't matter. Look-alikes inside comments,
    attribute values and other scripts are stepped over.
    """
    name = re.escape(element_id)
    has_id = rf"""[\s/]*+(?i:id)\s*+=\s*+(?:"{name}"|'{name}'|{name}(?=[\s>]))"""
    wanted = rf"{_SCRIPT_START}(?:(?!{has_id}){_ATTRIBUTE})*+{has_id}{_REST_OF_TAG}"
    other_script = rf"{_SCRIPT_START}{_REST_OF_TAG}{_SCRIPT_TEXT}{_SCRIPT_END}"
    other_tag = rf"<[A-Za-z][^\s/>]*+{_REST_OF_TAG}"
    skipped = rf"[^<]++|(?!{wanted})(?:{_COMMENT}|{other_script}|{other_tag}|<)"
    pattern = rf"(?s)\A(?:{skipped})*+{wanted}({_SCRIPT_TEXT})"
    return get(regexp_extract_all(html, lit(pattern), 1), 0)


def parse_strict_json(text: ColumnOrName) -> Column:
    """The variant that ``text`` encodes; null unless all of it is one valid JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows. So the text is parsed
    as the first of two array elements, and counts only if the second is the marker put there.
    """
    marker = xxhash64(text).cast("string")
    pair = try_parse_json(concat(lit("["), text, lit(',"'), marker, lit('"]')))
    whole = F.filter(
        array(pair), lambda parsed: try_variant_get(parsed, "$[1]", "string") == marker
    )
    return try_variant_get(get(whole, 0), "$[0]", "variant")


def json_field(value: ColumnOrName, path: str) -> Column:
    """The variant at a JSON ``path``: null if it is missing, a variant null for JSON ``null``."""
    return try_variant_get(value, path, "variant")


def is_json_object(value: ColumnOrName, path: str = "$") -> Column:
    """Whether there is an object at ``path``; never null."""
    return try_variant_get(value, path, "struct<>").isNotNull()


def is_json_array(value: ColumnOrName, path: str = "$") -> Column:
    """Whether there is an array at ``path``, whatever its elements are; never null."""
    return try_variant_get(value, path, "array<struct<>>").isNotNull()


def is_json_string(value: ColumnOrName, path: str = "$") -> Column:
    """Whether there is a string at ``path``; never null."""
    return schema_of_variant(json_field(value, path)).eqNullSafe("STRING")


def json_text(value: ColumnOrName, path: str) -> Column:
    """The string at ``path``, or the JSON text of any other value but ``null``."""
    return try_variant_get(value, path, "string")


def json_number(value: ColumnOrName, path: str) -> Column:
    """The double at ``path`` if that holds a number or decimal text, else null."""
    # A number beyond the range of a double has become infinity, which is not decimal as text.
    is_number = is_decimal(json_text(value, path)) | (
        schema_of_variant(json_field(value, path)) == "DOUBLE"
    )
    return when(is_number, try_variant_get(value, path, "double"))


def json_integer(value: ColumnOrName, path: str) -> Column:
    """The 64-bit integer at ``path`` if that holds a whole number, also as text, else null."""
    number = json_number(value, path)
    whole = when(number % 1 == 0, number.try_cast("bigint"))
    return coalesce(parse_integer(json_text(value, path)), whole)
