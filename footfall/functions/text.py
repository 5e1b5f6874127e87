"""String helpers shared by the file formats. Only ASCII whitespace counts as a separator; ids are never normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"

# Matches ids that are safe in every text format: no ASCII whitespace, commas, quotes or backslashes.
PLAIN_ID = r"""[^\s,'"\\]++"""

_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])'


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from `text`."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_plain_id(text: Column) -> Column:
    """Check whether an id is safe to write in every text format."""
    return fully_matches(text, PLAIN_ID)


def is_integer(text: Column, max_digits: int) -> Column:
    """Check whether `text` is an optional sign followed by 1 to `max_digits` ASCII digits."""
    return fully_matches(text, rf"[+-]?[0-9]{{1,{max_digits}}}")


def split_tokens(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def quote_and_escape(text: Column) -> Column:
    """Wrap `text` in double quotes, escaping backslashes, double quotes and line breaks."""
    for raw, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))


def json_field(document: Column, key: str) -> Column:
    """Extract a top-level JSON field as a string. Returns null unless the document is exactly one object.

    Numbers keep their original formatting, so `1.50` is not normalized to `1.5`.
    """
    with_quoted_numbers = F.regexp_replace(document, _JSON_STRING_OR_NUMBER, '"$1$2"')

    def reparse_if_nested(value: Column) -> Column:
        return F.when(
            value.rlike(r"\A[\[{]"), _parse_json_field(document, key)
        ).otherwise(value)

    return F.transform(
        F.array(_parse_json_field(with_quoted_numbers, key)), reparse_if_nested
    )[0]


def _parse_json_field(document: Column, key: str) -> Column:
    """Parse a top-level JSON field, rejecting documents with trailing content.

    The parser stops after the first value, so the document is wrapped in an array and followed by a sentinel.
    The sentinel is the document's own hash, which the document cannot spoof.
    """
    sentinel = F.xxhash64(document).cast("string")
    wrapped = F.concat(
        F.lit("["), document, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def extract_field(objects: Column) -> Column:
        return F.when(F.get(objects, 1)["seal"] == sentinel, F.get(objects, 0)[key])

    return F.transform(
        F.array(F.from_json(wrapped, "array<map<string, string>>", strict_options)),
        extract_field,
    )[0]
