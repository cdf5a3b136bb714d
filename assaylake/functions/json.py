"""Strict JSON handling in Spark SQL.

Spark's readers are lenient: they accept single quotes and NaN, ignore trailing text, and coerce numbers to strings
to fit the schema. These expressions accept only standard JSON and do not coerce between types.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# In valid JSON, group 1 captures everything from the previous match up to the next number, and group 2 that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def is_json(text: Column) -> Column:
    """Check that the text is exactly one standard JSON value. Duplicate keys are allowed. Never returns null."""
    # Append the text's hash as a sentinel. The text cannot contain its own hash, so closing the array early fails.
    sentinel = F.md5(text)
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.coalesce(F.get(parsed, 1) == sentinel, F.lit(False))


def starts_with_object(text: Column) -> Column:
    """Check whether the text is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A[ \t\r\n]*\{")


def is_json_object(text: Column) -> Column:
    return F.coalesce(starts_with_object(text), F.lit(False)) & is_json(text)


def members(text: Column) -> Column:
    """Parse a JSON object with unique keys into a map of variants for `members_to_json`. Other input yields null.

    Variants would round long numbers, so each number is encoded as a string prefixed with the hash of the text.
    """
    encoded_json = F.regexp_replace(
        text,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), F.md5(text), F.lit('$2"')),
    )
    return F.when(
        is_json_object(text),
        F.from_json(encoded_json, "map<string, variant>", STRICT_JSON_OPTIONS),
    )


def members_to_json(fields: Column, text: Column) -> Column:
    """Serialize a subset of `members(text)` back to a JSON object, preserving the original number literals."""
    # JSON cannot contain an unescaped U+0001, so substituting it for the hash allows a constant regex.
    marked_json = F.replace(
        F.to_json(fields), F.concat(F.lit('"'), F.md5(text)), F.lit("\x01")
    )
    return F.regexp_replace(marked_json, '\x01([^"]*)"', "$1")


def get_member(valid_json: Column, *path: str) -> Column:
    """Return the variant at the nested `path`, or null. Keys are case-sensitive, and the last duplicate key is used."""
    schema = "variant"
    for key in reversed(path):
        schema = f"struct<`{key}`: {schema}>"
    value = F.from_json(valid_json, schema, STRICT_JSON_OPTIONS)
    for key in path:
        value = value[key]
    return value


def as_string(value: Column) -> Column:
    """Cast a variant holding a JSON string to string. Other types yield null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a variant holding a JSON number to double. Other types, including quoted numbers, yield null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def get_string_member(text: Column, *path: str) -> Column:
    """Return the unescaped string at `path`, or null if the text is not a JSON object or has no string there."""
    return F.when(is_json_object(text), as_string(get_member(text, *path)))


def quote_string(text: Column) -> Column:
    """Encode the text as a JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)\A\[(.*)\]\z", 1)


def string_value_prefix_pattern(prefix: str) -> str:
    """Build a regex that matches each whole string value in valid JSON whose unescaped text starts with `prefix`.

    This works because a quote followed by a letter either opens a string or is escaped, and only keys precede a colon.
    """
    if not re.fullmatch(r"\w+", prefix, re.ASCII):
        raise ValueError(
            f"the prefix must consist of ASCII letters, digits and underscores, got {prefix!r}"
        )
    prefix_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in prefix)
    return rf'(?<!\\)"{prefix_pattern}(?:[^"\\]++|\\.)*+"(?![ \t\r\n]*:)'
