"""String parsing and escaping functions for model files."""

import re
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    try_url_decode,
    url_encode,
    when,
)

# CSV null marker. With the default marker, Spark would also read a quoted empty code as null.
SENTINEL_TEXT = chr(0xFFFF)

_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = rf"\A[{_WHITESPACE}]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[{_WHITESPACE}]*+\z"
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][\w.-]*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def starts_with_digit(text: Column) -> Column:
    """Check whether the first character is an ASCII digit, using two string comparisons."""
    return (text >= "0") & (text < ":")


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double; return null for anything else, including ``nan``."""
    return when(text.rlike(_DECIMAL_PATTERN), text).cast("double")


def to_integer(text: Column) -> Column:
    """Parse a decimal string as an int, truncating toward zero; null if invalid or out of range."""
    # Fast path: nearly all years and modes are short digit strings that need no regex or double cast.
    may_be_int = (
        (octet_length(text) < 10) & starts_with_digit(text) & ~text.contains(".")
    )
    fast_path = when(
        may_be_int & starts_with_digit(substring(text, -1, 1)), text.try_cast("int")
    )
    return coalesce(fast_path, to_double(text).try_cast("int"))


def split_fields(line: Column) -> Column:
    """Split a CSV line of any width into fields, keeping quotes; null if quotes are unbalanced."""
    quote_count = regexp_count(line, lit('"'))
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Remove a quoted CSV field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def escape_name(name: str) -> str:
    """Percent-encode a string as a file name that is not treated as hidden."""
    return re.sub("^[_.]|~", lambda match: f"%{ord(match[0]):X}", quote(name, safe=" "))


def encode_name(name: Column | str) -> Column:
    """Percent-encode a column of file names in the same way as :func:`escape_name`."""
    encoded = translate(url_encode(name), "+", " ")
    for pattern, escape in ((r"\*", "%2A"), ("^_", "%5F"), (r"^\.", "%2E")):
        encoded = regexp_replace(encoded, pattern, escape)
    text = concat(name)
    return when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(encoded)


def decode_path(path: Column) -> Column:
    """Percent-decode a path, leaving it unchanged if it has no escapes or is malformed."""
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return coalesce(when(path.contains("%"), decoded), path)
