"""Expressions for normalizing labels and parsing delimited text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine digits always fit in an INT.
UNSIGNED = "[0-9]{1,9}"
INTEGER = f"-?{UNSIGNED}"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"

# A CSV field is either fully quoted or contains no quotes. Possessive quantifiers keep matching
# linear-time and prevent stack overflows on long lines.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = f'(?:{_QUOTED}|[^",]*+)'
# Lenient field pattern for finding record boundaries: only a leading quote opens a quoted field.
_LOOSE_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def plain_label(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters only. Return null if the result is empty."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into unquoted fields. Return null if its quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    well_formed = matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return F.when(well_formed, F.transform(fields, _unquote))


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, stripping the trailing LF or CRLF from each.

    Line breaks inside quoted fields are preserved. An unclosed quote turns the remaining text into
    a single record, which ``csv_fields`` treats as malformed.
    """
    record_pattern = rf"{_LOOSE_FIELD}(?:,{_LOOSE_FIELD})*+\n|(?s:.++)"
    records = F.regexp_extract_all(
        F.concat(text, F.lit("\n")), F.lit(record_pattern), 0
    )
    return F.array_remove(
        F.transform(records, lambda r: F.regexp_replace(r, r"\r?\n\z", "")), ""
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a CSV record ends inside a quoted field."""
    return ~matches(line, f"{_LOOSE_FIELD}(?:,{_LOOSE_FIELD})*+")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
