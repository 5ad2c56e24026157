"""Column expressions for normalizing names and parsing CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the source CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip leading and trailing Unicode whitespace, which ``trim`` would miss."""
    return F.lower(F.regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` silently repairs malformed quoting, so it cannot identify the lines to quarantine.
    """
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.transform(fields, _unquote),
    )


def normalize_null_tokens(field: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def parse_strict(field: Column, type_name: str) -> Column:
    """Cast a field to the given type, returning null if it is invalid.

    Numbers must be plain, finite decimals: a cast alone would accept padding and ``Infinity``.
    """
    value = field.try_cast(type_name)
    if type_name in ("int", "bigint"):
        return F.when(field.rlike(_INTEGER_PATTERN), value)
    if type_name == "double":
        return F.when(
            field.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    return value


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
