"""Cleansing expressions, written as Spark SQL text.

Silver transformations in the control tables are Spark SQL strings, so the
built-in cleansing rules are expressed the same way: each helper takes the SQL
of its input and returns the SQL of its result. All of them stay inside
whole-stage code generation and never throw on bad text (ANSI mode is on by
default, so they use the ``try_`` forms behind a strict pattern check).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of well-formed text, checked before the value is converted. They stand in SQL
# string literals, hence two backslashes; unlike $, \z takes no line break before the end.
INTEGER_PATTERN = r"^-?[0-9]+\\z"
DECIMAL_10_2_PATTERN = r"^-?[0-9]{1,8}(\\.[0-9]{1,2})?\\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"

# Code tables of the CRM and ERP feeds: raw code (after trimming spaces and
# upper-casing) to label.
MARITAL_STATUS_LABELS = {"M": "Married", "S": "Single"}
MARITAL_STATUS_DEFAULT = "Other"
CRM_GENDER_LABELS = {"M": "Male", "F": "Female"}
CRM_GENDER_DEFAULT = "n/a"
ERP_GENDER_LABELS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_int(sql: str) -> str:
    """An optional minus and digits within INT range, else NULL."""
    return f"CASE WHEN ({sql}) RLIKE '{INTEGER_PATTERN}' THEN try_cast(({sql}) AS INT) END"


def trimmed_int(sql: str) -> str:
    """``strict_int`` after removing leading and trailing spaces (U+0020 only)."""
    return strict_int(f"trim({sql})")


def money(sql: str) -> str:
    """Text as DECIMAL(10,2); NULL when it is not a number or does not fit."""
    return f"try_cast(({sql}) AS DECIMAL(10,2))"


def strict_date(sql: str, pattern: str) -> str:
    """Text read strictly with a datetime pattern; NULL unless it is a real date.

    ``yyyy-MM-dd`` needs two-digit month and day; ``M/d/yyyy`` takes one or two
    digits for month and day and four for the year.
    """
    shape = {"yyyy-MM-dd": ISO_DATE_PATTERN, "M/d/yyyy": US_DATE_PATTERN}.get(pattern)
    parsed = f"to_date(try_to_timestamp(({sql}), {_quote(pattern)}))"
    if shape is None:
        return parsed
    return f"CASE WHEN ({sql}) RLIKE '{shape}' THEN {parsed} END"


def decode(sql: str, labels: dict[str, str], default: str | None) -> str:
    """Map a code, ignoring case and surrounding spaces, to its label.

    Anything not in ``labels``, NULL included, becomes ``default``. Only spaces
    are trimmed; a tab keeps a code from matching.
    """
    branches = " ".join(f"WHEN {_quote(code)} THEN {_quote(label)}" for code, label in labels.items())
    fallback = "NULL" if default is None else _quote(default)
    return f"CASE upper(trim({sql})) {branches} ELSE {fallback} END"


def source_precedence(first: str, second: str, sentinel: str, default: str) -> str:
    """The first source unless it is NULL or the sentinel, then the second, then a default."""
    return f"CASE WHEN ({first}) != {_quote(sentinel)} THEN ({first}) ELSE coalesce(({second}), {_quote(default)}) END"


def tail_from(sql: str, position: int) -> str:
    """Text from a 1-based position on; empty when shorter, NULL for NULL."""
    return f"substring(({sql}), {position}, length({sql}))"


def join_names(first: str, last: str) -> str:
    """First and last name with one space; NULL if either is NULL."""
    return f"concat(({first}), ' ', ({last}))"


def col(sql: str) -> Column:
    """The Column of a SQL expression built by these helpers."""
    return F.expr(sql)
