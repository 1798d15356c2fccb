"""Typing of raw text fields from case files.

The rules follow the case file's declared schema: an integer field must be an
optional minus sign and digits once spaces are trimmed, or the file is refused;
a date is kept only when it is a valid yyyy-MM-dd, anything else becomes NULL
and the row stays; an empty text field is NULL and other text is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_integer_field(raw: Column) -> Column:
    """64-bit integer of a trimmed field; NULL when it is not one."""
    t = F.trim(raw)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def integer_field_ok(raw: Column) -> Column:
    """True when the field is a valid integer; an absent or empty field is not."""
    return F.coalesce(parse_integer_field(raw).isNotNull(), F.lit(False))


def parse_date_field(raw: Column) -> Column:
    """A valid yyyy-MM-dd date, else NULL (empty, 9999-99-99, dd/mm/yyyy, ...)."""
    return F.when(raw.rlike(_ISO_DATE), raw.try_cast("date"))


def parse_text_field(raw: Column) -> Column:
    """Text kept as is, with an empty field as NULL."""
    return F.nullif(raw, F.lit(""))


# The same rules as SQL expressions over a column or expression text ``raw``.
# Wide bindings (one expression per declared column) are built from these in a
# single ``selectExpr`` instead of thousands of Column calls.


def integer_sql(raw: str) -> str:
    return f"CASE WHEN trim({raw}) RLIKE '{_INTEGER}' THEN try_cast(trim({raw}) AS BIGINT) END"


def integer_form_sql(raw: str) -> str:
    return f"coalesce(trim({raw}) RLIKE '{_INTEGER}', false)"


def integer_ok_sql(raw: str) -> str:
    return f"(({integer_sql(raw)}) IS NOT NULL)"


def date_sql(raw: str) -> str:
    return f"CASE WHEN {raw} RLIKE '{_ISO_DATE}' THEN try_cast({raw} AS DATE) END"


def text_sql(raw: str) -> str:
    return f"nullif({raw}, '')"
