"""Column functions: snapshot ids and dates, publication days, export names, field typing."""

from casetrends.functions.fields import integer_field_ok, parse_date_field, parse_integer_field, parse_text_field
from casetrends.functions.names import (
    file_name,
    is_case_file,
    publication_day,
    snapshot_date,
    snapshot_date_from_source,
    snapshot_id,
    snapshot_name,
)

__all__ = [
    "file_name",
    "integer_field_ok",
    "is_case_file",
    "parse_date_field",
    "parse_integer_field",
    "parse_text_field",
    "publication_day",
    "snapshot_date",
    "snapshot_date_from_source",
    "snapshot_id",
    "snapshot_name",
]
