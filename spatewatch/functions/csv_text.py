"""Column expressions for parsing CSV files that each have their own header.

A record is one non-empty line. Fields may be double-quoted; inner quotes are escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.functions import as_column

BYTE_ORDER_MARK = "\ufeff"
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = as_column(text)
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip regex extraction."""
    line = as_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape inner quotes if the field is quoted."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_header(line: Column | str, trim: bool) -> Column:
    """Parse a header line into column names, returning an empty array if the line is null."""
    column_names = F.transform(
        split_raw_fields(line),
        lambda field: F.trim(unquoted(field)) if trim else unquoted(field),
    )
    return F.coalesce(column_names, F.array())


def find_column_positions(column_names: Sequence[str], header: Column | str) -> Column:
    """Return the 1-based position of each column's first match in the header, or 0 if missing."""
    return F.array(
        *[F.array_position(header, name).cast("int") for name in column_names]
    )


def find_missing_columns(column_names: Sequence[str], header: Column | str) -> Column:
    """Return the columns missing from the header as a comma-separated string, in input order."""
    return F.array_join(F.array_except(F.lit(list(column_names)), header), ",")
