"""Expressions for parsing CSV text in a string column. Lines end in LF or CRLF; empty lines are skipped.

Functions are quote-aware only where documented. A cell is quoted if its first character other than a space or tab is a
double quote. Inside a quoted cell, quotes are escaped by doubling and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as missing.
MISSING_MARKERS = ("", "NaN", "nan", "NA", "N/A", "NULL", "null")

_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

_QUOTED_CELL_PREFIX = r'[ \t]*+"(?:[^"]++|"")*+'
_UNQUOTED_CELL = r'[ \t]*+(?!")[^,]*+'
_VALID_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"[ \t]*+|{_UNQUOTED_CELL})'
_ANY_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"[^,]*+|{_UNQUOTED_CELL})'


def parse_header(text: Column) -> Column:
    """Return the trimmed header names without splitting the remaining lines, or an empty array if there is no line."""
    first_line = F.nullif(F.regexp_extract(text, _FIRST_LINE, 1), F.lit(""))
    return F.coalesce(F.transform(cells(first_line), trimmed), F.array())


def data_lines(text: Column) -> Column:
    """Return the non-empty lines after the header."""
    return F.array_remove(
        F.split(
            F.regexp_replace(F.coalesce(text, F.lit("")), _FIRST_LINE, ""), r"\r?\n"
        ),
        "",
    )


def cells(line: Column) -> Column:
    """Split a line into untrimmed cells."""
    return F.split(line, ",")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.regexp_replace(line, r"\r\z", "")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted cell."""
    return text.rlike(rf"\A(?:{_ANY_CELL},)*+{_QUOTED_CELL_PREFIX}\z")


def has_valid_quoting(record: Column) -> Column:
    """Check whether every quoted cell is closed, with only spaces or tabs after its closing quote."""
    return record.rlike(rf"\A{_VALID_CELL}(?:,{_VALID_CELL})*+\z")


def parse_cells(record: Column) -> Column:
    """Split a record into untrimmed cells and unquote them. Cells with malformed quoting are returned unchanged."""

    def unquote(cell: Column) -> Column:
        inner = F.substring(trimmed(cell), 2, F.length(trimmed(cell)) - 2)
        return F.when(
            cell.rlike(rf'\A{_QUOTED_CELL_PREFIX}"[ \t]*+\z'),
            F.replace(inner, F.lit('""'), F.lit('"')),
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_ANY_CELL}|{_QUOTED_CELL_PREFIX})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        cells(record)
    )


def trimmed(cell: Column) -> Column:
    """Strip leading and trailing spaces and tabs from a cell."""
    return F.btrim(cell, F.lit(" \t"))


def is_missing(cell: Column) -> Column:
    """Check whether a trimmed cell is null or a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def is_integer(cell: Column) -> Column:
    """Check whether a trimmed cell consists of digits with an optional sign."""
    return cell.rlike(_INTEGER)


def is_decimal(cell: Column) -> Column:
    """Check whether a trimmed cell is a decimal number, with optional sign and exponent."""
    return cell.rlike(_DECIMAL)


def number(cell: Column) -> Column:
    """Parse a trimmed cell as a double. Unlike a cast, return null for ``NaN``, ``Infinity``, ``0x1p3`` and ``1d``."""
    return F.when(is_decimal(cell), cell.try_cast("double"))
