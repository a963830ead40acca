"""Parsing of CSV text stored in a column.

Spark's CSV reader takes files and does not number records, and `from_csv` takes one record with a
fixed schema. Exports with any number of fields and quoted line breaks are therefore split with
regular expressions. All quantifiers are possessive to avoid backtracking and stack overflows on
long inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

_BYTE_ORDER_MARK = r"\x{FEFF}"
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A{_BYTE_ORDER_MARK}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, keeping quotes and skipping any BOM and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_csv_record(text: ColumnOrName) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields. Empty fields, quoted or not, become null."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
