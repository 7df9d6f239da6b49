"""Column expressions over raw feed text: missing-value tokens, names, files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schema import NULL_TOKENS


def is_null_token(c: Column) -> Column:
    """True when the whole text equals a missing-value token (exact, case-sensitive)."""
    return c.isin(NULL_TOKENS)


def null_tokens(c: Column) -> Column:
    """The text, or null when it is a missing-value token."""
    return F.when(~is_null_token(c), c)


def lower_name(c: Column) -> Column:
    """Unicode default lower case; spaces are kept as they are."""
    return F.lower(c)


def is_csv_name(file_name: Column) -> Column:
    """True when the last suffix of the file name is exactly '.csv'."""
    return file_name.endswith(".csv")


def file_stem(file_name: Column) -> Column:
    """The file name without its final '.csv'; inner dots, spaces and '+' stay."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def decoded_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name as Spark's file metadata reports it.

    A literal '+' must survive, so it is protected before URL decoding.
    """
    return F.url_decode(F.regexp_replace(encoded_name, r"\+", "%2B"))


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields of one CSV line, quoted commas ignored.

    A doubled quote inside a field reads as the end of one quoted run and the
    start of the next, which leaves the count as it is.
    """
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, r'"[^"]*"', "")).otherwise(line)
    return F.size(F.split(unquoted, ",", -1))


def csv_fields(line: Column) -> Column:
    """All fields of one CSV line, however many.

    Commas within quotes are masked while the line is cut at the others.
    """
    mask = "\u0001"
    parts = F.transform(F.split(line, '"', -1), lambda s, i: F.when(i % 2 == 1, F.translate(s, ",", mask)).otherwise(s))

    def plain(field: Column) -> Column:
        whole = F.translate(field, mask, ",")
        inner = F.replace(F.substr(whole, F.lit(2), F.length(whole) - 2), F.lit('""'), F.lit('"'))
        return F.when(whole.startswith('"') & whole.endswith('"') & (F.length(whole) > 1), inner).otherwise(whole)

    return F.transform(F.split(F.array_join(parts, '"'), ",", -1), plain)
