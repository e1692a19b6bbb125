"""Expressions that normalize titles, user names and email addresses for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this. ASCII text is already in NFC, so it is not sent to the UDF.
    """
    nfc_udf = F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(nfc_udf(non_ascii_text), text)


def comparable_title(title: Column) -> Column:
    """Normalize a title's case, spacing and Unicode form for comparison."""
    return F.regexp_replace(F.trim(F.lower(normalize_nfc(title))), " {2,}", " ")


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def name_stem(user_name: Column) -> Column:
    """Lowercase a user name and strip trailing digits, returning null if the result is empty."""
    return F.nullif(F.rtrim(F.lower(user_name), F.lit("0123456789")), F.lit(""))
