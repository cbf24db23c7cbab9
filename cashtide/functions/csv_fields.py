"""Strict parsing of CSV lines and their transaction fields.

Spark's CSV reader applies one schema to all files by position and silently repairs malformed
quoting. Input files differ in column layout and every malformed line must be reported, so lines
are parsed with SQL expressions instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from cashtide.functions.sql_text import is_one_of
from cashtide.schema import AMOUNT_COLUMN

# Strings that represent null in input files.
NULL_VALUES = ("", "NA", "NaN")

# An RFC 4180 field. Possessive quantifiers keep matching time linear in the field length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = "-?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether ``text`` fully matches a regular expression."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def split_fields(line: str) -> str:
    """Return SQL that splits a line into fields, preserving quotes; null for malformed CSV."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {matches(line, f"{_FIELD}(?:,{_FIELD})*+")}
             THEN regexp_extract_all({line} || ',', r'({_FIELD}),') END"""


def unquote(field: str) -> str:
    """Return SQL that unquotes and unescapes a field from ``split_fields``."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    """Return SQL that replaces any of ``NULL_VALUES`` with null."""
    return f"if({is_one_of(text, NULL_VALUES)}, NULL, {text})"


@dataclass(frozen=True)
class FieldFormat:
    """A typed field's required format and the rejection reason for lines that violate it."""

    pattern: str
    data_type: str
    fault: str
    ignored_from: str | None = None

    def read(self, text: str) -> str:
        """Return SQL that parses ``text`` as ``data_type``; null if the match or cast fails."""
        value = (
            f"substring_index({text}, '{self.ignored_from}', 1)"
            if self.ignored_from
            else text
        )
        return f"if({matches(text, self.pattern)}, try_cast({value} AS {self.data_type}), NULL)"


# Validation errors are reported in this order. The transaction type may be any string.
FIELD_FORMATS = {
    "user_id": FieldFormat(_INTEGER, "bigint", "bad_user_id"),
    "transaction_date": FieldFormat(
        f"{_DATE}(?: {_TIME})?", "date", "bad_date", ignored_from=" "
    ),
    "mcc_group": FieldFormat(
        rf"{_INTEGER}(?:\.0)?", "int", "bad_mcc_group", ignored_from="."
    ),
    AMOUNT_COLUMN: FieldFormat(
        rf"{_INTEGER}(?:\.[0-9]{{1,2}})?", "decimal(18,2)", "bad_amount"
    ),
}
