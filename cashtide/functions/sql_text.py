"""Render Python values, such as arbitrary dictionary codes, as SQL fragments.

Operators that generate per-column expressions build SQL strings, which Spark parses in a single
call, whereas every ``Column`` operation requires its own JVM round trip.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def string_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoding text with special characters to avoid escaping."""
    if re.fullmatch(r"[A-Za-z0-9 _.-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def string_array(values: Iterable[str | None]) -> str:
    """Return a SQL array literal of nullable strings."""
    literals = ("NULL" if value is None else string_literal(value) for value in values)
    return f"CAST(array({', '.join(literals)}) AS ARRAY<STRING>)"


def int_array(values: Iterable[int]) -> str:
    """Return a SQL array literal of integers."""
    return f"CAST(array({', '.join(f'{value:d}' for value in values)}) AS ARRAY<INT>)"


def named_struct(fields: Mapping[str, str]) -> str:
    """Return a SQL struct from a mapping of field names to SQL expressions."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate for exact string matches, or ``false`` if there are no values."""
    literals = ", ".join(map(string_literal, values))
    return f"{column} IN ({literals})" if literals else "false"
