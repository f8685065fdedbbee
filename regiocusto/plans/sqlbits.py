"""Fragments for the DuckDB statements that state what the jobs return.

Each job module builds its statements from these at import time and keeps
them as top-level constants beside the job.
"""

from __future__ import annotations

# Unicode whitespace as Java's and Python's Unicode '\s' define it.
WS = r"[\s\p{Z}\x{85}\x{0B}]"
PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def num(x: str) -> str:
    """Plain decimal text to DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{PLAIN}') THEN CAST({x} AS DOUBLE) END)"


def price(col: str) -> str:
    """Survey price text to DOUBLE: 'R', '$' and whitespace removed, comma as point."""
    t = f"replace(regexp_replace({col}, '({WS}|R|\\$)', '', 'g'), ',', '.')"
    return num(t)


def comma_num(col: str) -> str:
    """Text with a decimal comma to DOUBLE."""
    return num(f"replace({col}, ',', '.')")


def strip(x: str) -> str:
    """Remove Unicode whitespace at both ends."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def base(col: str) -> str:
    """Last '/'-separated part of a path."""
    return f"regexp_extract({col}, '[^/]+$')"


def year_from_name(col: str) -> str:
    """Fourth '_' part of a file's base name without extension, as an integer."""
    part = f"split_part(regexp_replace({base(col)}, '\\.[^.]*$', ''), '_', 4)"
    return f"(CASE WHEN regexp_full_match({part}, '[+-]?[0-9]+') THEN CAST({part} AS INTEGER) END)"


def round_even(x: str, places: int = 2) -> str:
    """Round half to even at the given number of places."""
    s = 10 ** places
    return f"(round_even(({x}) * {s}, 0) / {s})"
