"""Which people a query considers, and how columns of several tables meet on ``eid``.

The owners of a fragment are the eid-keyed tables holding a column whose name appears in its text.

* An ad-hoc query (and a ``simple_`` section) considers the union of the people of its owners, or every
  participant when nothing is owned; a person absent from an owner has NULL in its columns.
* An expression column of a section does the same for its own text plus the filters.
* A category of a categorical column, and a case/control column, consider participants who are present
  in every owner of their condition and of the filters.
* A section is the union of the rows its columns produce.

All filters are ANDed and must be true for every column, so they are applied once to the joined frame,
where Catalyst pushes them into the owners' scans.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def words(text: str) -> list[str]:
    """Identifier-like words of a fragment."""
    return _TOKEN.findall(text)


def referenced_columns(text: str, known: Mapping[str, str]) -> list[str]:
    """Catalog columns whose names appear in a fragment (case-insensitive), in order of appearance.

    ``known`` maps lower-cased column name to its catalog spelling.
    """
    seen: dict[str, None] = {}
    for token in _TOKEN.findall(text):
        name = known.get(token.lower())
        if name is not None:
            seen.setdefault(name, None)
    return list(seen)


def owners_of(texts: Iterable[str], known: Mapping[str, str], table_of: Mapping[str, str]) -> list[str]:
    """Tables owning any column named in the fragments, in first-mention order."""
    out: dict[str, None] = {}
    for text in texts:
        for column in referenced_columns(text, known):
            out.setdefault(table_of[column], None)
    return list(out)


def warn_on_caret(texts: Sequence[str]) -> None:
    """Warn when a fragment uses ``^`` outside quotes: Spark SQL reads it as bitwise XOR, not power."""
    for text in texts:
        unquoted = re.sub(r"'(?:[^']|'')*'", "''", text)
        if "^" in unquoted:
            warnings.warn(f"'^' is bitwise XOR in Spark SQL; write pow(a, b) for powers: {text!r}", stacklevel=3)


def conjunction(filters: Sequence[str]) -> Column | None:
    """Each filter parenthesised, all ANDed; None for no filter."""
    cond = None
    for f in filters:
        c = F.expr(f"({f})")
        cond = c if cond is None else cond & c
    return cond


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_any(parts: Sequence[str]) -> str:
    """SQL disjunction of conditions (false for none)."""
    return "(" + " OR ".join(parts) + ")" if parts else "false"


def sql_all(parts: Sequence[str]) -> str:
    """SQL conjunction of conditions (true for none)."""
    return "(" + " AND ".join(parts) + ")" if parts else "true"
