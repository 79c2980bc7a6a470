"""Stored feature transformations: SQL text kept in the catalog or a definition file.

Two forms are accepted: a bare SQL expression (``CASE WHEN plan_type = 'premium' THEN 1
ELSE 0 END``) and a one-column statement ``SELECT <expr> FROM <source_table>``. Anything else
(other statements, joins, filters) is rejected. The expression itself is checked by Spark's
analyser against the source table's schema, never by a parser of our own.
"""

from __future__ import annotations

from dataclasses import dataclass
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SELECT_FORM = re.compile(
    r"^\s*select\s+(?P<expr>.+?)\s+from\s+(?P<table>[A-Za-z_][A-Za-z0-9_.]*)\s*$",
    re.IGNORECASE | re.DOTALL)
_STATEMENT = re.compile(
    r"^\s*(select|with|insert|update|delete|merge|create|drop|alter|truncate|values|from|"
    r"table|show|describe|explain|set|use)\b", re.IGNORECASE)


@dataclass(frozen=True)
class Transformation:
    expression: str
    table: str | None  # the table named by a SELECT form, None for a bare expression


def parse(text: str | None) -> Transformation | None:
    """Split a stored transformation into its expression and (for SELECT) its table."""
    if text is None or not text.strip():
        return None
    m = _SELECT_FORM.match(text)
    if m:
        return Transformation(m.group("expr").strip(), m.group("table"))
    if _STATEMENT.match(text):
        return None
    return Transformation(text.strip(), None)


def select_form_expression(text: str | None, table: str) -> str | None:
    """The expression of exactly 'SELECT <expr> FROM <table>' (keywords in any case)."""
    t = parse(text)
    if t is None or t.table is None or t.table != table:
        return None
    return t.expression


def resolves(df: DataFrame, expression: str) -> bool:
    """True when Spark can analyse ``expression`` over ``df``'s columns (no data is read).

    It must give one value per row: aggregates, generators and window functions resolve in a
    projection but not in a filter, and are refused.
    """
    try:
        df.limit(0).select(F.expr(expression))
        df.limit(0).where(F.expr(expression).isNotNull())
        return True
    except Exception:
        return False


def referenced_columns(df: DataFrame, expression: str) -> list[str]:
    """Columns of ``df`` that ``expression`` needs: a column counts when the expression stops
    resolving once that column is removed. Uses analysis only, once per column."""
    if not resolves(df, expression):
        return []
    needed = []
    for name in df.columns:
        if not resolves(df.drop(name), expression):
            needed.append(name)
    return needed
