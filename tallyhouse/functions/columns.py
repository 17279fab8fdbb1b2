"""Quoting and escaping of data-derived identifiers and literals for Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so Spark does not parse it as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return col(quoted(value)) if isinstance(value, str) else value


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(number: float | None) -> str:
    """Format ``number`` as a full-precision SQL double. Supports infinities and ``None``."""
    return "double(NULL)" if number is None else f"double('{number!r}')"
