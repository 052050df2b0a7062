"""Predefined queries over a directory of the data lake's raw tables.

Each takes ``(spark, data_dir)`` and returns a ``DataFrame``. Those that run a job write to a new
directory under ``spark.checkpoint.dir``; to write elsewhere, call the job in ``wickwork.plans`` or
``wickwork.streaming``. Queries whose results can be expressed in SQL have a DuckDB reference query
of the same name in the same directory, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickwork.queries import (
    backfill,
    candles,
    catalog,
    models,
    rankings,
    returns,
    streams,
    targets,
    trades,
)

_AREAS = (
    targets,
    backfill,
    rankings,
    candles,
    catalog,
    trades,
    returns,
    models,
    streams,
)
_USES_DIRECTIVE = "-- uses:"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _AREAS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return the DuckDB SQL that defines ``name`` over views of the raw tables, or ``None`` if there is none.

    A file may begin with ``-- uses: a, b AS c`` to include other definitions as CTEs.
    """
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    directive, _, statement = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    dependencies = [entry.split() for entry in directive.split(",")]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load_sql_definition(tokens[0])})"
        for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
