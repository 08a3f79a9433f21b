"""Catalog of named queries that run on a data directory, and their reference SQL.

A query is a public function `(spark, data_dir) -> DataFrame` in one of the `queries` modules. If it
can be expressed in SQL, `sql/<name>.sql` next to that module holds a DuckDB reference implementation
that is not designed to scale. The tests compare each query's output against its reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "radiolog.operators.feed",
    "radiolog.operators.registry",
    "radiolog.operators.lookups",
    "radiolog.operators.roster",
    "radiolog.operators.activity",
    "radiolog.operators.replies",
    "radiolog.models",
    "radiolog.jobs",
    "radiolog.streaming",
)


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _read_sql_files()


def build_sql(name: str) -> str:
    """Build one SQL statement over the input tables, inlining `-- uses:` dependencies as CTEs."""
    *cte_names, _ = _resolve_dependencies(name)
    body = _read_sql_files()[name]
    if not cte_names:
        return body
    cte_definitions = ",\n".join(
        f"{cte} AS (\n{_read_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str) -> list[str]:
    uses_text = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql_files()[name], re.MULTILINE)
    )
    deps = [
        dep
        for direct_dep in re.findall(r"\w+", uses_text)
        for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(deps), name]


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(package) / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
