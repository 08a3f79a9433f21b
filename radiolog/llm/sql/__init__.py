"""Reference DuckDB SQL that defines the expected results of some queries. Not designed to scale."""

from importlib import resources


def read_sql(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
