"""The plain DuckDB SQL of those queries that SQL can state, one file per query.

The statements define results in the shortest way, not the scalable one. Tests compare the
queries with them.
"""

from importlib.resources import files


def names() -> list[str]:
    """List the queries that have a statement."""
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in entries if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return a query's statement, which reads the tables as views of the same names."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
