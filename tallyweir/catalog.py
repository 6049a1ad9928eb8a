"""Discover the queries and jobs in `tallyweir.plans` and load each query's reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from pathlib import Path

from tallyweir import plans

_PLANS_DIR = Path(plans.__file__).parent


def _iter_public_functions() -> Iterator[tuple[Callable, list[str]]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                yield function, list(inspect.signature(function).parameters)


def discover_queries() -> dict[str, Callable]:
    """Return the query functions, which take `(spark, data_dir)`, keyed by name."""
    return {
        function.__name__: function
        for function, parameters in _iter_public_functions()
        if parameters == ["spark", "data_dir"]
        and not function.__name__.startswith("read_")
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the job functions, which take a session, inputs and an `output`, keyed by name."""
    return {
        function.__name__: function
        for function, parameters in _iter_public_functions()
        if parameters[:1] == ["spark"] and "output" in parameters[2:]
    }


def load_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none.

    The SQL is read from `<name>.sql` next to the query's module. Other SQL files referenced by name
    are inlined as common table expressions, so the result depends only on the base tables.
    """
    sql_files = {path.stem: path for path in _PLANS_DIR.rglob("*.sql")}
    if name not in sql_files:
        return None
    sql = sql_files[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)) & set(sql_files)
    )
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_reference_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
