"""Jobs over a folder of tables, one function per report or job.

Every job is a function ``(spark, tables_dir) -> DataFrame``; :func:`find_job`
looks one up by name, which is how the command line runs them.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

MODULES = ("feed", "summary", "triage", "monitor",)


def find_job(name: str) -> Callable:
    """The job function called ``name`` from the job modules."""
    for m in MODULES:
        mod = importlib.import_module(f"faultline.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")


def expected_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, if there is one."""
    from pathlib import Path

    p = Path(__file__).parent / "sql" / f"{name}.sql"
    return p.read_text() if p.exists() else None
