"""Reference SQL kept beside the jobs, as an independent statement of what
some jobs return.  Each ``<name>.sql`` file in this package is written for
DuckDB over the landed tables registered as views under their own names; the
tests run it and compare with the Spark job."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_queries() -> dict[str, str]:
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(_HERE)) if f.endswith(".sql")}
