"""Access to the DuckDB reference SQL kept beside each job's code.

Each ``<name>.sql`` file states, over views named like the input tables, what the job of
the same name returns. Tests run it in DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

import re
from importlib import resources


_INCLUDE = re.compile(r"\{\{\s*([\w.]+):(\w+)\s*\}\}")


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (for example ``tessera.plans``).

    A placeholder ``{{package:name}}`` is replaced by that file's own text, so a summary can
    state its input as the query it is built on.
    """
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1), m.group(2)), text)


def reference_sql_names(package: str) -> list[str]:
    """Names of all reference SQL files in ``package``."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(package).iterdir()
        if p.name.endswith(".sql")
    )
