"""Reference SQL stating what each job returns, in the DuckDB dialect.

Each ``<name>.sql`` file lies beside the module that implements the job and
is a single SELECT over the input tables by name. ``{{other}}`` stands for
the text of ``other.sql``, so shared steps are written once; a few files
(``quality_fill_replace``, ``net_measure_steps``) hold such a step only and
are never run on their own. The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = ("wellspark.plans", "wellspark.operators")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, str]:
    found = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def names() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The complete statement of ``name`` with every include expanded."""
    text = _files()[name]
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)
