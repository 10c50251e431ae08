"""Jobs over the raw tables, one function per report or load.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Loads store their tables under the session's shared
storage folder (see :mod:`tessera.operators.storage`) and return what they
stored. Reference SQL for a job, where one states the result exactly, sits
beside the job's module as ``<job>.sql`` (here and in
:mod:`tessera.streaming`) and reads the input tables by name.
"""

from __future__ import annotations

from importlib import resources


_SQL_PACKAGES = ("tessera.plans", "tessera.streaming")


def _sql_files() -> dict:
    files = {}
    for package in _SQL_PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                files[p.name[:-4]] = p
    return files


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the job ``name``."""
    return _sql_files()[name].read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(_sql_files())
