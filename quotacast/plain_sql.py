"""Reference implementations of the jobs in plain DuckDB SQL, for the default calendar.

The queries are in the ``sql`` directory next to each job. They share no code with the jobs and apply
the textbook recurrences month by month, so they provide an independent check of the results.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_SHARED_SQL_DIR = files("quotacast.plans") / "sql" / "shared"


def has_plain_sql(job: Callable) -> bool:
    return _get_sql_file(job).is_file()


def load_plain_sql(job: Callable) -> str:
    """Load the job's reference query, which reads from views named after the input tables."""
    return _expand_sql_template(_get_sql_file(job))


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__) / "sql" / f"{job.__name__}.sql"


def _expand_sql_template(sql_file: Traversable) -> str:
    """Read a SQL file, recursively replacing each ``${name}`` placeholder with the shared subquery of that name."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: "\n" + _expand_sql_template(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql_file.read_text("utf-8"),
    )
