"""Reference DuckDB SQL for each job with exact results, written over views named after the input tables.

The queries favour clarity over performance; the tests compare job output with their results.
``${name}`` expands to the contents of ``shared/name.sql``, in parentheses. ``exact/`` contains the
ground-truth queries used to validate approximations and models.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)

SQL_JOBS = sorted(
    file.name.removesuffix(".sql")
    for file in _SQL_DIR.iterdir()
    if file.name.endswith(".sql")
)


def load_sql(name: str) -> str:
    """The complete SQL for one of ``STATED_JOBS``, or for a name such as ``exact/audience_sizes``."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql('shared/' + match[1])})", template
    )
