"""Reference SQL that specifies the expected result of each query.

Each package stores its specs in its `sql` directory, in DuckDB's dialect. They are written for
clarity rather than scale, and the tests compare Spark job output against them. A `{{name}}`
placeholder expands to the spec with that name.
"""

import re
from collections.abc import Set
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def spec_names() -> Set[str]:
    """Return the names of all specs, including those used only as subqueries."""
    return _spec_files().keys()


def sql_spec(name: str) -> str:
    """Load the named spec, recursively expanding its placeholders into subqueries."""
    sql = _spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{sql_spec(match[1])})", sql)


@cache
def _spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
