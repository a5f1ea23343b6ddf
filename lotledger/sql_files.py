"""Plain SQL statements (DuckDB dialect) of what the queries return; the tests compare the two.

Each package keeps its statements in `sql/NAME.sql`. Inside one, `${other}` stands for the
statement `other` as a subquery.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """The statement `name`, with the statements that it builds on filled in."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return render_sql(path.read_text(encoding="utf-8"))


def render_sql(text: str) -> str:
    """Replace each `${name}` in `text` by that statement."""
    return re.sub(r"\$\{(\w+)\}", lambda found: f"(\n{load_sql(found[1])})", text)


def list_sql_names() -> set[str]:
    """The names of all statements."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}
