"""DuckDB statements that say independently what a query returns; the tests compare the two.

A file may build on another by writing `${name}` where that statement belongs.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Whether there is a statement of this name."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """A complete statement over views that are named after the standard tables."""
    text = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{load_statement(include[1])})", text
    )
