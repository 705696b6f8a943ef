"""Names for columns that stand beside a table's own for a while."""

from __future__ import annotations

from collections.abc import Sequence


def unused(columns: Sequence[str], *names: str) -> list[str]:
    """The names, each with as many leading underscores as make it new to
    ``columns``, whatever the case of its letters."""
    taken, found = {c.lower() for c in columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found
