"""Safe SQL column names for values such as product titles.

Every character outside ``A-Z a-z 0-9 _`` becomes ``_``. Names that are equal
ignoring case would collide in a case-insensitive catalog, so later ones get a
``_2``, ``_3`` ... suffix.
"""

from __future__ import annotations

import re

_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def safe_name(value: str, prefix: str = "") -> str:
    return prefix + _UNSAFE.sub("_", value)


def unique_safe_names(values: list[str], prefix: str = "") -> list[str]:
    """Safe names in input order; later case-insensitive duplicates get suffixes."""
    taken: set[str] = set()
    names = []
    for value in values:
        base = safe_name(value, prefix)
        name, n = base, 1
        while name.lower() in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name.lower())
        names.append(name)
    return names
