"""Plain-SQL statements of what several jobs compute, used to cross-check them on DuckDB.

Each ``<name>.sql`` file sits beside the code of the job it restates and reads the landed tables
by name. A file whose first line is ``-- needs: a, b`` builds on the statements ``a`` and ``b``;
``sql_for`` prepends them as common table expressions, so every returned statement is
self-contained.
"""

from __future__ import annotations

import functools
import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_NEEDS = re.compile(r"^\s*--\s*needs:\s*(.+)$")


@functools.lru_cache(maxsize=None)
def _index() -> dict[str, str]:
    found = {}
    for folder, _dirs, files in os.walk(_ROOT):
        for name in files:
            if name.endswith(".sql"):
                found[name[:-4]] = os.path.join(folder, name)
    return found


def available() -> list[str]:
    return sorted(_index())


def _raw(name: str) -> tuple[list[str], str]:
    with open(_index()[name], encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    m = _NEEDS.match(first)
    if not m:
        return [], text.strip().rstrip(";")
    needs = [n.strip() for n in m.group(1).split(",") if n.strip()]
    return needs, rest.strip().rstrip(";")


def _ctes(name: str, seen: dict[str, str]) -> None:
    needs, body = _raw(name)
    for dep in needs:
        if dep not in seen:
            _ctes(dep, seen)
    seen.setdefault(name, body)


def sql_for(name: str) -> str:
    """The self-contained statement for ``name``, with its dependencies inlined as CTEs."""
    needs, body = _raw(name)
    if not needs:
        return body
    deps: dict[str, str] = {}
    for dep in needs:
        _ctes(dep, deps)
    prefix = ",\n".join(f"{dep} AS (\n{text}\n)" for dep, text in deps.items())
    if re.match(r"(?is)^\s*with\s", body):
        return "WITH " + prefix + ",\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return "WITH " + prefix + "\n" + body
