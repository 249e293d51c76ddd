"""Plain-SQL statements of what several jobs compute, used to test them.

Each ``.sql`` file here states one result over the landed tables (registered
as views under their own names) in portable SQL.  A file may begin with
``-- needs: a, b`` lines naming other files; :func:`statement` places those
first as common table expressions, so each file stays a single SELECT.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        else:
            body.append(line)
    return tuple(needs), "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def names() -> list[str]:
    """Every statement available."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The full SQL text of ``name`` with its dependencies as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return _source(name)[1]
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{_source(name)[1]}\n)\nSELECT * FROM __result"
