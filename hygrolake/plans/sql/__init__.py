"""DuckDB SQL that states what several reports return, used to check them.

Each ``<report>.sql`` file is one query over views named after the stored
tables (``readings``, ``sensor_samples``, ...).  A first line of the form
``-- uses: a, b`` names other files in this folder whose queries it reads as
common table expressions; :func:`load` inlines them in dependency order.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def load(name: str) -> str:
    """The complete SQL of one report, with the queries it uses inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_body(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_strip(_body(n))}\n)" for n in order[:-1]]
    main = _strip(_body(name))
    if not ctes:
        return main
    head = "WITH "
    for opener in ("WITH RECURSIVE ", "WITH "):
        if main.upper().startswith(opener):
            head, main = opener, main[len(opener):]
            return head + ",\n".join(ctes) + ",\n" + main
    return head + ",\n".join(ctes) + "\n" + main


def _strip(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")
