"""Expected-result SQL (DuckDB dialect) stating what many jobs return, used to test them.

Each ``NAME.sql`` file states the result of the job registered as ``NAME`` over the input
tables. Shared steps (staging, the newest user attributes, the snapshotted user dimension,
each session's first event) live in ``parts/``; a query that needs them starts with a line
``-- uses: part1 part2 ...`` and gets them prepended as CTEs in that order.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PARTS = HERE / "parts"
USES = "-- uses:"


def compose(text: str) -> str:
    """Expand a ``-- uses:`` header into a WITH clause of the named parts."""
    first, _, rest = text.partition("\n")
    if not first.startswith(USES):
        return text
    names = first[len(USES):].split()
    ctes = ",\n".join(f"{n} AS (\n{(PARTS / f'{n}.sql').read_text().strip()}\n)" for n in names)
    return f"WITH {ctes}\n{rest}"


def expected_sql() -> dict[str, str]:
    """Query name to standalone SQL text."""
    return {p.stem: compose(p.read_text()) for p in sorted(HERE.glob("*.sql"))}
