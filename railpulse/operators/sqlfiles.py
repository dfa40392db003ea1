"""DuckDB statements that state independently what some jobs return.

They are kept beside the operators they describe and are used to test them: each statement
reads the feed's tables as views named after them. Statements that need the shared
observation definitions write ``{base}`` where those definitions go, or ``{regional_base}`` for
those over the regional feed.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
FOLDERS = [_HERE, *(_HERE.parent / name for name in ("sources", "plans", "streaming"))]


def duckdb_statement(name: str, folder: Path | None = None) -> str:
    """The statement ``<name>.sql`` (beside the operators, sources, plans or streaming jobs) with the shared
    definitions put in place."""
    candidates = [folder] if folder else FOLDERS
    path = next(p / f"{name}.sql" for p in candidates if (p / f"{name}.sql").exists())
    text = path.read_text()
    base = (_HERE / "observations_base.sql").read_text()
    regional = base.replace("snapshot_records", "regional_records")
    return text.replace("{base}", base).replace("{regional_base}", regional)


def available() -> list[str]:
    """Names of all statements."""
    return sorted(
        p.stem for where in FOLDERS for p in where.glob("*.sql") if p.stem != "observations_base"
    )
