"""Plain SQL statements of what the jobs return, runnable in DuckDB over the same tables
(registered as views under their table names). They state each result independently of
the Spark plans, so tests can compare the two.

``panel``, ``dimension`` and ``enriched`` are shared building blocks: a statement may use
them as tables and they are prepended as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

SHARED = ("panel", "dimension", "enriched")

# Streams and arrival jobs whose final result is, by definition, the batch job's result.
SAME_RESULT_AS = {
    "recommend_songs_stream": "recommend_songs",
    "selection_state_stream": "selection_state",
    "hover_state_stream": "hover_state",
    "panel_on_arrival": "load_panel",
    "dimension_on_arrival": "load_dimension",
}
_SHARED_FILES = {"panel": "panel_table.sql", "dimension": "dimension_table.sql",
                 "enriched": "enriched_table.sql"}


def _read(file_name: str) -> str:
    text = resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement_names() -> list[str]:
    """Names of the jobs with a statement file of their own."""
    files = [p.name for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    shared = set(_SHARED_FILES.values())
    return sorted(f[:-4] for f in files if f not in shared)


def statement(name: str) -> str:
    """The complete statement for job ``name``, with the shared tables it uses."""
    body = _read(f"{SAME_RESULT_AS.get(name, name)}.sql")
    needed = [s for s in SHARED if re.search(rf"\b{s}\b", body)]
    if "enriched" in needed:
        needed = list(dict.fromkeys(["panel", "dimension", *needed]))
    if not needed:
        return body
    ctes = ", ".join(f"{s} AS ({_read(_SHARED_FILES[s])})" for s in SHARED if s in needed)
    if re.match(r"(?is)^\s*WITH\s", body):
        return f"WITH {ctes}, " + re.sub(r"(?is)^\s*WITH\s", "", body, count=1)
    return f"WITH {ctes} {body}"


def all_statements() -> dict[str, str]:
    """Statement of every job whose result SQL can state."""
    names = statement_names() + sorted(SAME_RESULT_AS)
    return {name: statement(name) for name in names}
