"""Reference SQL for the reports, as independent statements of their results.

Each ``sql/<query>.sql`` file states what one report returns, in plain SQL
over the source tables registered as views under their own names. The
files may use the shared fragments ``{{decoded_messages}}`` (decoded topic
messages as ``decoded`` and ``accepted``) and ``{{lake_readings}}`` (typed
raw lake readings as ``lake``), ``{{latest_run}}`` (distinct rows of the
newest complete run as ``tr``, ``cr``, ``sr``) and ``{{summary_of}}`` (the
labelled join of ``tr`` and ``cr`` as ``summary``) and ``{{dedup_readings}}``
(first-arriving reading per sensor and event time as ``dedup``, after
``{{decoded_messages}}``) inside a WITH clause. Tests run them on
DuckDB and compare the Spark results with theirs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = ("decoded_messages", "lake_readings", "latest_run", "summary_of", "dedup_readings")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """Reference SQL of report ``name`` with its shared fragments filled in."""
    return expand((_SQL_DIR / f"{name}.sql").read_text())


def expand(text: str) -> str:
    """Fill the shared fragments into a SQL text."""
    for fragment in _FRAGMENTS:
        token = "{{" + fragment + "}}"
        if token in text:
            body = (_SQL_DIR / f"_{fragment}.sql").read_text()
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            text = text.replace(token, body)
    return text
