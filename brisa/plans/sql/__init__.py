"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the raw tables as
views under their table names.  The tests run them in DuckDB over the same
parquet files and compare the rows with the Spark jobs."""

from __future__ import annotations

from importlib import resources

# Sub-queries included by other files rather than jobs of their own.
SHARED = {"repaired_listings", "daily_series", "channel_series", "state_series", "national_holidays"}


def available() -> list[str]:
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in SHARED]


def load(name: str) -> str:
    """The SQL text of a job, with ``-- include: other`` lines replaced by the
    text of ``other.sql`` (shared sub-queries)."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = []
    for line in text.splitlines():
        marker = line.strip()
        if marker.startswith("-- include:"):
            lines.append(load(marker.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)
