"""Reference SQL queries, in DuckDB's dialect, that specify the expected output of the jobs.

Each is stored next to the job's code as ``<job>.sql`` and is written for clarity, not for scale. The tests compare
job output against them. The queries read the source tables by name and may use the views in ``views.sql``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_spec_files() -> dict[str, Path]:
    """Return the paths of all SQL spec files, keyed by job name."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.glob("*/**/*.sql"))}


def with_views(query: str) -> str:
    """Combine the shared view definitions and ``query`` into a single statement."""
    return f"{(PACKAGE_DIR / 'views.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_spec_sql(job_name: str) -> str:
    """Return a job's reference query as a self-contained SQL statement."""
    return with_views(find_spec_files()[job_name].read_text(encoding="utf-8"))
