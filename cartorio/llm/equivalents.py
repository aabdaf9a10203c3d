"""The corpus queries that SQL can state, written plainly for DuckDB so that tests can compare the two."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

REPEATED_WORD_RUNS_SQL = (_SQL_DIR / "repeated_word_runs.sql").read_text(
    encoding="utf-8"
)
SIMILAR_DOCUMENTS_SQL = (_SQL_DIR / "similar_documents.sql").read_text(encoding="utf-8")
