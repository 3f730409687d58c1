"""Named jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
(``chat_messages.parquet``, ``usage_docs.parquet``, ...), and returns a
DataFrame.  Jobs that write (request logs, stores, topics, outboxes) write
under a fresh folder below ``spark.checkpoint.dir``.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql_names() -> list[str]:
    """Names of the jobs that ship a DuckDB statement of their expected result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def check_sql(name: str) -> str:
    """DuckDB SQL computing the expected result of job ``name`` independently.

    The statement reads the input tables as views named after them, in a
    session whose time zone is UTC.
    """
    return (_HERE / f"{name}.sql").read_text()
