"""DuckDB over the test tables, to state what a job must return."""

from pathlib import Path

import duckdb


def rows(folder: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the folder's tables, registered as views under their names."""
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()
