"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

from stayrank.sources.schemas import SOURCE_NAMES

SQL_DIR = Path(__file__).resolve().parent.parent / "stayrank" / "operators" / "sql"


def norm(v):
    """A hashable, engine-neutral form of a value; floats to 9 significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.9g}") if v != 0 else 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in [*SOURCE_NAMES, "search_request", "place"]:
        if not Path(source_dir, f"{name}.parquet").exists():
            continue  # a folder may hold only the tables a test needs
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(norm(x) for x in row) for row in cur.fetchall())
    con.close()
    return cols, rows


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
