"""Run reference SQL on DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import duckdb

from rackline.schemas import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(got: list[tuple], want: list[tuple], ordered: bool) -> bool:
    if ordered:
        return got == want
    return sorted(got, key=_sort_key) == sorted(want, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)
