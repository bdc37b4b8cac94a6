"""Catalog registration: expose stored files as named tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_tables(spark: SparkSession, database: str, specs: dict[str, tuple[str, str]],
                    options: dict[str, dict[str, str]] | None = None) -> list[str]:
    """Drop and recreate ``database`` and define one table per ``name: (location, format)``.

    The tables read the stored files in place, so queries by name see every
    row; ``options`` gives per-table reader options (e.g. CSV header and schema).
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")
    names = []
    for name, (location, fmt) in specs.items():
        opts = (options or {}).get(name, {})
        opt_sql = f" OPTIONS ({', '.join(f'{k!r} {v!r}' for k, v in opts.items())})" if opts else ""
        loc = location.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {database}.{name} USING {fmt}{opt_sql} LOCATION '{loc}'")
        names.append(f"{database}.{name}")
    return names
