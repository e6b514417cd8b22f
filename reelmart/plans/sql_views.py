"""Expose the warehouse in the Spark catalog for SQL users and tools without this library."""

from __future__ import annotations

from reelmart.plans.warehouse import Warehouse
from reelmart.sources.filesystem import Location, escape_glob
from reelmart.sources.tables import Table


def register_views(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Create a database per layer and a view per table, such as ``fact.fact_ratings``.

    Each view is pinned to the current table version, so later loads don't affect its readers. Call
    this again after a load to refresh the views. ``prefix`` is prepended to each database name.
    """
    spark, views = warehouse.spark, []
    for table in warehouse.published().values():
        *_, layer, name = table.path.split("/")
        database = _quote_identifier(prefix + layer)
        # Use an empty directory as the location, so that dropping the database deletes no data.
        database_uri = Location(spark, f"{warehouse.root}/_databases/{layer}").uri()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
            {"folder": database_uri},
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(name)} AS {_build_select_sql(table)}"
        )
        views.append(f"{prefix}{layer}.{name}")
    return views


def _build_select_sql(table: Table) -> str:
    """Build a SELECT statement that reads the table's current version."""
    column_types = {
        _quote_identifier(name): dtype for name, dtype in table.read().dtypes
    }
    table_uri = Location(table.spark, table.path).uri()
    version = table.version()
    if not version.folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        return f"SELECT {null_columns} WHERE FALSE"
    queries = []
    for write in version.writes:
        quoted_path = _quote_identifier(escape_glob(f"{table_uri}/{write}"))
        query = f"SELECT {', '.join(column_types)} FROM parquet.{quoted_path}"
        if table.partition_by:
            # Later writes may have replaced some of this write's partitions.
            active_partitions = [
                path.rpartition("=")[2]
                for path in version.folders
                if path.startswith(write)
            ]
            query += f" WHERE {table.partition_by} IN ({', '.join(map(repr, active_partitions))})"
        queries.append(query)
    return " UNION ALL ".join(queries)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
