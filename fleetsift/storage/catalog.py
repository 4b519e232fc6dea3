"""Register warehouse tables under stable metastore names for dashboards and other sessions."""

from fleetsift.schema import to_ddl, drop_fields
from fleetsift.storage import folders
from fleetsift.storage.tables import (
    EMPTIED_MARKER,
    DatePartitionedTable,
    SnapshotTable,
    Table,
)


def register(table: SnapshotTable | DatePartitionedTable, name: str) -> None:
    """Expose the table's current rows as ``name``. A table that was never written reads as empty.

    The data is registered as an external table, so dropping it does not delete any files.
    """
    if isinstance(table, SnapshotTable):
        location = table.location() or f"{table.path}/unwritten"
        _register_table(Table(table.spark, location, table.schema), name)
        return
    base_table_name = f"{name}_files"
    base_table = Table(table.spark, table.path, table.stored_schema)
    _register_table(
        base_table, base_table_name, f"PARTITIONED BY ({table.date_column})"
    )
    if table.exists():
        table.spark.catalog.recoverPartitions(base_table_name)
    view_query = f"SELECT {', '.join(table.schema)} FROM {base_table_name} WHERE {EMPTIED_MARKER} IS NULL"
    table.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_query}")


def _register_table(table: Table, name: str, partition_clause: str = "") -> None:
    """Create the external table if needed, add any missing columns and update its location."""
    spark = table.spark
    sql_args = {"folder": folders.qualify_path(spark, table.path)}
    definition = f"{name} ({to_ddl(table.schema)}) USING parquet {partition_clause}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {definition} LOCATION :folder", sql_args)
    missing_columns = drop_fields(table.schema, *spark.table(name).columns)
    if missing_columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(missing_columns)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", sql_args)
