"""DuckDB reference queries for the ingestion jobs."""

from tillworks.sources.schemas import BATCH_INPUTS, INPUT_COLUMNS

EXTRACT_SOURCE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER ({column} IS NULL{f' OR isnan({column})' if dtype == 'double' else ''}) AS null_count FROM {table}"
    for table in BATCH_INPUTS
    for column, dtype in INPUT_COLUMNS[table].items()
)
