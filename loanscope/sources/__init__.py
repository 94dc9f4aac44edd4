"""Reading loan data: Parquet tables, CSV files and raw export lines."""

from loanscope.sources.tables import read_loan_csv, read_table, table_path

__all__ = ["read_loan_csv", "read_table", "table_path"]
