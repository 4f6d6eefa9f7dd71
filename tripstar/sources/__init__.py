"""Reading and writing: project tables, landed CSV files and JDBC databases."""
