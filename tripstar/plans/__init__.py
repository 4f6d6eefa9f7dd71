"""Named jobs. Each is a function of (spark, tables_dir) that reads the project
tables under ``tables_dir`` and returns a DataFrame; none collects its rows.

Where the answer is fully determined, a DuckDB SQL text beside the job
states the same result over the same tables (registered as views under their
table names); the tests compare the two.
"""
