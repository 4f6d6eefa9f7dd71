"""Trip analytics on Spark.

Landed CSV trip records are validated, staged by delivery and loaded into a
star schema (regions, datasources, trip groups and trip facts). Reports and
business questions run on the validated trips as DataFrame plans, so Catalyst
prunes columns, pushes filters into the Parquet scan and aggregates partially
before every shuffle.

Subpackages:

- ``functions``: Column expressions (WKT points, grid cells, time of day, ISO
  weeks, exact point-in-polygon, validation rules, name parameters).
- ``operators``: table-level transformations built from those expressions.
- ``sources``: project tables, landed CSV files and JDBC databases.
- ``warehouse``: the Parquet star schema with staging, loads and audit.
- ``streaming``: Structured Streaming jobs over a landing folder.
- ``plans``: the named jobs, each a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
