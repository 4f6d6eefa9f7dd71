"""Relational databases over JDBC.

``jdbc_append`` inserts a DataFrame into an existing table by column name in
batches; ``jdbc_query`` loads the result of a query that runs inside the
database, either in one stream of rows or split into parallel range reads on
a numeric column. String columns are created as VARCHAR when Spark creates
the table, so equality filters in the database work on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch and per fetch round trip.
BATCH_ROWS = 20_000


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = BATCH_ROWS,
    varchar_length: int = 50,
) -> None:
    """Append the rows of ``df`` to ``table``, matching columns by name."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .options(**(properties or {}))
        .mode("append")
    )
    if string_cols:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"{c} VARCHAR({varchar_length})" for c in string_cols)
        )
    writer.save()


def jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    fetch_rows: int = BATCH_ROWS,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The rows of ``query`` run in the database. With ``partition_column``,
    ``bounds`` and ``partitions`` the read is split into parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_rows).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    if bounds is None or partitions is None:
        raise ValueError("a partitioned read needs bounds and a partition count")
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", bounds[0])
        .option("upperBound", bounds[1])
        .option("numPartitions", partitions)
        .load()
    )
