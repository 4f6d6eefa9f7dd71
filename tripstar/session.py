"""Session-level helpers: the shared scratch folder, steps that run at the same time, and small tables.

Jobs that cut lineage (``DataFrame.checkpoint``) or need a throw-away
warehouse write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only when none is set is a folder under the
SQL warehouse directory chosen, as in local runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/tripstar_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run Spark steps that don't need each other at the same time, and return what
    they return. All have ended when one of them raises."""
    with ThreadPoolExecutor(max(1, len(steps))) as threads:
        running = [threads.submit(step) for step in steps]
    return [step.result() for step in running]


def few_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small table of ``rows``. Unlike a plain list, an Arrow table becomes part of the
    query plan, so no Python worker starts and joins know how small it is."""
    fields = to_arrow_schema(schema)
    # A time without a zone is one of this machine's clock.
    filled = [[value.astimezone() if isinstance(value, dt.datetime) else value for value in row] for row in rows]
    table = pa.Table.from_pylist([dict(zip(fields.names, row)) for row in filled], fields)
    return spark.createDataFrame(table, schema).coalesce(1)
