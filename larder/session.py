"""Spark session factories and general-purpose session helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from larder.entities import Columns, to_ddl

Item = TypeVar("Item")
Result = TypeVar("Result")

_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=256m"
)


def create_cluster_session() -> SparkSession:
    """Create a session from the ``spark-submit`` config, with skew join optimization forced on."""
    builder = SparkSession.builder.appName("larder")
    return builder.config(
        "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    ).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", overrides: Mapping[str, object] | None = None
) -> SparkSession:
    """Create a session tuned for a single machine. Job results do not depend on these settings."""
    settings = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": _THROUGHPUT_JVM_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": cores,
        # Opening a local file is cheap, so even small inputs are worth splitting across cores.
        "spark.sql.files.openCostInBytes": "256k",
        # Local jobs are short, so repeated codegen and Python call-site tracing would dominate.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("larder").master(f"local[{cores}]")
    return builder.config(map={**settings, **(overrides or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from concurrent jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so the optimizer knows their exact size."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs can use idle cores.

    Waits for all jobs to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run zero-argument callables concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
