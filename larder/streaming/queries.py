"""Queries that run the streaming jobs against a data folder.

The full history is replayed in several batches. Each job stops after a batch and resumes from its
checkpoint for the next. Its output table is returned at the end.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.entities import (
    AISLES,
    DEPARTMENTS,
    ENTITIES,
    GOLD_COLUMNS,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from larder.operators.combine import union_with_source_label
from larder.plans import history, silver
from larder.plans.lakehouse import Lakehouse
from larder.sources.archive import deliver_files
from larder.sources.dataset import Dataset
from larder.sources.scratch import create_scratch_folder
from larder.streaming import gold
from larder.streaming.arrivals import get_arrivals_table, start_arrivals_stream
