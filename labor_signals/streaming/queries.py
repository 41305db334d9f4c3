"""Streaming jobs exposed as queries over a data directory.

Each query replays a stored table into a landing directory in `deliveries` batches. After each
batch the job starts, resumes from its checkpoint, processes the new data and stops. The query
returns the job's output table.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labor_signals.presets import ANALYSIS_END
from labor_signals.search.index import SearchIndex
from labor_signals.sources.tables import (
    HEADLINES,
    MARKETS,
    PAYLOADS,
    PRICES,
    Table,
    read_table,
)
from labor_signals.storage.folders import new_scratch_path
from labor_signals.storage.warehouse import Warehouse

NUM_MICRO_BATCHES = 3
