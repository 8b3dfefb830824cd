"""Size-checked helpers for collecting data to the driver and broadcasting it to executors."""

import pickle
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.errors import SizeLimitError

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_BYTES = 2 << 30
BYTES_PER_BATCH = 16 << 20


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows in task-sized Arrow batches. Its size is known to the optimizer."""
    schema = to_struct_type(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    batches = table.to_batches(
        max_chunksize=max(1, table.num_rows // (table.nbytes // BYTES_PER_BATCH + 1))
    )
    return spark.createDataFrame(
        pa.Table.from_batches(batches) if batches else table, schema
    )


def collect_small(rows: DataFrame, what: str, limit: int = MAX_SMALL_ROWS) -> pa.Table:
    """Collect model parameters or a summary to the driver. Raise if there are more than ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise SizeLimitError(f"more than {limit} {what}")
    return table


def broadcast_if_small(rows: DataFrame, limit: int = MAX_SMALL_ROWS) -> DataFrame:
    """Broadcast a join input with at most ``limit`` rows; otherwise return it unchanged for a shuffle join."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema.toNullable()))


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast fitted parameters to the executors' Python workers."""
    return broadcast_values(spark, [value])[0]


def broadcast_values(spark: SparkSession, values: Iterable[Any]) -> list[Broadcast]:
    """Create one broadcast variable per value. The size limit applies to their total serialized size."""
    payloads = [cloudpickle.dumps(value) for value in values]
    if (total_bytes := sum(map(len, payloads))) > MAX_BROADCAST_BYTES:
        raise SizeLimitError(
            f"{total_bytes} bytes of model parameters are too many to broadcast"
        )
    return [
        spark.sparkContext.broadcast(_PickledValue(payload)) for payload in payloads
    ]


class _PickledValue:
    """Unpickles to the wrapped value. Broadcasts use standard pickle, which does not serialize class definitions."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
