"""Helpers for running Python over text in Spark tasks, in batches of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB for the rest of the session, unless a limit is already set.

    Each task holds several off-heap copies of its batch. The batch size does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of ``slice_bytes`` of ``text``, plus at most one whole text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // slice_bytes
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the batch's ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def apply_text_udf(
    compute: Callable[..., Iterable[Sequence]],
    fields: str,
    *others: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to ``text`` as an Arrow UDF, returning a struct column of ``fields``.

    ``compute`` receives a slice's texts as UTF-8 bytes, plus one list per column in ``others``. It
    returns one sequence of values per field.
    """
    return_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(return_type)
    aliases = [f"other_{index}" for index in range(len(others))]

    def evaluate(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, inputs), slice_bytes
        ):
            values = compute(
                get_utf8_texts(batch), *(batch[alias].to_pylist() for alias in aliases)
            )
            yield pa.record_batch(
                dict(zip(schema.names, values)), schema=schema
            ).to_struct_array()

    extra_columns = (column.alias(alias) for column, alias in zip(others, aliases))
    return F.arrow_udf(evaluate, return_type)(
        F.struct(F.expr("string(text) AS text"), *extra_columns)
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. By default Spark would pickle its class only by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
