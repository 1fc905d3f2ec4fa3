"""Helpers for running NumPy and Arrow code over a partition's texts in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wickmill.llm.documents import text_bytes

CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks whose binary ``column`` exceeds ``chunk_bytes`` by less than one value."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(offsets // chunk_bytes, prepend=-1))
        yield from (
            batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)])
        )


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], dict[str, pa.Array]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole UTF-8 texts, returning ``doc_id`` and the columns described by ``schema``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", chunk_bytes):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | func(chunk["text"].to_pylist())
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(map_batches, f"doc_id long, {schema}")


def broadcast_object[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size and return a getter for tasks to call. Each worker deserializes it once.

    A plain broadcast would pickle the object's class by reference, and executors may not have this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["pickled"])
        return cache["built"]

    return get_value


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment lengths, return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()
