"""Helpers for running NumPy and tokenizer code over texts in Spark tasks, in size-bounded chunks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardwarden.llm.documents import sanitize_text
from cardwarden.shipping import ship_package

CHUNK_BYTES = 2**19

ChunkFunction = Callable[[list[bytes]], pa.Array | list]


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices, each at most `chunk_bytes` plus the length of its last string."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.unique(chunk_ids, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_texts(
    func: ChunkFunction, result_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of UTF-8 texts in an Arrow UDF whose return type is `result_ddl`."""
    ship_package(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.array(func(chunk.to_pylist()), arrow_type)

    return map_texts_udf(sanitize_text().cast("binary"))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose i-th element is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, file_name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
