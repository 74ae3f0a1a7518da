"""Encode documents to SentencePiece token ids and decode them, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import broadcast_file, map_texts
from cardwarden.llm.piece_model import ID_TYPE, load_piece_model
from cardwarden.operators.frames import unique_column_name
from cardwarden.shipping import ship_package


def encode_documents(
    docs: DataFrame, model_file: str, *, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add each text's token `ids`, untruncated and with BOS and EOS, and their count `n_tokens`.

    The ids match the output of the sentencepiece library. They are returned as an array or, if
    `packed`, as binary little-endian unsigned 32-bit integers. `round_trip` also adds the `decoded`
    text in the same pass. Existing columns with these names are overwritten.

    A null or empty text encodes to just BOS and EOS. Rows are processed independently, so document
    ids may be null or duplicated. Empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_file(docs.sparkSession, model_file)
    field_types = {"ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    if round_trip:
        field_types["decoded"] = "string"

    def encode(text: bytes) -> dict:
        model = load_piece_model(model_broadcast.value)
        packed_ids = model.encode(text.decode())
        ids = np.frombuffer(packed_ids, ID_TYPE).astype(np.int32)
        encoded = {"ids": packed_ids if packed else ids, "n_tokens": len(ids)}
        return {**encoded, "decoded": model.decode(ids)} if round_trip else encoded

    temp_col = unique_column_name(docs, "encoded")
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in field_types.items()
    )
    return (
        docs.withColumn(
            temp_col, map_texts(lambda texts: list(map(encode, texts)), schema)
        )
        .withColumns({field: F.col(temp_col)[field] for field in field_types})
        .drop(temp_col)
    )


def decode_documents(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids`, packed or not, into `decoded`, overwriting any such column.

    Null or empty ids decode to an empty string. An out-of-vocabulary id raises an error.
    """
    ship_package(df.sparkSession)
    model_broadcast = broadcast_file(df.sparkSession, model_file)

    def unpack_ids(ids: bytes | list[int] | None) -> np.ndarray:
        if isinstance(ids, bytes):
            return np.frombuffer(ids, ID_TYPE)
        return np.array(ids or [], ID_TYPE)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            decode = load_piece_model(model_broadcast.value).decode
            yield pa.array(
                (decode(unpack_ids(ids.as_py())) for ids in batch), pa.string()
            )

    return df.withColumn("decoded", decode_udf("ids"))
