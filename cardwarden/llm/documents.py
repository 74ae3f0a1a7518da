"""Helpers for reading documents and joining sparse findings back to them."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.frames import unique_column_name
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.storage.scratch import materialize_measured

DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: `quality` and `toxic`, each 0 or 1, for a subset of `doc_id`s."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert null to an empty string, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def document_key(version: Column | None = None) -> dict[str, Column]:
    """Return the expressions for `DOCUMENT_KEY_COLUMNS`; `version` defaults to the text hash."""
    return {
        "doc_id": F.col("doc_id"),
        "version": text_hash() if version is None else version,
    }


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    join_keys: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Left-join `findings` to the documents as the struct column `output_col`, null if unmatched.

    `join_keys` maps each key column of `findings` to the matching expression on `docs`. Keys must
    be unique in `findings`. Texts are large and findings are usually sparse, so only documents
    that pass a Bloom filter on the keys are joined; the rest are never shuffled.
    """
    findings, count = materialize_measured(findings, "findings", F.count("*"))
    finding_structs = findings.select(F.struct("*").alias(output_col))
    join_condition = reduce(
        and_,
        (F.col(output_col)[key].eqNullSafe(value) for key, value in join_keys.items()),
    )
    candidate_col = unique_column_name(docs, "likely")
    marked_docs = build_prefilter(findings, list(join_keys), count).mark(
        docs, list(join_keys.values()), candidate_col
    )
    null_struct = F.lit(None).cast(finding_structs.schema[output_col].dataType)
    non_candidates = marked_docs.filter(~F.col(candidate_col)).withColumn(
        output_col, null_struct
    )
    return non_candidates.union(
        marked_docs.filter(candidate_col).join(finding_structs, join_condition, "left")
    ).drop(candidate_col)
