"""From raw documents to training tokens, in five stages.

Each stage reads the full output of the previous stage and is materialized before the next begins.
A stage handles nulls, empty texts, duplicate rows and extra columns the same way as its operator in
`cardwarden.llm`, and returns an empty result for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm.batches import tokenizer_path
from cardwarden.llm.documents import read_documents, read_labels, sanitize_text
from cardwarden.llm.domains import build_domain_labels, train_classifier
from cardwarden.llm.jobs import PIECE_MODEL
from cardwarden.llm.line_quality import clean_documents
from cardwarden.llm.mixing import fit_mixture, resample_documents
from cardwarden.llm.near_duplicates import drop_near_duplicates
from cardwarden.llm.piece_encoding import encode_documents
from cardwarden.llm.secret_scan import redact_secrets
from cardwarden.session import build_session
from cardwarden.storage.scratch import materialize_with_cleanup, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop empty, short, repetitive or mostly boilerplate documents."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default domain weights. Without labels, the mix is unchanged."""
    domain_labels = build_domain_labels(docs, read_labels(spark, sf_dir))
    return resample_documents(
        docs, fit_mixture(docs, train_classifier(docs, domain_labels))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token `ids`, the token count `n_tokens` and a `lossless` round-trip flag."""
    encoded = encode_documents(docs, tokenizer_path(PIECE_MODEL), round_trip=True)
    return encoded.withColumn("lossless", encoded["decoded"] == sanitize_text()).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("mixing", mix_domains),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents, materializing each result as Parquet in scratch space."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
