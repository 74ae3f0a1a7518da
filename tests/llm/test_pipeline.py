"""Test the corpus pipeline end to end and compare jobs with their SQL equivalents."""

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cardwarden.llm import jobs, sql
from cardwarden.llm.documents import read_documents
from tests.llm.corpus import (
    SCHEMA,
    write_documents_dataset,
    collect_sorted_by_id,
    make_documents_df,
    get_piece_model_path,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table


def dataset(docs_df, labels, data_dir):
    labels_df = docs_df.sparkSession.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return write_documents_dataset(docs_df, data_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    english = [generate_text(n, 100) for n in range(30)]
    german = [generate_text(n, 100, "äöüßkwz") for n in range(4)]
    texts = [f"{text}\nfooter of the site" for text in english] + german
    # The credential is synthetic.
    texts += [
        f"{generate_text(77, 500)} password=zzzzzzzzzzzz",
        english[3] + " more",
        "short",
        "",
        None,
    ]
    ids = [*range(len(texts)), 1, None]
    texts += [texts[1], generate_text(78, 100)]
    langs = ["en"] * 30 + ["de"] * 4 + [None] * 7
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids, [None] * len(ids), langs)
    )
    data_dir = dataset(
        docs_df, [(n, 1, 0) for n in range(35)] + [(None, None, None)], tmp_path
    )

    outputs = {}
    docs_df = read_documents(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        outputs[name] = spark.read.parquet(f"{data_dir}/{name}")
        assert name == "sentencepiece" or outputs[name].schema == docs_df.schema
        docs_df = outputs[name]
    filled_outputs = {name: df.fillna({"doc_id": 99}) for name, df in outputs.items()}
    assert collect_sorted_by_id(filled_outputs["quality_rules"], "doc_id") == [
        0,
        1,
        *range(1, 36),
        99,
    ]
    assert collect_sorted_by_id(filled_outputs["near_dedup"], "text") == [
        *english,
        *german,
        texts[34],
        texts[-1],
    ]
    assert (
        collect_sorted_by_id(filled_outputs["secret_scan"], "text")[34]
        == f"{generate_text(77, 500)} [assign]"
    )
    assert collect_sorted_by_id(filled_outputs["mixing"], "lang").count("de") >= 8
    processor = SentencePieceProcessor(model_file=get_piece_model_path())
    assert processor.decode(
        collect_sorted_by_id(filled_outputs["sentencepiece"], "ids")
    ) == collect_sorted_by_id(filled_outputs["mixing"], "text")


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1, 300_000)]], ids=["no rows", "very long"]
)
def test_pipeline_preserves_clean_unlabeled_corpus(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(
        spark, dataset(make_documents_df(spark, texts), [], tmp_path)
    )
    assert result_df.columns == [*SCHEMA.names, "ids", "n_tokens", "lossless"]
    assert collect_sorted_by_id(result_df, "text", "lossless") == [
        (text, True) for text in texts
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.quality_report, sql.QUALITY_REPORT),
        (jobs.duplicate_groups, sql.DUPLICATE_GROUPS),
    ],
    ids=["quality_report", "duplicate_groups"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_table(
            job(spark, data_dir).toArrow(), connection.sql(statement).to_arrow_table()
        )
