"""Test token counts and SentencePiece IDs against the reference tokenizer libraries."""

import hashlib
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from cardwarden.llm import piece_model
from cardwarden.llm.batches import tokenizer_path
from cardwarden.llm.documents import read_documents
from cardwarden.llm.jobs import encoding_report, token_report
from cardwarden.llm.piece_encoding import decode_documents, encode_documents
from cardwarden.llm.piece_model import ID_TYPE, PieceModel
from cardwarden.llm.token_counts import count_tokens
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
    get_piece_model_path,
    get_word_tokenizer_path,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_piece_model_path(), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(get_piece_model_path()).read_bytes())


def reference_token_counts(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (len(text.encode()), len(encoding.ids))
        for text, encoding in zip(texts, encodings)
    ]


@pytest.mark.parametrize(
    "name, max_broadcast",
    [("word_bpe_49k.json", 0), ("word_bpe_49k.json", 10**6), ("byte_bpe_50k.json", 40)],
)
def test_token_counts_match_reference_tokenizer(spark, name, max_broadcast):
    latin_chars = [*map(chr, range(32, 400)), *" " * 100, *".,!" * 20]
    texts = (
        make_edge_case_texts()
        + generate_random_strings(500)
        + generate_random_strings(300, latin_chars)
    )
    tokenizer_file = tokenizer_path(name)
    counts_df = count_tokens(
        make_documents_df(spark, texts), tokenizer_file, max_broadcast
    )
    assert collect_sorted_by_id(
        counts_df, "n_bytes", "n_tokens"
    ) == reference_token_counts(tokenizer_file, [text or "" for text in texts])


def test_long_pre_tokens_do_not_increase_broadcast_size(spark, monkeypatch):
    texts = [
        f"{'ab' * 20_000}{suffix} {'z' * 63} {'z' * 64} {'é' * 16}" for suffix in "aabc"
    ]
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    counts_df = count_tokens(make_documents_df(spark, texts), get_word_tokenizer_path())
    assert collect_sorted_by_id(
        counts_df, "n_bytes", "n_tokens"
    ) == reference_token_counts(get_word_tokenizer_path(), texts)
    assert broadcast_values[-1].num_rows == 6 and broadcast_values[-1].nbytes < 1000


def test_token_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = collect_sorted_by_id(read_documents(spark, sample_dir("sf0.001")), "text")
    expected = [
        (*counts, counts[1] > 2048)
        for counts in reference_token_counts(get_word_tokenizer_path(), texts)
    ]
    report_df = token_report(spark, sample_dir("sf0.001"))
    assert (
        collect_sorted_by_id(report_df, "n_bytes", "n_tokens", "over_limit") == expected
    )


def test_backtracking_encoder_matches_sentencepiece(library, model, monkeypatch):
    monkeypatch.setattr(piece_model, "CACHED_PAIRS", 20_000)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(259, library.vocab_size())
    ]
    char_runs = [char * count + "x" for char in " -=*a\r" for count in range(70)]
    for text in [
        *pieces,
        *char_runs,
        *generate_random_strings(3000),
        *generate_random_strings(3000, pieces, 6),
        *generate_random_strings(999, "abe "),
    ]:
        assert np.frombuffer(model.encode(text), ID_TYPE).tolist() == library.encode(
            text
        ), text


def test_decoding_random_ids_matches_sentencepiece(library, model):
    rng = random.Random(1)
    candidate_ids = [*range(400), *[0, 1, 2, library.piece_to_id("▁")] * 20]
    for _ in range(5000):
        ids = rng.choices(candidate_ids, k=rng.randint(0, 8))
        assert model.decode(np.array(ids, ID_TYPE)) == library.decode(ids), ids


def test_rejects_non_bpe_model():
    model_proto = ModelProto.FromString(Path(get_piece_model_path()).read_bytes())
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel(model_proto.SerializeToString())


@pytest.mark.parametrize("packed", [False, True])
def test_document_encode_decode_round_trip(spark, library, packed):
    texts = make_edge_case_texts()
    encoded_df = encode_documents(
        make_documents_df(spark, texts), get_piece_model_path(), packed=packed
    )
    for row, text in zip(
        collect_sorted_by_id(decode_documents(encoded_df, get_piece_model_path())),
        texts,
        strict=True,
    ):
        ids = np.frombuffer(row.ids, ID_TYPE).tolist() if packed else row.ids
        assert ids == library.encode(text or "") and row.n_tokens == len(ids)
        assert row.decoded == (text or "").replace("▁", " ")


def test_encoding_report_matches_reference_on_sample_data(spark, sample_dir, library):
    def build_expected_row(ids):
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = collect_sorted_by_id(read_documents(spark, sample_dir("sf0.001")), "text")
    report_df = encoding_report(spark, sample_dir("sf0.001"))
    assert collect_sorted_by_id(report_df, *report_df.columns[1:]) == list(
        map(build_expected_row, library.encode(texts))
    )
