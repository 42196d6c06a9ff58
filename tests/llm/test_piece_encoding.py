"""Test encoding, offsets and decoding against the SentencePiece library run on whole texts."""

from functools import cache
from hashlib import sha256
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from landledger.llm import piece_encoding
from landledger.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from landledger.llm.piece_normalizer import Normalizer
from landledger.llm.queries import piece_round_trip
from landledger.llm.tables import piece_model_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
)

# Protobuf fields to append to a model file: a precompiled charsmap, whitespace options and two extra pieces.
NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
USER_SYMBOL = b"\x0a\x07\x0a\x03<X>\x18\x04"
PIECE_ACROSS_WORDS = b"\x0a\x07\x0a\x05" + "a▁b".encode()
VARIANTS = {
    "as_shipped": b"",
    "mapped": NFKC,
    "squeezed": NFKC + REMOVE_EXTRA_WHITESPACE,
    "extended": NFKC + NO_LEADING_SPACE + USER_SYMBOL + PIECE_ACROSS_WORDS,
}

# Text that normalization expands, composes, deletes or maps to spaces, plus out-of-vocabulary text.
FRAGMENTS = [*" \t\n\x00\x01\xa0\u200b▁\xa8\u0301\u0323ﬁ㍿\ufdfaＡｶ\uff9eéeab𝔘😀"]
FRAGMENTS += ["  ", "the", "<X>", "<s>", "각"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@cache
def models(variant):
    serialized = Path(piece_model_path()).read_bytes() + VARIANTS[variant]
    model = PieceModel(
        SimpleNamespace(value=serialized), Normalizer.from_model(serialized)
    )
    return model, SentencePieceProcessor(model_proto=serialized)


def encode_with_sentencepiece(processor, text):
    encoded = processor.encode_as_offset_mapping((text or "").encode())
    spans = encoded["offsets"]
    return encoded["ids"], [start for start, _ in spans], [end for _, end in spans]


@pytest.mark.parametrize("variant", VARIANTS)
@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_byte_spans_match_sentencepiece(variant, texts):
    model, processor = models(variant)
    encoded = [tuple(row.values()) for row in model.encode(pa.array(texts)).to_pylist()]
    assert encoded == [encode_with_sentencepiece(processor, text) for text in texts]


def test_normalizer_applies_longest_match_and_tracks_source_offsets():
    rules = SentencePieceNormalizer(
        norm_map=[("a", "1"), ("ab", "23"), ("abcd", "4"), ("-", "")]
    )
    normalizer = Normalizer.from_model(
        rules.serialized_model_proto() + NO_LEADING_SPACE
    )
    normalized, alignment = normalizer.normalize("abc-éabcda".encode())
    assert normalized.decode() == "23cé41"
    assert alignment.tolist() == [0, 0, 2, 4, 4, 6, 10, 11]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(piece_encoding, "MAX_CACHED_CHARS", 10)
    model, processor = models("as_shipped")
    for text in ["one two three", "three four five", "one five"]:
        assert model.encode(pa.array([text]))[0][
            "piece_ids"
        ].as_py() == processor.encode(text)


def test_handles_edge_case_rows(spark):
    _, processor = models("as_shipped")
    model = PieceModel.read(spark, piece_model_path())
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(Random(1), 30_000)),
        (None, "a"),
        *[(30, "b")] * 2,
    ]
    docs = with_edge_case_columns(make_corpus(spark, rows), "piece_ends", "decoded")
    result = decode_pieces(encode_pieces(docs, model), model)
    columns = "doc_id", "piece_ids", "piece_starts", "piece_ends", "decoded"
    expected = [
        (doc_id, *encode_with_sentencepiece(processor, text), text or "")
        for doc_id, text in rows
    ]
    assert collect_with_edge_case_columns(result, *columns) == sort_rows(expected)

    id_lists = [(None,), ([None, *processor.encode("hi")],)]
    null_ids_df = spark.createDataFrame(id_lists, "piece_ids array<int>")
    assert collect_sorted_rows(decode_pieces(null_ids_df, model), "decoded") == [
        ("",),
        ("hi",),
    ]
    # Deliberately corrupted text: the byte 0xFF is not valid UTF-8.
    invalid_df = encode_pieces(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), model
    )
    assert decode_pieces(invalid_df, model).first().decoded == "a\ufffd"


def test_query_matches_sentencepiece(spark, many_runs_dir):
    _, processor = models("as_shipped")
    expected = []
    for doc_id, text in read_sample_rows(many_runs_dir):
        ids = processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        digests = [sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert collect_sorted_rows(piece_round_trip(spark, many_runs_dir)) == expected
