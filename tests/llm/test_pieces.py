"""Sentence pieces: ids, places in the original text and decoding, against the library's own."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from possum.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  ", "a", " a", "a ", "  a  b ▁ c▁d ▁", "a ▁b", "▁", "é😀 \n x", "a\n b\t c", "\0 a", "</s> <s> <unk> <0x41>", "12 345  6",
         "ﬁ x ﬃ Å À́ ｱﾞ", "…  .", "\u3000a\u3000 b", "   x  ", "½ ① ㌔ x", "word " * 3000, "日本" * 2000]


def _same_as_library(model_file):
    library, own = SentencePieceProcessor(model_file=model_file), pieces.PieceEncoder(model_file)
    for text, (ids, offsets) in zip(TEXTS, own.encode(TEXTS)):
        assert ids.tolist() == library.encode(text), text
        spans = [(piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        if not any(map(library.is_byte, ids.tolist())):  # the library gives a character's bytes one place
            assert list(zip(offsets[:-1].tolist(), offsets[1:].tolist())) == spans, text


def test_same_as_library():
    _same_as_library(MODEL)


@pytest.mark.parametrize("trims", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps(scratch, rule, trims):
    """The same pieces with the character maps of other models."""
    model, other = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    other.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trims
    with open(f"{scratch}/{rule}.model", "wb") as file:
        file.write(model.SerializeToString())
    _same_as_library(f"{scratch}/{rule}.model")


def test_encode_and_decode(spark):
    rows = [*enumerate(TEXTS), (100, None), (None, "a b"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    library = SentencePieceProcessor(model_file=MODEL)
    got = sorted((r.doc_id is None, r.doc_id, r.ids, r.decoded) for r in pieces.encode_pieces(docs, MODEL).collect())
    assert got == sorted((k is None, k, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t in rows)
    assert pieces.encode_pieces(docs.limit(0), MODEL).collect() == []
