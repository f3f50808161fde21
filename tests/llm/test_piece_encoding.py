"""Pieces and their places against the library."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from tessera.llm import piece_encoding as pe

TEXTS = ["", " ", "  a  b ", "a\n\n b\n", "\n", "Hello, World!\t x", "héllo 世界 \U0001f600 \x01", "▁a ▁ b▁",
         "<s> </s> <0x0A>", "ﬁx ① é 　 ＡＢ ", "word " * 500, "a.b, c.. d., é.e 1.5,x ².",  "a" * 3000]


def _random_texts(n=300):
    rng = random.Random(6)
    return ["".join(rng.choice("ab, theé\n 世 .ﬁ́①") for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def models():
    """The model as it is, and with a character map, extra spaces removed and no byte pieces."""
    plain = pe.read_model()
    proto = model_format.ModelProto.FromString(plain)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto.normalizer_spec.CopyFrom(model_format.ModelProto.FromString(rules).normalizer_spec)
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = True
    return plain, proto.SerializeToString()


@pytest.mark.parametrize("which", [0, 1])
def test_ids_and_borders(models, which):
    encoder = pe.PieceEncoder(models[which])
    library = sentencepiece.SentencePieceProcessor(model_proto=models[which])
    for text in TEXTS + _random_texts():
        ids, borders = encoder.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert len(borders) == len(ids) + 1 and (borders[1:] >= borders[:-1]).all()
        if which == 0:
            raw = text.encode()
            joined = b"".join(raw[a:b] for a, b in zip(borders, borders[1:]))
            assert joined == raw
            for i, a, b in zip(ids.tolist(), borders, borders[1:]):
                piece = library.id_to_piece(i)
                if not library.is_byte(i):
                    assert piece.replace("▁", " ").endswith(raw[a:b].decode().replace("▁", " "))


def test_tables_keep_their_columns(spark, models):
    rows = [(1, "a b", [5]), (2, None, None), (3, "", []), (None, "x\ny", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    out = pe.encode_texts(docs, models[0], rows=2)
    assert out.columns == ["doc_id", "text", "ids", "borders"]
    back = out.withColumn("back", pe.decode_ids(out["ids"], models[0])).collect()
    assert {(r.doc_id, r.text, r.back) for r in back} == {(a, b, b or "") for a, b, _ in rows}
    assert all((r.ids, r.borders) == ([], [0]) for r in back if not r.text)
    assert pe.encode_texts(docs.where("false"), models[0]).collect() == []
