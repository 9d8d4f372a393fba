"""Source mixing and SentencePiece encoding."""

import os

import sentencepiece

from lapsewatch.llm import mixing, piece_encoding
from tests.llm.cases import SCHEMA, corpus, prose, words


def test_mix_comes_near_its_targets(spark):
    docs = [(k, prose(k, 50 + k % 90), None if k % 10 == 9 else f"s{k % 10 // 4}") for k in range(900)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame).collect()
    size = {d[0]: len(words(d[1])) for d in docs}
    assert all(r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in found)
    assert all(r.taken == sum(p["to"] - p["from"] for p in r.parts or []) for r in found)
    total, targets = sum(size.values()), {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - 1.5 * total) < 1
    for source, target in targets.items():
        assert target <= 2 * next(r.source_size for r in found if r.source == source) + 1e-6
        assert abs(sum(r.taken for r in found if r.source == source) - target) < 0.02 * target + 128
    again = mixing.mix_sources(frame.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_mix_of_odd_rows(spark):
    docs = corpus()
    found = mixing.mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in docs)
    assert all(r.taken == 0 and r["size"] == 0 for r in found if not words(r.text))
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pieces_equal_the_library_and_cover_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = corpus() + [(90, " ▁ a  b▁", *[None] * 6), (91, "\0x<s>", *[None] * 6)]
    encoded = piece_encoding.encode_pieces(spark.createDataFrame(docs, SCHEMA), path)
    found = piece_encoding.decode_pieces(encoded, path).collect()
    assert len(found) == len(docs)
    for r in found:
        text = r.text or ""
        assert r.ids == library.encode(text) and r.decoded == (library.decode(r.ids) if r.ids else "")
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(r.begins, r.ends)) == spans
        assert b"".join(text.encode()[i:j] for i, j in dict.fromkeys(zip(r.begins, r.ends))) == text.encode() \
            or len(set(spans)) < len(spans)
    assert piece_encoding.encode_pieces(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_normalising_follows_the_compiled_character_map():
    known = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = piece_encoding.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    other = object.__new__(piece_encoding.PieceModel)
    other.spec = type(model.spec).FromString(known.serialized_normalizer_spec())
    other.map = piece_encoding.CharacterMap(other.spec.precompiled_charsmap)
    for text in ["ＡＢＣ  ①２ ｶﾞ é x", "  a\tb ㍿ ", "", "   ", "ﬁne½", "plain text"]:
        marked, begins, ends = other.normalised(text)
        assert marked == known.normalize(text)
        assert len(marked) == len(begins) == len(ends)
    marked, begins, ends = other.normalised("x ﬁ")
    assert [("x ﬁ".encode()[i:j]).decode() for i, j in zip(begins, ends)] == ["", "x", " ", "ﬁ", "ﬁ"]
