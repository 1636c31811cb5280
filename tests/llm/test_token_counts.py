import os

import pytest
import sentencepiece

from tributary.llm import token_counts
from tributary.llm.token_counts import PieceCounter, count_tokens, pre_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


TEXTS = [
    "two  spaces", " first", "last ", "   ", "", None, "a\nb", "\n a", "x \n\n  y\n", "full-width ａb", "<s>x</s><unk>", "a▁b ▁",
    "\r\n line\r", "tab\t x", "日本語のテキスト です", "x\x00y", "word " * 30_000, "unbroken" * 5_000,
]


def test_counts_equal_the_whole_text_s(spark, model, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON", 5)  # so that most are joined
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, *TEXTS])]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, part string"), model)
    assert found.columns == ["doc_id", "part", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(whole.encode(text or "")) for i, text, _ in rows}


def test_documents(spark, documents, model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = count_tokens(documents, model).join(documents.select("doc_id", "text"), "doc_id").collect()
    assert len(found) == documents.count()
    for row in found:
        assert row.n_tokens == len(whole.encode(row.text or ""))


def test_parts_and_empty_table(spark, documents, model):
    assert "".join(pre_tokens("a  b\nc")) == " a  b\nc"
    assert PieceCounter(model).count([" ", "\n"]) == [1, 1]
    assert count_tokens(documents.limit(0), model).count() == 0
