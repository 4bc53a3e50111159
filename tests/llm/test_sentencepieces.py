"""Ids and texts compared with the vocabulary's own library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from trackframe.llm import sentencepieces

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "  a  b   ", "▁", "a▁b ▁", "a\tb\nc \r\n d", "x\x00y", "é ü ß 漢字 😀 ﬁ",
    "　wide　", "<s> </s> <unk> <0x41>", "ab" * 20_000, " " * 5000 + "end", "same words same words same words",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_are_those_of_the_library(spark, model_path):
    rng = random.Random(5)
    alphabet = ["the", "ing", "er", "Zu", "é", "漢", "▁", "\n", " ", " ", "  ", ".", "12", "😀"]
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    coded = table.withColumn("ids", sentencepieces.encode_text(model_path)("text"))
    found = {r.i: (r.ids, r.back) for r in coded.withColumn("back", sentencepieces.decode_ids(model_path)("ids")).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i] == (ids, library.decode(ids)), repr(text)[:80]


def test_a_full_table_starts_anew(model_path):
    import pyarrow as pa

    table = sentencepieces.PieceTable(model_path, limit=3)
    column = pa.array(["one two three four five ", "six one two", None])
    for _ in range(3):
        assert table.encode(column).to_pylist() == [table.model.encode(t or "") for t in column.to_pylist()]
    assert len(table.ids) <= 10


def test_null_ids_and_empty_tables(spark, model_path):
    ids = spark.createDataFrame([(None,), ([],), ([1, 2, 13],)], "ids array<int>")
    assert [r[0] for r in ids.select(sentencepieces.decode_ids(model_path)("ids")).collect()][:2] == ["", ""]
    empty = spark.createDataFrame([], "text string")
    assert empty.select(sentencepieces.encode_text(model_path)("text")).collect() == []
