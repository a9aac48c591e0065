"""Encoding and decoding equal the sentencepiece library's."""

import os
import random

import pytest
import sentencepiece

from frontdesk.llm.queries import tokenizer_file
from frontdesk.llm.sentencepiece_bpe import PieceEncoder, encode_and_decode
from frontdesk.llm.tables import read_table
from tests.llm.odd import ODD_TEXTS, texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no piece model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())


def test_random_strings(library):
    with open(tokenizer_file(), "rb") as file:
        encoder = PieceEncoder(file.read())
    random.seed(1)
    signs = ["  ", " ", "▁", "\n", "\t", "\x00", " ", "é", "é", "東", "\U0001f600", "ß", "ing", "the", "tion",
             "<s>", "</s>", "<unk>", "<0x41>", *"abcdefghinorst.,10"]
    for _ in range(3000):
        text = "".join(random.choices(signs, k=random.randrange(30)))
        ids = encoder.encode(text)
        assert ids == library.encode(text), repr(text)
        assert encoder.decode(ids) == library.decode(ids)


def test_documents_and_odd_rows(spark, sf0001, library):
    documents = read_table(spark, sf0001, "documents").select("doc_id", "text")
    for frame in (documents, texts(spark)):
        given = sorted((str(row.doc_id), row.text or "") for row in frame.select("doc_id", "text").collect())
        found = encode_and_decode(frame, tokenizer_file()).collect()
        assert len(found) == len(given)
        expected = sorted((doc_id, library.encode(text)) for doc_id, text in given)
        assert sorted((str(row.doc_id), row.ids) for row in found) == expected
        assert all(row.decoded_text == library.decode(row.ids) for row in found)
    assert len(ODD_TEXTS) == len(found)
    assert encode_and_decode(texts(spark, []), tokenizer_file()).count() == 0
