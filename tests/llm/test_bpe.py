import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from helpers import clashing, documents
from rowkeep.llm.bpe import TextEncoder, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up: special tokens, scripts, digits, endless words and white space of all kinds.
ODD = [
    None,
    "",
    " \n\t ",
    "<|endoftext|>Hi</w> <|startoftext|>x<|endoftext|>",
    "ΑΣ ΌΣΟΣ don't WE'LL 12345 ½²Ⅷ é",
    "a" * 5000,
    "'" * 40 + "\x00\x1c\x1f\x85 z",
    "日本語のテキスト 한국어 עברית ไทย ࢏Ƛ",
    "same text",
    "same text",
    "thequickbrownfoxjumpsoverthelazydog " * 30,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(texts, ids, decoded, library):
    for text, got, back in zip(texts, ids, decoded, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == want, text
        assert back == library.decode(want, skip_special_tokens=False)


def test_every_letter_as_the_tokenizer_library_does(library):
    with open(PATH, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    texts = [f"a{chr(c)}b {chr(c)}1{chr(c)}É" for c in range(0, 0x110000, 7) if not 0xD800 <= c < 0xE000]
    ids = encoder.encode_batch(texts)
    check(texts, ids, encoder.decode_batch(ids).to_pylist(), library)


def test_odd_texts_and_clashing_columns(spark, library):
    got = encode_texts(clashing(documents(spark, ODD), "decoded", "token_ids"), PATH).orderBy("doc_id").collect()
    check(ODD, [bytes(r["token_ids"]) for r in got], [r["decoded"] for r in got], library)
    assert [r["n_tokens"] for r in got] == [len(r["token_ids"]) // 4 for r in got]
    assert encode_texts(documents(spark, ["x"]).where("false"), PATH).count() == 0


def test_words_make_room_for_others(library, monkeypatch):
    monkeypatch.setattr("rowkeep.llm.bpe.CACHED_WORDS", 20)
    with open(PATH, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    for i in range(30):
        texts = [f"again <|endoftext|> w{i}x wörd{'abcdefghij'[i % 10]} {' '.join(chr(97 + (i + k) % 26) * 3 for k in range(9))}"]
        ids = encoder.encode_batch(texts)
        check(texts, ids, encoder.decode_batch(ids).to_pylist(), library)
        assert len(encoder.known) < 50


def test_workers_forget_words_when_a_task_ends(spark):
    encode_texts(documents(spark, [f"word{chr(97 + i)}" for i in range(20)]), PATH).collect()
    with open(PATH, encoding="utf-8") as f:
        spec = f.read()

    def remembered(batches):
        from rowkeep.llm.bpe import _encoder

        encoder = _encoder(spec)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(encoder.known) - len(encoder.special)] * batch.num_rows})

    assert {r["n"] for r in spark.range(8).repartition(8).mapInArrow(remembered, "n long").collect()} == {0}


def test_documents(spark, tables, library):
    got = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), PATH).collect()
    check([r["text"] for r in got], [bytes(r["token_ids"]) for r in got], [r["decoded"] for r in got], library)
