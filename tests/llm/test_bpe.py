"""Token ids and decoded texts against the tokenizers library with the same vocabulary."""

from __future__ import annotations

import hashlib

import pytest

from stockyard.llm.bpe import decode_tokens, encode_texts, token_digests, vocabulary_path

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_path())


def test_digests_match_the_library(spark, data_root, library):
    root = f"{data_root}/sf0.01"
    rows = {r.doc_id: r for r in token_digests(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (rows[doc_id].n_tokens, rows[doc_id].ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert rows[doc_id].decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_odd_texts(spark, odd_docs, no_docs, odd_texts, library):
    more = ["a<|endoftext|>B <|startoftext|>", "don't I'LL 12345", "<|end", "aaaa" * 200, "a <|EndOfText|> b<|STARTOFTEXT|>"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(enumerate(more), "doc_id bigint, text string"))
    texts = {**{100 - i: x for i, x in enumerate(odd_texts)}, **dict(enumerate(more))}
    rows = decode_tokens(encode_texts(docs, vocabulary_path()), vocabulary_path()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.text == library.decode(expected, skip_special_tokens=False)
    assert encode_texts(no_docs, vocabulary_path()).collect() == []
