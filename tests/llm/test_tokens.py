import os
import zlib

import numpy as np
import pytest
from llm.rows import SCHEMA, odd_documents, prose
from pyspark.sql import functions as F

from costflow.llm import packing, tables, token_files
from costflow.llm.tokens import TextEncoder, encoder, tokenizer_file


def plain_ids(name: str, text: str | None, end: int) -> np.ndarray:
    """The same ids by one call of the tokenizer on the whole text."""
    return np.array(encoder(tokenizer_file(name)).tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    enc = encoder(tokenizer_file(name))
    for text in ["a  b\n\n c\t", "  lead", "trail  ", "x y\x1cz", "é Σας test's 've\r\n z", " ́x 12 34,5", "\n", "a" * 500]:
        assert enc.encode(text) == plain_ids(name, text, 0)[:-1].tobytes()


def test_common_words_stay_when_the_cache_is_full():
    enc = TextEncoder(tokenizer_file("byte_bpe_50k.json"), kept=50)
    asked = []
    learn = enc._learn
    enc._learn = lambda pieces: (asked.extend(pieces), learn(pieces))
    for i in range(40):
        text = f"the old and\nthe new {prose(i, 9)} x{i}"
        assert enc.encode(text) == plain_ids("byte_bpe_50k.json", text, 0)[:-1].tobytes()
        assert len(enc.cache) <= 50
    assert asked.count(" old") == asked.count("\nthe") == 1


def test_token_files_round_trip(spark):
    docs = odd_documents()
    path = tables.new_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(docs, SCHEMA).repartition(3), path, tokenizer_file("byte_bpe_50k.json"))
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_files.checksums(token_files.read_token_files(spark, path)).collect()}
    at = 0
    for row, (doc_id, text, *_) in zip(rows, docs, strict=True):
        ids = plain_ids("byte_bpe_50k.json", text, 0)
        assert (row.doc_id, row.ids) == (doc_id, ids.tolist())
        assert sums[doc_id, row.start] == zlib.crc32(ids.tobytes())
        at += len(ids)
    assert sorted(r.start for r in rows)[-1] + len(rows[-1].ids) == at


def test_token_files_of_an_empty_table(spark):
    path = tables.new_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_least_squares_finds_a_nonnegative_solution():
    a = packing.combinations()[:, ::7].astype(float)
    x = packing.nonnegative_least_squares(a, a @ np.arange(a.shape[1]))
    assert (x >= 0).all() and np.allclose(a @ x, a @ np.arange(a.shape[1]))
    assert np.allclose(packing.nonnegative_least_squares(np.array([[1.0], [1.0]]), np.array([-1.0, -2.0])), 0)


def check_pieces(spark, docs, parts, window=64):
    name = "word_bpe_49k.json"
    df = spark.createDataFrame(docs, SCHEMA).repartition(parts)
    pieces = packing.pack(df, tokenizer_file(name), window=window).toPandas()
    texts = {}
    for doc_id, text, *_ in docs:
        texts.setdefault(doc_id, []).append(plain_ids(name, text, 1))
    for doc_id, copies in texts.items():
        mine = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert mine.length.sum() == sum(map(len, copies))
        for p in mine.itertuples():
            assert p.ids == copies[0][p.start : p.start + p.length].tobytes() and p.doc_tokens == len(copies[0])
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
        size = s.length.sum()
        assert size == s.sequence_length.iloc[0] and (size == window or size & (size - 1) == 0)
    return pieces


def test_each_id_is_packed_once(spark):
    check_pieces(spark, odd_documents(), 2)
    many = [(i, prose(i, i * i % 37), None, 1) for i in range(300)]
    pieces = check_pieces(spark, many, 1)
    whole = (pieces.length == pieces.doc_tokens).sum()
    assert whole > 0.5 * sum(len(plain_ids("word_bpe_49k.json", t, 1)) < 64 for _, t, *_ in many)


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packed_corpus_digests(spark, data_dir):
    df = packing.packed_corpus(spark, os.path.join(data_dir, "sf0.001"))
    docs = tables.read(spark, os.path.join(data_dir, "sf0.001"), "documents", "doc_id")
    assert df.select("doc_id").distinct().count() == docs.count()
    assert df.agg(F.sum("length")).first()[0] == df.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
