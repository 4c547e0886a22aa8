import random

import numpy as np
import pyarrow as pa
import pytest
from llm.rows import SCHEMA, odd_documents, prose

from costflow.llm import hashes, repeats, suffixes


def test_earlier_copies_in_suffix_order():
    rng = np.random.default_rng(6)
    for n in (5, 40, 300):
        data = rng.integers(97, 99, n).astype("uint8")
        order, rank = suffixes.prefix_order(data, 5)
        windows = [data[i : i + 5].tobytes() for i in range(n - 4)]
        assert [windows[i] for i in order] == sorted(windows)
        assert suffixes.has_earlier_copy(order, rank, np.arange(n - 4)).tolist() == [w in windows[:i] for i, w in enumerate(windows)]


def plain_hits(docs, length, later_only):
    """Each document's bytes in a window that also starts elsewhere (or earlier), byte by byte."""
    starts = {}
    for k, (_, text, *_) in enumerate(docs):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            starts.setdefault(data[i : i + length], []).append((k, i))
    hit = [set() for _ in docs]
    for places in starts.values():
        for k, i in places[1:] if later_only else places if len(places) > 1 else []:
            hit[k].update(range(i, i + length))
    return hit


def copied_passages():
    rnd = random.Random(8)
    shared = [prose(s, 25) for s in range(3)] + ["ab" * 150, "é" * 90]
    docs = []
    for i in range(60):
        parts = [prose(1000 + i, rnd.randrange(12)), rnd.choice(shared)[rnd.randrange(60) :], prose(2000 + i, rnd.randrange(9)), rnd.choice(shared)]
        docs.append((100 + i, " ".join(parts), None, 1))
    return docs + [(200 + i, docs[3][1], None, 1) for i in range(3)]


@pytest.mark.parametrize("texts_a_block,later_only,length", [(5000, True, 100), (5000, False, 200), (3, True, 100), (3, False, 200)])
def test_spans_as_found_byte_by_byte(spark, monkeypatch, texts_a_block, later_only, length):
    monkeypatch.setattr(repeats, "BLOCK_TEXTS", texts_a_block)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    docs = copied_passages() + [(300 + i, *d[1:]) for i, d in enumerate(odd_documents())]
    found = {r.doc_id: r for r in repeats.with_spans(spark.createDataFrame(docs, SCHEMA).repartition(3), length, later_only).collect()}
    assert len(found) == len(docs)
    for (doc_id, text, *_), want in zip(docs, plain_hits(docs, length, later_only)):
        runs = repeats.merged(found[doc_id].spans, len((text or "").encode()))
        assert {i for a, b in runs for i in range(a, b)} == want


def test_each_window_has_one_anchor_and_one_part():
    texts = [prose(1, 80), "ab" * 400, "=" * 700, "", "short", prose(2, 9) + " -" * 300]
    data, rows = hashes.text_bytes(pa.array(texts))
    row, first, behind, at, *_ = repeats.anchors(data, rows, 200)
    want = sorted((k, i) for k, t in enumerate(texts) for i in range(len(t) - 199))
    assert sorted((k, i) for k, a, b in zip(row, first, behind) for i in range(a, b - 199)) == want
    start = rows[row]
    for width in (38, 10, 3, 1):
        which, a, b, core, whole = repeats.parts(data, at + start, first + start, behind + start, 200, width)
        places = [(row[w], i - start[w]) for w, x, y in zip(which, a, b) for i in range(x, y - 199)]
        assert sorted(places) == want and (b - a).max() < 200 + width
    assert len(set(zip(core, whole))) == len(set(core))


def test_later_copies_go_and_other_columns_stay(spark):
    passage = prose(1, 60)
    docs = [(1, f"first {passage}", "a", 5), (2, f"ü {passage} rest", None, 5), (3, None, "c", 5), (3, "again", "c", 5), (3, passage, "d", 5)]
    rows = repeats.remove(spark.createDataFrame(docs, "doc_id long, text string, part string, n_chars int").coalesce(1)).collect()
    got = {(r.doc_id, r.text, r.part, r.n_chars) for r in rows}
    assert got == {docs[0], (2, "ü rest", None, 6), docs[2], docs[3], (3, "", "d", 0)}
    assert repeats.remove(spark.createDataFrame([], SCHEMA)).count() == 0
