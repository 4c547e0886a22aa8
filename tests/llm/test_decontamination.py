import random

import numpy as np
from llm.rows import SCHEMA, odd_documents, prose

from costflow.llm import decontamination
from costflow.llm.suffixes import FMIndex, suffix_array


def test_suffix_array_and_index_against_plain_search():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 50, 400):
        s = rng.integers(1, 4, n)
        assert suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())
        patterns = rng.integers(1, 5, (30, 3))
        which, at = FMIndex(s).find(patterns)
        want = {(p, i) for p in range(30) for i in range(n - 2) if (s[i : i + 3] == patterns[p]).all()}
        assert sorted(zip(which.tolist(), at.tolist())) == sorted(want)


def plain(text, items, size):
    w = decontamination.WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hit, met = set(), set()
    for item, t in items:
        v = decontamination.WORD.findall((t or "").lower())
        n = min(size, len(v))
        for i in range(len(v) - n + 1 if n else 0):
            for k in range(len(w) - n + 1):
                if w[k : k + n] == v[i : i + n]:
                    hit.update(range(k, k + n))
                    met.add(str(item))
    return len(w), hit, sorted(met)


def test_marks_as_found_word_by_word(spark, monkeypatch):
    rnd = random.Random(4)
    text = lambda n: " ".join(rnd.choice("ab,é0") for _ in range(n)).replace(",", "-b ")
    items = [(1, text(12)), (2, text(7)), (2, text(7)), (3, text(2)), (4, None), (5, "--"), (6, prose(6, 30).upper())]
    docs = [(i, text(rnd.randrange(60)), None, 1) for i in range(20, 80)] + odd_documents()
    df, bench = spark.createDataFrame(docs, SCHEMA).repartition(2), spark.createDataFrame(items, "item_id long, text string")
    for most in (20_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_A_PASS", most)
        for size in (4, 10):
            want = sorted((d[0], *plain(d[1], items, size)) for d in docs if d[0] != 6)
            rows = decontamination.mark(df, bench, size).collect()
            got = sorted((r.doc_id, r.n_words, {i for h in r.hits for i in range(h.first, h.behind)}, r.items) for r in rows if r.doc_id != 6)
            assert got == want
            six = next(r for r in rows if r.doc_id == 6)
            assert "6" in six.items and six.hits[0].first == 0 and six.hits[0].behind >= 30


def test_passages_are_cut_out(spark):
    passage, rest = prose(1, 20), prose(2, 20)
    docs = spark.createDataFrame([(1, f"{rest}. {passage.upper()}! End", "a", 9), (2, rest, "a", 9), (3, None, "a", 9)], "doc_id long, text string, part string, n_chars int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.remove(docs, items).collect()}
    assert rows[1].text == f"{rest}. ! End" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == rest and rows[2].n_chars == 9 and rows[3].text is None
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove(docs, nothing).collect() == docs.collect()
    assert decontamination.mark(docs.limit(0), items).count() == 0


def test_marking_and_cutting_share_a_python_process(spark, monkeypatch, capsys):
    passages = [prose(i, 20) for i in range(6)]
    docs = spark.createDataFrame([(i, f"{prose(50 + i, 20)} {p}") for i, p in enumerate(passages)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    for most in (20_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_A_PASS", most)
        cut = decontamination.remove(docs, items)
        cut.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1
        assert {r.doc_id: r.text.strip() for r in cut.collect()} == {i: prose(50 + i, 20) for i in range(6)}
