import os
import random
import sys

import numpy as np
import pytest
from llm.rows import SCHEMA, odd_documents, prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from costflow.llm import similar, tables
from costflow.llm.components import components


def plain_groups(docs, percent=75, size=5):
    """Groups from all pairs."""
    sets = {}
    for doc_id, text, *_ in docs:
        w = [x for x in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if x]
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def near_copies():
    rnd = random.Random(5)
    docs, passage = [], prose(99, 30)
    for i in range(100, 190):
        w = prose(i % 9, 60 + i % 9 * 10).split()
        for _ in range(rnd.randrange(4)):
            w[rnd.randrange(len(w))] = rnd.choice(["x", "Y", "z"]) + str(rnd.randrange(99))
        docs.append((i, " ".join(w[: len(w) - rnd.randrange(12)]), None, 1))
    docs += [(i, f"{prose(i, 40)}\n{passage}", None, 1) for i in range(200, 260)]
    return docs + [(i, f"same  words\there {i % 2}", None, 1) for i in range(300, 306)]


@pytest.mark.parametrize("common", [0, 1_000_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(similar, "MOST_COMMON", common)
    docs = near_copies() + odd_documents()
    rows = similar.similar_groups(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(docs)


def test_rows_count_by_themselves_where_ids_are_null_or_repeated(spark):
    x, y, z = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = [(3, x), (5, x + " end"), (5, y), (7, y), (None, z), (None, z), (None, prose(4, 80)), (None, None), (9, prose(5, 80))]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    rows = similar.similar_groups(df).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in docs)
    assert len({r.component_id for r in rows}) == 6
    assert {r.component_id for r in rows if r.doc_id == 3} == {3} and {r.component_id for r in rows if r.doc_id == 9} == {9}
    assert len({r.component_id for r in rows if r.doc_id == 5}) == 2
    kept = corpus_pipeline.keep_one_of_similar(spark, df, "").collect()
    assert len(kept) == 6 and {r.text for r in kept} == {x, y, z, prose(4, 80), None, prose(5, 80)}


def test_members_are_shuffled_once_and_only_texts_that_may_be_alike_are_compared(spark, monkeypatch, capsys):
    write, compared, plans = tables.stored, set(), {}

    def stored(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        out = write(df, name)
        if name == "texts":
            compared.update(r.doc_id for r in out.collect())
        return out

    monkeypatch.setattr(tables, "stored", stored)
    docs = [(i, f"{prose(i, 70)} {prose(900 + i // 2, 30)}") for i in range(20)] + [(50, prose(50, 99)), (51, prose(50, 98))]
    rows = similar.similar_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 50 if i == 51 else i for i, _ in docs}
    assert compared == {50, 51}
    assert plans["meets"].count("Exchange hashpartitioning(member") == 1


def test_marks_differ_in_no_more_bits_than_the_sets_in_members():
    rnd = np.random.default_rng(3)
    for n in (0, 1, 5, 63, 64, 65, 300, 3000):
        for more in (0, 1, 9, n // 3):
            x = rnd.integers(0, 2**64, n, dtype="uint64")
            y = np.append(x[more:], rnd.integers(0, 2**64, 2 * more, dtype="uint64"))
            found = similar.differing_marks(similar.marks(x), similar.marks(y))
            assert found == similar.differing_marks(similar.marks(y), similar.marks(x))
            assert found <= len(np.setxor1d(x, y)) and (more == 0) == (found == 0)


def test_an_empty_table_has_no_groups(spark):
    assert similar.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(100, 100), (70, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 31 for i in range(31, 61)}, 70: 0}
