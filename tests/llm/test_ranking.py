"""Ranked search against scores computed one by one."""

import math
import random

import pytest
from llm.rows import SCHEMA, odd_documents

from costflow.llm import ranking
from costflow.llm.decontamination import words


def plain(docs, items, k):
    texts = [(d, words(t)) for d, t, *_ in docs if words(t)]
    n, total = len(texts), sum(len(w) for _, w in texts)
    having = {}
    for _, w in texts:
        for x in set(w):
            having[x] = having.get(x, 0) + 1
    out = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for d, w in texts:
            m = 75 + 25 * len(w) * n // total
            s = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[x] + 1))) * (10**9 * w.count(x) // (1000 * w.count(x) + 12 * m))
                for x in words(text) if x in having
            )
            if s and d is not None:
                scores.append((-s, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("bounds", [(500_000, 8192, 4_000_000, 32), (40, 9, 60, 1)])
def test_ranks_as_scored_one_by_one(spark, monkeypatch, bounds):
    for name, value in zip(("ENTRIES", "DOCUMENTS", "BYTES_A_PASS", "FIRST_STEP"), bounds):
        monkeypatch.setattr(ranking, name, value)
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choice("abcdefghij") * rnd.choice((1, 1, 2)) for _ in range(n))
    docs = [(i, text(rnd.randrange(1, 30)), None, 1) for i in range(20, 200)] + odd_documents() + [(None, "a b c", "x", 1)]
    docs += [(i, "the same a b c", None, 1) for i in range(300, 340)]
    items = [(1, text(12)), (2, "a a A b, zz"), (2, "a a A b, zz"), (2, "c"), (3, "nowhere"), (4, None), (5, "--"), (6, "same the")]
    df, bench = spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    got = ranking.rank(df, bench, 7).collect()
    assert sorted(map(tuple, got)) == sorted(plain(docs, items, 7)) and len(got) > 20
    assert ranking.rank(df.limit(0), bench).count() == 0 == ranking.rank(df, bench.limit(0)).count()
