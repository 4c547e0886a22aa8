import random

import numpy as np
from llm.rows import SCHEMA, odd_documents, prose

from costflow.llm import boosting, quality


def test_trees_learn_and_keep_the_direction():
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (3000, 3))
    y = (x[:, 0] + np.sin(6 * x[:, 1]) + rng.normal(0, 0.2, 3000) > 0).astype(float)
    trees = boosting.fit(x[:2000], y[:2000], np.array([1, 0, 0]))
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    for other in rng.uniform(-1, 1, (20, 3)):
        line = np.repeat(other[None], 50, 0)
        line[:, 0] = np.linspace(-1, 1, 50)
        assert (np.diff(trees.probability(line)) >= -1e-12).all()


def plain_repeated(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return sum(any(windows.count(windows[i]) > 1 for i in range(max(0, k - 2), min(k + 1, len(windows)))) for k in range(len(words)))


def test_repeated_words_as_counted_one_by_one():
    rnd = random.Random(3)
    for n in range(60):
        words = [rnd.choice("abc") for _ in range(n)]
        assert quality.repeated_words(words) == plain_repeated(words)


def test_counts_of_one_text():
    assert quality.statistics("a b #\x0b\xa0\n\n a b #\x0b\xa0\na b #\x0b\xa0")[0] == [12, 12, 3, 1, 12]


def labelled():
    """Texts made up for the test: prose is good, the same prose with symbols after each word is not."""
    docs = [(i, prose(i, 80) if i % 3 else prose(i, 80).replace(" ", "*** "), None, 1) for i in range(100, 220)]
    return docs, [(d[0], int(d[0] % 3 > 0)) for d in docs[:80]]


def test_report_and_filter_agree(spark):
    docs, labels = labelled()
    df = spark.createDataFrame(docs + odd_documents(), SCHEMA).repartition(3)
    trees = quality.fit(df, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = {r.doc_id: r for r in quality.report(df, trees).collect()}
    assert all(rows[d[0]].kept == (d[0] % 3 > 0) for d in docs)
    assert rows[1].base_failed and rows[2].n_words == 0 and rows[6].n_words == 9000
    kept = quality.keep_good(df, trees)
    assert kept.schema == df.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, r in rows.items() if r.kept)


def test_without_labels_only_the_fixed_rules_hold(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none is None
    assert {r.doc_id for r in quality.report(docs, none).collect() if r.kept} == {6}
    assert quality.report(spark.createDataFrame([], SCHEMA), none).count() == 0
