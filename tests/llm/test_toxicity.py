from llm.rows import SCHEMA, odd_documents, prose

from costflow.llm import toxicity


def marked(ids):
    """Prose in which every fourth text has two words with an insulting stem, both made up for the test."""
    docs = []
    for i in ids:
        w = prose(i, 40).split()
        if i % 4 == 0:
            w[5], w[20] = f"grumpflick{'abcde'[i % 5]}", f"Snarlwort{'xyz'[i % 3]}!"
        docs.append((i, " ".join(w), None, 1))
    return docs


def test_words_with_a_known_stem_are_found(spark):
    train, rest = marked(range(100, 300)), marked(range(300, 400))
    df = spark.createDataFrame(train + rest + odd_documents(), SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, *_ in train], "doc_id long, toxic int")
    rows = toxicity.scores(df, toxicity.fit(df, labels)).collect()
    assert len(rows) == len(train + rest + odd_documents())
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.doc_id >= 100 and r.doc_id % 4 == 0) == (r.score >= 0.5)


def test_a_stem_that_ordinary_texts_have_once_still_marks_those_that_repeat_it(spark):
    docs = []
    for i in range(100, 500):
        w = prose(i, 60).split()
        # The stem is made up for the test; a sixth of the ordinary texts have it by chance.
        for k in range(6 if i % 4 == 0 else i % 8 == 1):
            w[5 + 8 * k] = f"grumpflick{'abcde'[(i + k) % 5]}"
        docs.append((i, " ".join(w), None, 1))
    df = spark.createDataFrame(docs, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 400)], "doc_id long, toxic int")
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in toxicity.scores(df, toxicity.fit(df, labels)).collect())


def test_without_labels_nothing_is_toxic(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    model = toxicity.fit(df, spark.createDataFrame([(4, None)], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.scores(df, model).collect()} == {0.0}
    assert toxicity.scores(df.limit(0), model).count() == 0
