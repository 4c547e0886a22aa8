import os
import sys

import pytest
from llm.rows import prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    passage, leak = prose(900, 60), prose(901, 20)
    docs = [(i, prose(i, 80), "en", "web", 0) for i in range(40)]
    docs += [(i, prose(i, 80).replace(" ", "*** "), "en", "web", 0) for i in range(40, 60)]
    docs += [(60, prose(3, 79), "en", "web", 0), (61, f"{prose(61, 90)} {passage}", "en", "web", 0), (62, f"{prose(62, 90)} {passage}", None, None, None)]
    docs += [(63, f"{prose(63, 80)} {leak}", "en", "web", 0), (64, None, "en", "web", 0), (65, "", "en", "web", 0)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, int(i < 40)) for i in range(60)], "doc_id long, quality int"),
        "benchmark": ([(1, leak)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, corpus):
    docs, kept = spark.read.parquet(os.path.join(corpus, "documents.parquet")), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, corpus)
        if k < 4:
            assert out.columns == docs.columns
            docs = spark.createDataFrame(out.collect(), docs.schema)
            kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, unique, clean = kept
    assert set(good) == {*range(40), 60, 61, 62, 63}
    assert set(single) == set(good) - {60}
    assert unique[61] == single[61] and unique[62].strip() == prose(62, 90)
    assert clean[63].strip() == prose(63, 80) and {k: v for k, v in clean.items() if k != 63} == {k: v for k, v in unique.items() if k != 63}
    assert {r.doc_id for r in out.collect()} == set(clean)


def test_the_whole_run(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).select("doc_id").distinct().count() == 43


def test_columns_named_like_those_of_a_step_stay(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet")).where("doc_id < 66")
    extra = "key row spans n_words hits items n_shingles component_id count kept".split()
    docs = docs.selectExpr("*", *[f"concat('{c}', doc_id) AS {c}" for c in extra])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, corpus).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus).count() > 0
