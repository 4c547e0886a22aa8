import pytest
from llm.rows import SCHEMA, odd_documents, prose

from costflow.llm import licenses


@pytest.fixture(scope="module")
def model(spark):
    return licenses.Model(spark)


def test_notices_are_named_and_other_sentences_are_not(spark, model):
    cases = {
        "Licensed under CC BY-NC 4.0.": ["CC BY-NC"], "licensed under the apache license, version 2.0": ["Apache"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL"], "Released under the MIT License.": ["MIT"],
        "The code is released under the MIT License, see below.": ["MIT"], "All rights reserved.": ["all rights reserved"],
        "He forgot his fishing license at home.": [], "The copyright office is closed.": [], prose(3, 30): [],
    }
    docs = [(i, f"{prose(i, 20)}\n{text}\n{prose(i + 50, 20)}", None, 1) for i, text in enumerate(cases, 100)]
    rows = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame(docs + odd_documents(), SCHEMA), model).collect()}
    for i, want in enumerate(cases.values(), 100):
        assert [x.family for x in rows[i]] == want, docs[i - 100]
        assert all(x.paragraph == 1 for x in rows[i])
    assert all(rows[i] == [] for i in range(1, 9))
    assert licenses.scan(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_near_relatives_and_denials_that_are_not_learned(spark, model):
    cases = {
        "This file is part of a library that you can redistribute and/or modify under the terms of the GNU Lesser General Public License": "LGPL",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published": "AGPL",
        "These pictures are licensed under CC BY-ND 4.0, thank you.": "CC BY-ND", "The plugin is licensed under the Eclipse Public License 2.0 as well.": "EPL",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "ISC",
        "// SPDX-License-Identifier: ISC": "ISC", "You can redistribute it and/or modify it under the terms of the GNU General Public License, version 2": "GPL",
        "Our project is not licensed under the MIT License.": None, "The tool is not released under the Apache License, Version 2.0.": None,
    }
    assert not set(cases) & {text for _, text in licenses.notices()}
    df = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(cases)], SCHEMA)
    found = {r.doc_id: [x.family for x in r.licenses if x.family != licenses.UNKNOWN] for r in licenses.scan(df, model).collect()}
    assert [found[i] for i in range(len(cases))] == [[f] if f else [] for f in cases.values()]


WRAPPED = {
    "GPL": """# This program is free software: you can redistribute it and/or
# modify it under the terms of the GNU General Public License as
# published by the Free Software Foundation, either version 3 of
# the License, or (at your option) any later version.
#
import os""",
    "BSD": """ * All rights reserved.
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that the
 * following conditions are met:
 */""",
}


def test_wrapped_notices_are_named(spark, model):
    docs = [(i, f"{prose(i, 20)}\n\n{text}\n{prose(i + 50, 20)}", None, 1) for i, text in enumerate(WRAPPED.values(), 100)]
    rows = {r.doc_id: [(x.paragraph, x.family) for x in r.licenses] for r in licenses.scan(spark.createDataFrame(docs, SCHEMA), model).collect()}
    assert rows == {100: [(2, "GPL")], 101: [(2, "all rights reserved"), (3, "BSD")]}


def test_the_scan_runs_no_python(spark, model):
    plan = licenses.scan(spark.createDataFrame(odd_documents(), SCHEMA), model)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
