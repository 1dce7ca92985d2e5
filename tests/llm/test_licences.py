import random

import pytest

from roadlake.llm.licences import find_licences, train

# Notices that are no copies of the known ones, and sentences that only sound like them.
NOTICES = {
    "mit": "Copyright 2021 The Authors. Released under the MIT License.",
    "gpl": "This work is licensed under the GNU General Public License, version 2.",
    "apache-2.0": "The code is licensed under the Apache License, Version 2.0",
    "cc-by-nc": "Pictures licensed under CC BY-NC 4.0.",
    "cc-by": "Pictures licensed under CC BY 4.0.",
}
WRAPPED = {
    "gpl": """\
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    "lgpl": """\
// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version.""",
    "bsd": """\
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:""",
    "mit": "Permission is hereby\ngranted, free of\ncharge, to any\n\nperson obtaining\na copy of this\nsoftware and\nassociated\ndocumentation files",
}
DUAL = {
    "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": {"apache-2.0", "mit"},
    "Licensed under the Apache License, Version 2.0\n// <LICENSE-APACHE> or the MIT license, at your option.": {"apache-2.0", "mit"},
    "SPDX-License-Identifier: MPL-2.0 OR LGPL-2.1-only": {"mpl-2.0", "lgpl"},
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": {"lgpl"},
    "Licensed under CC BY-SA 4.0.": {"cc-by-sa"},
}
OTHERS = ["He lost his driving license at MIT.", "The public waited for the general.", "Version 2 was released.", "!!!", ""]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    vocabulary = ["the", "of", "and", "to", "is", "by", *(f"{a}{b}" for a in "bcdfg" for b in ("ala", "emo", "iri"))]
    rows = [("\n".join(" ".join(rng.choices(vocabulary, k=25)) for _ in range(4)),) for _ in range(300)]
    return train(spark.createDataFrame(rows, "text string"))


def test_finds_the_family_of_unseen_notices_only(spark, model):
    rows = [(f"balairi emo the\n{text}\nand so on", family) for family, text in NOTICES.items()]
    rows += [(f"bala\n{text}", None) for text in OTHERS] + [(None, None), ("", None), ("bala the emo " * 40_000, None)]
    rows += [("\n".join(NOTICES.values()), "all")]
    found = find_licences(spark.createDataFrame(rows, "text string, licences string"), model).collect()
    for (_, family), row in zip(rows, found, strict=True):
        names = [n.family for n in row.licences]
        assert names == ([] if family is None else list(NOTICES) if family == "all" else [family])
        assert all(n.paragraph == 1 for n in row.licences) or family == "all"


def test_finds_notices_wrapped_over_lines_once(spark, model):
    rows = [(f"bala the emo\n\n{text}\n\nbala", family) for family, text in WRAPPED.items()]
    rows += [(f"{text[: len(text) // 3]}", None) for text in WRAPPED.values()]  # no notice goes on in the next text
    rows += [(text[len(text) // 3 :][: len(text) // 3], None) for text in WRAPPED.values()]
    found = find_licences(spark.createDataFrame(rows, "text string, family string").coalesce(1), model).collect()
    for row in found:
        assert [(n.family, n.paragraph) for n in row.licences] == ([(row.family, 2)] if row.family else [])


def test_finds_every_licence_that_a_notice_offers(spark, model):
    found = find_licences(spark.createDataFrame([(text,) for text in DUAL], "text string"), model).collect()
    assert [sorted(n.family for n in row.licences) for row in found] == [sorted(families) for families in DUAL.values()]


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], "text string")
    assert find_licences(empty, model).count() == 0
    assert find_licences(spark.createDataFrame([(NOTICES["mit"],)], "text string"), train(empty)).first().licences
