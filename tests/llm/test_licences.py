"""Licence sentences in made-up documents."""

from relkit.llm.licences import SENTENCES, stated_licences


def test_licences_follow_from_sentences_in_order(spark):
    use, source = SENTENCES["bsd-use"], SENTENCES["bsd-source"]
    texts = {1: "Some text.\nReleased under the MIT License.", 2: f"{use}:\n* other\n* {source.upper()}.",
             3: f"{source}. {use}.", 4: None, 5: "", 6: "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."}
    documents = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in stated_licences(documents).collect()}
    assert got == {1: ["MIT"], 2: ["BSD"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert stated_licences(documents.limit(0)).count() == 0


def test_wrapped_texts_headers_and_short_statements(spark):
    cases = {
        "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.": ["MIT"],
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
        "following conditions are met:\n# 1. Redistributions of source code must retain the above copyright notice, this\n"
        "#    list of conditions and the following disclaimer.": ["BSD"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': ["Apache-2.0"],
        "This project is released under the MIT License": ["MIT"],
        "you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or": ["GPL-3.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": ["GPL-2.0"],
        "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
        "Licensed under AGPLv3.": ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Text available under CC BY 3.0": ["CC-BY-3.0"], "Released under CC0 1.0": ["CC0-1.0"],
        "It is not released under the MIT License.": [], "We walked under the bridge to MIT.": [],
    }
    documents = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in stated_licences(documents).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())
