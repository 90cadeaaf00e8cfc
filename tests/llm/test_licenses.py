"""Test template markup and license scanning. The copyright holders and notices are fictional."""

import random
import re

import pytest

from tabreg.llm.license_templates import Template
from tabreg.llm.licenses import format_labels, scan_licenses
from tests.llm.corpora import assert_rows_equal, make_documents

MIT = """Copyright (c) 2031 Ada Example and friends

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""

LABELLED = {
    MIT: "mit",
    MIT.replace("Software", "Font Files").replace("Copyright", ""): "mit",
    MIT.replace("free of charge", "for a fee"): "",
    MIT.replace("merge, ", ""): "",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "under the terms of the GNU Lesser General Public Licence version 2.1": "lgpl-2.1",
    "CC BY-SA 4.0 / Creative Commons Attribution-NonCommercial 3.0": "cc-by-nc,cc-by-sa",
    "ALL RIGHTS\nRESERVED; not under the MIT license": "all-rights-reserved,mit",
    "filler " * 50_000 + "cc by nc": "cc-by-nc",
    "under the mit licenses, thunder the mit license, cc by ncé": "",
    "a text that ends in all rights": "",
    "reserved is how the next one begins": "",
    "": "",
    None: "",
}


def test_labels_only_texts_with_required_wording(spark):
    scanned_df = scan_licenses(make_documents(spark, enumerate(LABELLED)).coalesce(1))
    assert_rows_equal(
        scanned_df.select("text", format_labels(scanned_df.matches)), LABELLED.items()
    )


def test_match_reports_span_and_fixed_word_ratio(spark):
    text = "Hello. Copyright 2031 Example Ltd. All rights reserved. Bye"
    (match,) = scan_licenses(make_documents(spark, [(1, text)])).first().matches
    assert tuple(match) == ("all-rights-reserved", "reservation", 1, 7, 4 / 7)


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [b] c", "a b? c"),
        ("a <any:3> b b", "a .{1,3} bb"),
        ("[a <x:2>] (b c | c [a [a]]) d", "(a .{1,2})? (bc | c (aa?)?) d"),
        ("(a | b b) [<x:1>] [c | d] a", "(a | bb) .? [cd]? a"),
    ],
)
def test_template_automaton_matches_equivalent_regex(spark, markup, pattern):
    rng = random.Random(1)
    reference_regex = re.compile(pattern, re.VERBOSE)
    texts = [" ".join(rng.choices("abcdz", k=rng.randrange(12))) for _ in range(600)]
    scanned_df = scan_licenses(
        make_documents(spark, enumerate(texts)), [Template("l", "t", markup)]
    )
    for row in scanned_df.collect():
        letters = row.text.replace(" ", "")
        assert bool(row.matches) == bool(reference_regex.search(letters))
        for match in row.matches:
            assert reference_regex.fullmatch(letters[match.first_word :][: match.words])


@pytest.mark.parametrize(
    "markup", ["", "[a]", "<x:2> a", "a (b", "a b]", "a (b]", "a <x>"]
)
def test_rejects_invalid_markup(odd_docs, markup):
    with pytest.raises(ValueError, match="template 'faulty'"):
        scan_licenses(odd_docs, [Template("label", "faulty", markup)])
