"""License scanner tests. The notices in this file are synthetic test data and do not grant any license."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from suntally.llm.license_rules import NAME, RULES, Rule, terms_of
from suntally.llm.licenses import (
    RuleMatch,
    LicenseScanner,
    scan_licenses,
    resolve_overlapping_matches,
)
from suntally.llm.queries import license_statements
from suntally.llm.texts import Texts
from tests.llm.corpora import assert_other_columns_kept, make_documents, random_text

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2.0"],
    " * Permission is hereby granted, free of\n * charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "the GNU Lesser General Public\n# License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": ["agpl-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "Use it under the MIT License or the GPLv3.": ["gpl-3.0", "mit"],
    "Copyright (c) 2020 Nobody. All Rights Reserved.": ["copyright", "reserved"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "This file is not licensed under the GNU General Public License.": [],
    "The song is not yet in the public domain.": [],
    "Give 5 cc by mouth.": [],
    "Er kam mit Lizenz, acc by, general publication, artistic license": [],
}
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split(text: str | None) -> list[str]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [word.decode() for word in words]


def scan(*texts: str) -> list[list[dict]]:
    return (
        LicenseScanner(RULES)
        .scan(Texts.of(pa.array(texts)))
        .field("license_matches")
        .to_pylist()
    )


def test_notices_get_most_specific_label(spark):
    rows = scan_licenses(make_documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES


def test_rule_count_uniqueness_and_license_terms():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    assert {rule.label for rule in RULES if not terms_of(rule.label)} == {
        None,
        "copyright",
        "creative-commons",
    }
    labels = ["cc-by", "cc-by-sa", "cc-by-nc-sa", "mit-0", "lgpl-2.1"]
    assert list(map(terms_of, labels)) == [
        "permissive",
        "copyleft",
        "restricted",
        "public-domain",
        "weak-copyleft",
    ]


@pytest.mark.parametrize("first", range(0, len(RULES), 60))
@given(data=st.data())
@settings(deadline=None, max_examples=12, suppress_health_check=list(HealthCheck))
def test_every_pattern_match_passes_keyword_prefilter(first, data):
    rules = RULES[first : first + 60]
    patterns = (
        rule.pattern.replace(r"\S", "[a-z]").replace(r"\d", "[0-9]") for rule in rules
    )
    examples = [
        data.draw(st.from_regex(pattern, fullmatch=True)) for pattern in patterns
    ]
    for rule_index, matches in enumerate(scan(*examples), first):
        assert rule_index in [match["rule"] for match in matches], RULES[rule_index]


def test_prefiltered_scan_matches_brute_force():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices([*NOTICES, random_text(rng, 3)], k=6)) for _ in range(40)
    ]
    for text, matches in zip(texts, scan(*texts)):
        normalized = f" {' '.join(split(text))} "
        assert {
            (match["rule"], match["first_word"], match["end_word"]) for match in matches
        } == {
            (
                rule_index,
                normalized.count(" ", 0, regex_match.start()),
                normalized.count(" ", 0, regex_match.end()),
            )
            for rule_index, rule in enumerate(RULES)
            for regex_match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        }


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(1, 5), st.integers(1, 3)), max_size=12
    )
)
def test_overlap_resolution_matches_brute_force(spans):
    matches = [
        RuleMatch(start, start + length, rule, priority)
        for rule, (start, length, priority) in enumerate(spans)
    ]

    def suppresses(match: RuleMatch, other: RuleMatch) -> bool:
        if match.priority != other.priority:
            return (
                match.priority > other.priority
                and match.first < other.end
                and other.first < match.end
            )
        return (
            match.first <= other.first
            and other.end <= match.end
            and (match[:2] != other[:2] or match.rule < other.rule)
        )

    def is_retained(match: RuleMatch) -> bool:
        return not any(
            suppresses(other, match) and is_retained(other) for other in matches
        )

    assert resolve_overlapping_matches(matches, 20) == set(filter(is_retained, matches))


def test_reports_spans_confidence_and_strictest_terms(spark):
    text = "Één: Released under the MIT  License. The logo is CC BY-NC."
    (row,) = scan_licenses(make_documents(spark, [(1, text)])).collect()
    actual = [
        (text.encode()[m.start : m.end].decode(), m.confidence, m.suppressed)
        for m in row.license_matches
    ]
    assert actual == [
        ("MIT  License", 0.95, False),
        ("CC BY", 0.6, True),
        ("CC BY-NC", 0.75, False),
    ]
    assert (row.license_terms, row.license_score) == ("restricted", 0.95)


def test_edge_case_rows(spark):
    long_text = "word " * 600_000 + "all rights reserved " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (None, "cc-by"),
        (5, "GPL"),
        (5, "GPL"),
        (6, long_text),
    ]
    result = scan_licenses(make_documents(spark, rows).withColumn("licenses", F.lit(0)))
    actual = result.select(
        "doc_id", "n_words", F.size("license_matches"), "licenses", "license_score"
    ).collect()
    assert [tuple(row) for row in actual] == [
        *[
            (doc_id, n_words, 0, [], 0)
            for doc_id, n_words in ((1, 0), (2, 0), (3, 2), (4, 1))
        ],
        (None, 2, 1, ["cc-by"], 0.6),
        *[(5, 1, 1, ["gpl"], 0.3)] * 2,
        (6, 660_000, 20_000, ["reserved"], 0.6),
    ]
    assert_other_columns_kept(result)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_custom_rules(spark):
    docs = make_documents(spark, [(1, "House Terms, v7")])
    custom_rule = Rule("house", NAME, ("house",), r"house terms v\d")
    assert scan_licenses(docs, rules=[custom_rule]).first().licenses == ["house"]
    with pytest.raises(ValueError, match="single word"):
        scan_licenses(docs, rules=[custom_rule._replace(keywords=("house terms",))])


def test_query_counts_baseline_phrases_and_preserves_their_labels(spark, corpus):
    texts = dict(
        zip(
            *pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    rows = license_statements(spark, corpus).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = split(texts[row.doc_id])
        ngrams = (
            (i, " ".join(words[i : i + size]))
            for size in (2, 3)
            for i in range(len(words) - size + 1)
        )
        label_by_offset = {i: PHRASES[ngram] for i, ngram in ngrams if ngram in PHRASES}
        bounds = min(label_by_offset, default=None), max(label_by_offset, default=None)
        assert row[1:6] == (
            len(words),
            len(label_by_offset),
            *bounds,
            ",".join(sorted(set(label_by_offset.values()))),
        )
        assert set(label_by_offset.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
