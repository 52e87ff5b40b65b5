"""Detect license statements in text using prioritized signature rules.

Text is tokenized into words, so case, punctuation, comment markers and line breaks are ignored. Each rule is a regular
expression over those words plus the keywords that every match must contain. A single-pass keyword prefilter selects
the rules whose keywords are all present, so most texts need no regex matching. Overlapping matches are resolved by
rule priority, then by match length.

Each text is processed in the task that reads it, so no shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from suntally.llm.arrays import lengths_to_offsets, runs, sorted_unique_pairs
from suntally.llm.frames import with_struct_fields
from suntally.llm.license_rules import (
    GRANT,
    GRANTED_CONFIDENCE,
    RULES,
    TERMS,
    Rule,
    terms_of,
)
from suntally.llm.texts import Texts, Words, text_chunks

MAX_GRANT_DISTANCE_BYTES = 120
MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "terms": pa.string(),
        "kind": pa.string(),
        "rule": pa.int32(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "license_matches": pa.list_(MATCH_TYPE)})


class RuleMatch(NamedTuple):
    """A match of the rule at index ``rule``, covering the word range ``[first, end)``."""

    first: int
    end: int
    rule: int
    priority: int


def scan_licenses(docs: DataFrame, *, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``license_matches``, ``licenses``, ``license_terms`` and ``license_score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``license_matches`` lists
    every match in position order, with its ``label``, ``terms``, ``kind``, ``rule`` index, word range
    ``[first_word, end_word)``, byte range ``[start, end)``, ``confidence``, and whether it is ``suppressed`` by another
    match. The summary columns use only unsuppressed matches: ``licenses`` holds their sorted distinct labels,
    ``license_terms`` their strictest ``TERMS`` category, and ``license_score`` their highest confidence, from 0 to 1.

    Null or empty text yields no words, no matches, null terms and a score of 0. Only the text column is read, without
    truncation, so null ids and duplicate rows get no special handling. See ``resolve_overlapping_matches`` for
    tie-breaking.
    """
    scanner = LicenseScanner(rules)

    @F.arrow_udf(from_arrow_type(SCAN_TYPE))
    def license_signatures(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(Texts.of(column[chunk])) for chunk in text_chunks(column)]
        )

    def is_accepted(match: Column) -> Column:
        return ~match["suppressed"] & match["label"].isNotNull()

    accepted = F.filter("license_matches", is_accepted)
    return with_struct_fields(
        docs, license_signatures(F.col("text").cast("string"))
    ).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(accepted["label"])),
            "license_terms": F.try_element_at(
                F.array_intersect(F.lit(list(TERMS)), accepted["terms"]), F.lit(-1)
            ),
            "license_score": F.coalesce(
                F.array_max(accepted["confidence"]), F.lit(0.0)
            ),
        }
    )


def resolve_overlapping_matches(
    hits: Sequence[RuleMatch], n_words: int
) -> set[RuleMatch]:
    """Return the unsuppressed matches, using one sweep per priority level.

    A match is suppressed if it overlaps an accepted match of higher priority or is contained in one of equal priority.
    Among matches with the same priority and word range, the earliest rule takes precedence.
    """
    accepted, covered = set(), np.zeros(n_words, bool)
    sorted_hits = sorted(
        hits, key=lambda hit: (-hit.priority, hit.first, -hit.end, hit.rule)
    )
    for _, priority_group in groupby(sorted_hits, key=lambda hit: hit.priority):
        max_end = 0
        for hit in [
            hit for hit in priority_group if not covered[hit.first : hit.end].any()
        ]:
            if hit.end > max_end:
                accepted.add(hit)
                covered[hit.first : hit.end], max_end = True, hit.end
    return accepted


class LicenseScanner:
    """Match text against precompiled license rules, indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self.grant = re.compile(rf" (?:{GRANT})\Z".encode())
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        _, words = _split_words(Texts.of(pa.array(keywords, pa.string())))
        if not all(rule.keywords for rule in rules) or (words.counts != 1).any():
            raise ValueError(
                "Every rule needs keywords, and each must be a single word"
            )
        self.keyword_hashes = pa.array(words.hashes)
        self.gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            required = [keywords.index(keyword) for keyword in rule.keywords]
            self.gated[required[0]].append((rule_id, frozenset(required)))

    def scan(self, texts: Texts) -> pa.Array:
        texts, words = _split_words(texts)
        matches = [[] for _ in range(len(texts))]
        for row, rule_ids in self._rules_to_run(words):
            span = slice(*words.offsets[row : row + 2])
            matches[row] = self._matches(
                texts,
                words.starts[span],
                words.ends[span],
                texts.offsets[row],
                rule_ids,
            )
        columns = [pa.array(words.counts), pa.array(matches, pa.list_(MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(SCAN_TYPE))

    def _rules_to_run(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(row, rule_ids)`` for rules with all keywords in the row. Hash collisions only cost an extra scan."""
        word_ids = (
            pc.index_in(words.hashes, self.keyword_hashes).fill_null(-1).to_numpy()
        )
        found = np.flatnonzero(word_ids >= 0)
        rows, keywords = sorted_unique_pairs(
            np.searchsorted(words.offsets, found, "right") - 1, word_ids[found]
        )
        for start, size in zip(*runs(rows)):
            present = set(keywords[start : start + size].tolist())
            candidates = (
                candidate
                for keyword in present
                for candidate in self.gated.get(keyword, ())
            )
            if rule_ids := [
                rule_id for rule_id, required in candidates if required <= present
            ]:
                yield rows[start], rule_ids

    def _matches(
        self,
        texts: Texts,
        starts: np.ndarray,
        ends: np.ndarray,
        offset: int,
        rule_ids: list[int],
    ) -> list:
        """Run the given rules on one text, normalized to a single space before and after each word."""
        tokens = texts.spans(starts, ends)
        line = np.insert(tokens.data, tokens.offsets, ord(" ")).tobytes()
        spaces = lengths_to_offsets(tokens.lengths + 1)
        hits = [
            RuleMatch(
                *np.searchsorted(spaces, match.span()).tolist(),
                rule_id,
                self.rules[rule_id].kind.priority,
            )
            for rule_id in rule_ids
            for match in self.patterns[rule_id].finditer(line)
        ]
        accepted = resolve_overlapping_matches(hits, len(starts))
        matches = []
        for hit in sorted(hits):
            label, kind, _, _ = self.rules[hit.rule]
            is_granted = self.grant.search(
                line,
                max(spaces[hit.first] - MAX_GRANT_DISTANCE_BYTES, 0),
                spaces[hit.first],
            )
            confidence = (
                max(kind.confidence, GRANTED_CONFIDENCE)
                if is_granted and label
                else kind.confidence
            )
            bounds = (
                hit.first,
                hit.end,
                starts[hit.first] - offset,
                ends[hit.end - 1] - offset,
            )
            matches.append(
                (
                    label,
                    terms_of(label),
                    kind.name,
                    hit.rule,
                    *bounds,
                    confidence,
                    hit not in accepted,
                )
            )
        return matches


def _split_words(texts: Texts) -> tuple[Texts, Words]:
    texts = texts.lower_ascii()
    data = texts.data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    return texts, Words.where(texts, in_word)
