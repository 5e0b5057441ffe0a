"""License detection with prioritized signature rules.

Each text is tokenized into lowercase words. A single Aho-Corasick pass finds the rule keywords, and only rules
whose keyword is present run their regular expression. Overlapping detections are then resolved by rule precedence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.llm.arrays import rebatch_by_bytes
from staymart.llm.corpus import texts
from staymart.llm.license_rules import RULES, Rule
from staymart.llm.words import SPLIT_ON_PUNCTUATION, split_words
from staymart.operators.parallel import ensure_min_parallelism

_DETECTION_FIELDS = {
    "rule": pa.string(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "confidence": pa.float64(),
    "suppressed": pa.bool_(),
}
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(pa.struct(_DETECTION_FIELDS)),
    }
)


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``detections`` for each row, ordered by position in the text.

    Each detection holds the ``rule`` pattern, its ``label`` and ``confidence``, and the word range from ``start`` to
    ``end`` (exclusive). Detections are ranked by priority, then length, then the order of ``rules``. A detection is
    ``suppressed`` if it is contained in a previously accepted one, or overlaps an accepted one with a higher priority
    and a different label. For example, "GNU Lesser General Public License" counts only as the LGPL.

    Null or empty texts have no words or detections, and long texts are not truncated. Duplicate rows and rows with a
    null id each get their own result. Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    return ensure_min_parallelism(texts(docs_df)).mapInArrow(
        partial(_scan_batches, tuple(rules)), from_arrow_schema(_RESULT_SCHEMA)
    )


def _scan_batches(
    rules: tuple[Rule, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = _LicenseScanner(rules)
    for batch in rebatch_by_bytes(batches):
        words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
        # Latin-1 decodes one character per byte, so the words' byte offsets are also valid string indices.
        batch_text = words.data.tobytes().decode("latin-1")
        detections = []
        for start_word, end_word in pairwise(words.firsts.tolist()):
            word_offsets = words.bounds[start_word : end_word + 1]
            detections.append(
                scanner.detect(
                    " " + batch_text[word_offsets[0] : word_offsets[-1]], word_offsets
                )
            )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(words.firsts), detections], schema=_RESULT_SCHEMA
        )


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(_utf8_as_latin1(f" (?:{rule.pattern})(?= )")) for rule in rules
        ]
        self._gated = defaultdict(list)
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            self._gated[rule.keyword].append(rule_idx)
            self._keywords.add_word(_utf8_as_latin1(f" {rule.keyword}"), rule.keyword)
        self._keywords.make_automaton()

    def detect(self, text: str, word_offsets: np.ndarray) -> list[tuple]:
        """Return the detections in ``text``, which must be single-space delimited with a leading and trailing space."""
        matched_keywords = (
            {keyword for _, keyword in self._keywords.iter(text)} if self._rules else ()
        )
        matches = [
            (
                *np.searchsorted(
                    word_offsets, word_offsets[0] + np.array(match.span())
                ).tolist(),
                rule_idx,
            )
            for keyword in matched_keywords
            for rule_idx in self._gated[keyword]
            for match in self._patterns[rule_idx].finditer(text)
        ]
        accepted = self._resolve(matches)
        return [
            (
                rule.pattern,
                rule.label,
                start,
                end,
                rule.confidence,
                (start, end, rule_idx) not in accepted,
            )
            for start, end, rule_idx in sorted(matches)
            for rule in [self._rules[rule_idx]]
        ]

    def _resolve(
        self, matches: list[tuple[int, int, int]]
    ) -> set[tuple[int, int, int]]:
        """Return the ``(start, end, rule_idx)`` matches that are not suppressed by a higher-ranked match."""
        accepted = set()
        accepted_by_word = defaultdict(list)
        for match in sorted(matches, key=self._strongest_first):
            word_range = range(match[0], match[1])
            if not any(
                self._suppresses(other, match)
                for word_idx in word_range
                for other in accepted_by_word[word_idx]
            ):
                accepted.add(match)
                for word_idx in word_range:
                    accepted_by_word[word_idx].append(match)
        return accepted

    def _strongest_first(
        self, match: tuple[int, int, int]
    ) -> tuple[int, int, int, int]:
        start, end, rule_idx = match
        return -self._rules[rule_idx].priority, start - end, rule_idx, start

    def _suppresses(
        self, accepted: tuple[int, int, int], candidate: tuple[int, int, int]
    ) -> bool:
        accepted_rule = self._rules[accepted[2]]
        candidate_rule = self._rules[candidate[2]]
        is_contained = accepted[0] <= candidate[0] and candidate[1] <= accepted[1]
        return is_contained or (
            accepted_rule.priority > candidate_rule.priority
            and accepted_rule.label != candidate_rule.label
        )


def _utf8_as_latin1(text: str) -> str:
    return text.encode().decode("latin-1")
