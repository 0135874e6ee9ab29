"""Scan documents for licenses using prioritised pattern rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from rosterlens.llm import corpus
from rosterlens.llm.batches import with_computed_columns
from rosterlens.llm.license_rules import RULES, Rule
from rosterlens.llm.text_arrays import ASCII_NON_ALPHANUMERIC

_SEPARATORS_TO_SPACES = bytes.maketrans(
    ASCII_NON_ALPHANUMERIC, b" " * len(ASCII_NON_ALPHANUMERIC)
)
_FINDINGS = (
    "n_words bigint, detections array<struct<first_word: bigint, last_word: bigint, rule: int, "
    "label: string, priority: int, suppressed: boolean>>"
)


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning an inclusive, zero-based word range."""

    first_word: int
    last_word: int
    rule: int
    label: str | None
    priority: int
    suppressed: bool = False


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find the licenses that each text names or quotes, in one pass and without a shuffle.

    An Aho-Corasick automaton searches for all rule keywords, and only rules whose keyword occurs
    are run. A detection is suppressed by an unsuppressed one that contains it, or that overlaps it
    with a higher priority. This keeps "Lesser General Public License" from also being reported as
    the General Public License.

    Returns one row per input row with ``doc_id``, ``n_words``, all ``detections`` in text order,
    the sorted ``licenses`` of the unsuppressed ones, and their highest ``confidence`` (0 to 1).
    Null or empty texts have no detections and confidence 0. Ties are broken by rule order. Ids may
    be null, duplicate rows get identical results, texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", corpus.text_bytes())
    scanned = with_computed_columns(texts, LicenseScanner(rules).scan_all, _FINDINGS)
    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & d["label"].isNotNull()
    )
    return scanned.withColumns(
        {
            "licenses": sort_array(array_distinct(accepted["label"])),
            "confidence": coalesce(array_max(accepted["priority"]), lit(0)) / 100,
        }
    )


class LicenseScanner:
    """Applies rules to individual texts. Each task builds its automaton and regexes lazily."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self._patterns: dict[int, re.Pattern] = {}

    def scan_all(self, texts: list[bytes]) -> list[list]:
        """Return the word counts and detections for a batch of texts as two columns."""
        return [list(column) for column in zip(*map(self.scan, texts), strict=True)]

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for a text."""
        words = text.lower().translate(_SEPARATORS_TO_SPACES).split()
        normalised = f" {b' '.join(words).decode(errors='replace')} "
        candidates = (
            {ids for _, ids in self._keywords.iter(normalised)} if self.rules else ()
        )
        detections = [
            d for ids in candidates for i in ids for d in self._matches(i, normalised)
        ]
        return len(words), resolve_overlaps(detections)

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(self.rules):
            keyword = f" {rule.keyword} "
            automaton.add_word(keyword, (*automaton.get(keyword, ()), rule_id))
        automaton.make_automaton()
        return automaton

    def _matches(self, rule_id: int, normalised: str) -> Iterator[Detection]:
        rule = self.rules[rule_id]
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(f" (?:{rule.pattern})(?= )", re.ASCII)
        word_index = char_offset = 0
        for match in self._patterns[rule_id].finditer(normalised):
            word_index += normalised.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Detection(
                word_index,
                word_index + match[0].count(" ") - 1,
                rule_id,
                rule.label,
                rule.priority,
            )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Mark suppressed detections, processing them by descending priority, then longest first."""
    accepted_by_word = defaultdict(list)
    resolved = []
    for current in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.last_word, d.rule)
    ):
        span = range(current.first_word, current.last_word + 1)
        suppressed = any(
            other.priority > current.priority
            or (
                other.first_word <= current.first_word
                and current.last_word <= other.last_word
            )
            for word_index in span
            for other in accepted_by_word[word_index]
        )
        for word_index in () if suppressed else span:
            accepted_by_word[word_index].append(current)
        resolved.append(current._replace(suppressed=suppressed))
    return sorted(resolved, key=lambda d: d[:3])
