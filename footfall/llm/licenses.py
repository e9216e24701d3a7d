"""License detection using ordered signature rules.

Rules are prefiltered by intersecting their keywords with a text's words, so most texts skip regex
matching entirely. Overlapping detections are resolved by priority and containment. The scan runs
in a single pass without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.license_rules import RULES, Priority, Rule
from footfall.llm.tasks import Columns, map_column
from footfall.llm.text import utf8

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_DETECTION_SCHEMA = "STRUCT<label: STRING, start: BIGINT, end: BIGINT, priority: INT, suppressed: BOOLEAN>"


class Detection(NamedTuple):
    """A rule match spanning the word offsets ``[start, end)``."""

    label: str
    start: int
    end: int
    priority: int
    suppressed: bool = False


class LicenseScanner:
    """Applies license rules to one text at a time."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        self._gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections, sorted by start offset."""
        words = text.translate(_NORMALISATION_TABLE).split()
        rule_ids = {
            i for word in self._keywords.intersection(words) for i in self._gated[word]
        }
        return len(words), (
            _resolve_overlaps(self._detect(words, sorted(rule_ids))) if rule_ids else []
        )

    def _detect(
        self, words: Sequence[bytes], rule_ids: Sequence[int]
    ) -> list[Detection]:
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        detections = []
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            if rule_id not in self._patterns:
                self._patterns[rule_id] = re.compile(
                    f" (?:{rule.pattern})(?= )".encode()
                )
            for match in self._patterns[rule_id].finditer(padded_text):
                start, end = space_offsets.searchsorted(match.span()).tolist()
                detections.append(Detection(rule.label, start, end, int(rule.priority)))
        return detections


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    A detection is suppressed if it overlaps a retained detection of higher priority, or is
    contained in one of equal priority; ties go to the earlier rule. ``labels`` holds the sorted
    labels of the retained detections and all generic phrases. ``score`` is the highest priority,
    scaled to [0, 1]. Null or empty text yields no words, no labels and a score of 0. Duplicate
    rows are preserved.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(rules))

    def scan(texts: pa.Array) -> Columns:
        n_words, detections = zip(*map(broadcast_scanner.value.scan, texts.to_pylist()))
        return {"n_words": n_words, "detections": detections}

    result = map_column(
        utf8("text"), scan, f"n_words BIGINT, detections ARRAY<{_DETECTION_SCHEMA}>"
    )
    reported = F.filter(
        "found.detections",
        lambda hit: ~hit.suppressed | (hit.priority == Priority.PHRASE.value),
    )
    return docs.select("doc_id", result.alias("found")).select(
        "doc_id",
        "found.*",
        F.sort_array(F.array_distinct(reported["label"])).alias("labels"),
        (F.coalesce(F.array_max("found.detections.priority"), F.lit(0)) / 100).alias(
            "score"
        ),
    )


def _resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    retained_by_offset = defaultdict(list)
    resolved = []
    for hit in sorted(detections, key=lambda hit: (-hit.priority, hit.start - hit.end)):
        word_offsets = range(hit.start, hit.end)
        suppressed = any(
            other.priority > hit.priority
            or (other.start <= hit.start and hit.end <= other.end)
            for offset in word_offsets
            for other in retained_by_offset[offset]
        )
        if not suppressed:
            for offset in word_offsets:
                retained_by_offset[offset].append(hit)
        resolved.append(hit._replace(suppressed=suppressed))
    return sorted(resolved, key=lambda hit: hit.start)
