"""Detect license statements using prioritized regex rules.

Each text is tokenized, and a rule runs only if one of its keywords is present. A match contained in
a longer match is suppressed, such as "cc by" within "cc by nc sa". For partially overlapping or
identical spans, the rule listed first takes precedence.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from branchvoice.llm import documents
from branchvoice.llm.batches import Batches, slice_by_text_bytes, to_utf8_bytes
from branchvoice.llm.license_rules import RULES, LicenseRule

_SLICE_BYTES = 2**22
_WORD_BYTE_VALUES = set((string.ascii_letters + string.digits).encode()) | set(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTE_VALUES else ord(" ") for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    {
        "rule_no": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class RuleMatch(NamedTuple):
    """A rule match over the word offsets [`start`, `end`). Sorts by rule priority."""

    rule_no: int
    start: int
    end: int


def resolve_overlaps(matches: Sequence[RuleMatch]) -> set[RuleMatch]:
    """Drop matches contained in another match, then resolve remaining overlaps by rule priority."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule_no)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    covered, selected = bytearray(max_end), set()
    for match in sorted(outermost):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.add(match)
    return selected


class LicenseMatcher:
    """Match rules using a keyword index, compiling each pattern lazily on first use."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        self._gated = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                self._gated[keyword.encode()].append(rule_no)
        self._keywords = frozenset(self._gated)

    def hits(self, words: list[bytes]) -> list[RuleMatch]:
        candidate_rules = {
            rule_no
            for keyword in self._keywords.intersection(words)
            for rule_no in self._gated[keyword]
        }
        text = b" ".join([b"", *words, b""]) if candidate_rules else b""
        return [
            match
            for rule_no in candidate_rules
            for match in self._matches(rule_no, text)
        ]

    def _matches(self, rule_no: int, text: bytes) -> Iterator[RuleMatch]:
        if rule_no not in self._patterns:
            self._patterns[rule_no] = re.compile(
                f" (?:{self._rules[rule_no].pattern})(?= )".encode()
            )
        word_offset = byte_offset = 0
        for match in self._patterns[rule_no].finditer(text):
            word_offset += text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield RuleMatch(rule_no, word_offset, word_offset + match[0].count(b" "))


def split_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _scan_batches(
    batches: Batches, rules: Sequence[LicenseRule]
) -> Iterator[pa.RecordBatch]:
    matcher = LicenseMatcher(rules)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        matches = sorted(
            matcher.hits(words), key=lambda match: (match.start, match.rule_no)
        )
        selected = resolve_overlaps(matches)
        text_detections = [
            (
                *match,
                rules[match.rule_no].label,
                rules[match.rule_no].score,
                match not in selected,
            )
            for match in matches
        ]
        return len(words), text_detections

    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        n_words, detections = zip(*map(scan_text, to_utf8_bytes(batch["text"])))
        yield pa.record_batch(
            [batch["doc_id"], n_words, detections], schema=_RESULT_SCHEMA
        )


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Detect licenses and return doc_id, n_words, detections, labels and score for each input row.

    `detections` lists every match, ordered by start offset, with its rule_no, start, end, label,
    score and `suppressed` flag. `labels` holds the sorted distinct labels of unsuppressed matches,
    and `score` is their maximum score, or 0 if there are none. Null text is treated as empty, IDs
    may be null or duplicated, other columns are ignored, and empty input produces an empty result.
    """
    texts_df = docs_df.select(documents.doc_id(), documents.text_or_empty())
    scanned_df = texts_df.mapInArrow(
        partial(_scan_batches, rules=rules), from_arrow_schema(_RESULT_SCHEMA)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "labels": sort_array(array_distinct(unsuppressed["label"])),
            "score": coalesce(array_max(unsuppressed["score"]), lit(0.0)),
        }
    )
