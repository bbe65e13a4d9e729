"""Incrementally scan all file versions for secrets, using only DataFrame operations.

Each distinct text is a blob, addressed by its SHA-256 and scanned once. The ledger is an
append-only Parquet directory. Each row records which rule versions ran on a blob and what they
found. Rows are self-contained, so partial or duplicate appends are harmless. The ledger stores
match offsets, never the secrets themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from branchvoice.llm import documents
from branchvoice.llm.documents import materialize_and_free_shuffle
from branchvoice.llm.secret_rules import RULES, SecretRule
from branchvoice.operators.joins import prefilter_by_keys, salted_join
from branchvoice.sources import files

_LEDGER_SCHEMA = "blob binary, scanned array<string>, found array<struct<rule: string, start: long, end: long>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _blob_digest() -> Column:
    return unhex(sha2(documents.text_or_empty(), 256)).alias("blob")


class SecretLedger:
    """A directory of secret scan results, read and updated using the current rules."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("A scan needs a rule.")
        self._spark = spark
        self._folder = folder
        self._rules = list(dict.fromkeys(rules))
        self._versions = array(*(lit(rule.version) for rule in self._rules))

    def entries(self) -> DataFrame:
        if not files.exists(self._spark, self._folder):
            null_entry = lit(None).cast(f"struct<{_LEDGER_SCHEMA}>")
            return self._spark.range(0).select(inline(array(null_entry))).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(self, file_versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Update the ledger and return the `findings` for each row's `text`.

        `keys` are the columns that locate a text, such as path and commit. They are returned in the
        `at` struct, so they may be null, duplicated, or have any name; other columns are ignored.
        Each finding has a kind, start and exclusive end in code points. Findings are sorted by
        start, then rule order. Null text is treated as empty and has no findings. Empty input gives
        an empty result.
        """
        locations = materialize_and_free_shuffle(
            file_versions.select(struct(*keys).alias("at"), _blob_digest())
        )
        self._record_unseen(
            file_versions.select(_blob_digest(), documents.text_or_empty()), locations
        )
        joined = salted_join(locations, self._findings(), ["blob"], "left")
        findings = coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings")
        return joined.select("at", "blob", findings)

    def _record_unseen(self, texts: DataFrame, locations: DataFrame) -> None:
        """Scan each distinct blob with the rule versions not yet recorded for it in the ledger."""
        entries = self.entries()
        seen = entries.groupBy("blob").agg(
            flatten(collect_set("scanned")).alias("seen")
        )
        missing_versions = coalesce(
            array_except(self._versions, "seen"), self._versions
        )
        pending = locations.select("blob").distinct().join(seen, "blob", "left")
        pending = materialize_and_free_shuffle(
            pending.select("blob", missing_versions.alias("scanned")).filter(
                "size(scanned) > 0"
            )
        )
        if pending.isEmpty():
            return
        if not entries.isEmpty():
            texts = prefilter_by_keys(texts, pending, ["blob"])
        blobs_to_scan = texts.dropDuplicates(["blob"]).join(pending, "blob")
        self._search(blobs_to_scan).write.mode("append").parquet(self._folder)

    def _search(self, blobs: DataFrame) -> DataFrame:
        """Find rule matches and their offsets in each blob.

        End offsets are a running total of gap and match lengths, which needs no extra shuffle.
        """
        matches = flatten(array_compact(array(*map(_matches, self._rules))))
        exploded = blobs.select(
            "blob", "scanned", posexplode_outer(matches).alias("no", "match")
        )
        end = F.sum("match.advance").over(
            Window.partitionBy("blob", "match.rule").orderBy("no")
        )
        start = (col("end") - col("match.length")).alias("start")
        finding = when(col("match.counts"), struct("match.rule", start, "end"))
        with_offsets = exploded.withColumn("end", end)
        return with_offsets.groupBy("blob", "scanned").agg(
            collect_list(finding).alias("found")
        )

    def _findings(self) -> DataFrame:
        """Return the current rules' findings per blob, omitting blobs that have none."""
        kinds = array(*(lit(rule.kind) for rule in self._rules))
        rule_no = array_position(self._versions, col("rule")).alias("rule_no")

        def to_finding(match: Column) -> Column:
            return struct(kinds[match["rule_no"] - 1], match["start"], match["end"])

        sorted_matches = sort_array(collect_set(struct("start", rule_no, "end")))
        current_matches = (
            self.entries().select("blob", inline("found")).filter(rule_no > 0)
        )
        return current_matches.groupBy("blob").agg(
            transform(sorted_matches, to_finding).cast(_FINDINGS_TYPE).alias("findings")
        )


def _matches(rule: SecretRule) -> Column:
    """Return a rule's matches, or null if there are none or the rule need not run on this blob.

    Spark SQL has no function that returns all match offsets, so they are derived from the gaps left
    by splitting on the pattern.
    """
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match(segment: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    should_scan = array_contains("scanned", rule.version) & text.contains(rule.marker)
    return when(should_scan & text.rlike(rule.pattern), transform(segments, to_match))
