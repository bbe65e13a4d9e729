"""Queries that run each corpus operator on a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from branchvoice.llm import documents, license_rules, secret_rules, text_signals, warc
from branchvoice.llm.bpe import BpeCodec
from branchvoice.llm.exact_dedup import assign_duplicate_groups
from branchvoice.llm.licenses import scan_licenses
from branchvoice.llm.mixing import cyclic_weights, plan_mix
from branchvoice.llm.quality_rules import QualityFilter
from branchvoice.llm.secret_ledger import SecretLedger
from branchvoice.llm.simhash import assign_near_duplicate_groups
from branchvoice.llm.substring_dedup import remove_duplicate_substrings
from branchvoice.session import new_scratch_dir
from branchvoice.sources.tables import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"), "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 5, 2, 1 and up to three epochs."""
    plan = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credential spans per document, with counts and a digest for the three base rules."""
    ledger = SecretLedger(spark, new_scratch_dir(spark, "ledger"))
    scanned = ledger.scan(read(spark, data_dir, "documents"), ["doc_id"])
    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "at.doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    remaining_text = concat_ws(" ", documents.split_words(col("text")))
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), window=13
    ).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules certified for its language."""
    evaluated = QualityFilter().judge(
        read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *text_signals.COUNTS, "base_failed", "kept", failed_rules
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    groups = assign_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    decoded = BpeCodec.compile(docs, TOKENIZER).round_trip(docs)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop(
        "token_ids", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    groups = assign_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives and read their records back."""
    pages = read(spark, data_dir, "pages")
    captures = pages.selectExpr("page_id AS capture_id", "url", "html AS payload")
    archives = warc.write_archives(captures, new_scratch_dir(spark, "archives"))
    records = warc.resolve_revisits(warc.read_archives(archives, with_content=False))
    return records.selectExpr(
        "capture_id AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of the three base phrases."""
    base_matches = F.filter(
        "detections",
        lambda detection: detection["rule_no"] < len(license_rules.BASE_PHRASE_RULES),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )
