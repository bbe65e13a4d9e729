"""Turn raw documents into training tokens: filter, deduplicate (exact and near), mix and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables, and
processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Every stage treats null text as empty, accepts null or duplicate ids, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from branchvoice.llm.bpe import BpeCodec
from branchvoice.llm.documents import materialize_and_free_shuffle
from branchvoice.llm.exact_dedup import drop_exact_duplicates
from branchvoice.llm.mixing import cyclic_weights, mix_sources
from branchvoice.llm.quality_rules import QualityFilter
from branchvoice.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read
from branchvoice.llm.simhash import drop_near_copies
from branchvoice.sources.tables import repartition_small_scan


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules certified on `labels`.

    Duplicate rows are either all kept or all dropped.
    """
    return QualityFilter().apply(
        repartition_small_scan(docs, "doc_id"), read(spark, sf_dir, "labels")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked if their SimHashes over 3-word shingles are within Hamming distance 3.
    """
    return drop_near_copies(
        repartition_small_scan(docs, "doc_id"), shingle_words=3, max_distance=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id."""
    mixed_df = mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and SHA-256 digests of the ids and decoded text."""
    docs = repartition_small_scan(docs, "doc_id")
    decoded_df = BpeCodec.compile(docs, TOKENIZER).round_trip(docs)
    decoded_sha256 = sha2("text", 256).alias("decoded_sha256")
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("bpe_encode_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
