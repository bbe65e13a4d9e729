"""BPE encoding and decoding of a corpus using a precompiled lexicon of frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
transducer, which each executor fetches from the shared directory and memory-maps. Tasks look up
each batch's distinct words in it and fall back to exact BPE merging on a miss, so the lexicon
affects only encoding speed, never the output.
"""

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, log2

from branchvoice.llm import documents
from branchvoice.llm.batches import (
    Batches,
    concat_list_groups,
    map_batches,
    slice_by_text_bytes,
)
from branchvoice.llm.bpe_model import BpeModel
from branchvoice.llm.transducer import Transducer, compile_transducer
from branchvoice.session import get_shared_dir
from branchvoice.sources import files

MAX_LEXICON_WORDS = 200_000

# Together with the word limit, this bounds the lexicon's memory use on a single machine.
_MAX_LEXICON_WORD_LENGTH = 48
_COUNT_BATCH_BYTES = 2**23
# Encoding and decoding a slice of text takes about 20 times its size in memory.
_ENCODE_BATCH_BYTES = 2**21
_DECODE_BATCH_ROWS = 1024


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared directory, distribute it to executors and return its name.

    Executors added later also fetch it, so it cannot be a temporary file.
    """
    name = uuid.uuid4().hex
    path = files.qualify_path(spark, f"{get_shared_dir(spark)}/tokenizers/{name}")
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    spark.sparkContext.addFile(path)
    return name


def _load_model(name: str) -> BpeModel:
    return BpeModel(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


def _count_words(batches: Batches, model_file: str) -> Iterator[pa.RecordBatch]:
    model = _load_model(model_file)
    for batch in slice_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        words, counts = pc.value_counts(
            model.split_words(batch["text"]).flatten()
        ).flatten()
        word_counts = pa.record_batch(
            {"word": words.cast(pa.string()), "occurrences": counts}
        )
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), _MAX_LEXICON_WORD_LENGTH)
        )


def _get_top_words(counts: DataFrame, limit: int) -> list[str]:
    """Return the `limit` most frequent words.

    A histogram sets a frequency cutoff first, to avoid collecting a full top-k from each partition.
    """
    bucket = floor(8 * log2("occurrences"))
    min_bucket = total_words = 0
    for min_bucket, num_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words >= limit:
            break
    top = (
        counts.filter(bucket >= min_bucket)
        .orderBy(desc("occurrences"), "word")
        .limit(limit)
    )
    return [row.word for row in top.select("word").collect()]


def encode_texts(texts: pa.Array, model: BpeModel, lexicon: Transducer) -> pa.ListArray:
    word_lists = model.split_words(texts)
    words = word_lists.flatten().dictionary_encode()
    lexicon_ids = lexicon.look_up(words.dictionary)
    missing_indices = np.flatnonzero(
        lexicon_ids.is_null().to_numpy(zero_copy_only=False)
    )
    missing_words = words.dictionary.take(missing_indices).to_numpy(
        zero_copy_only=False
    )
    fallback_ids = model.encode_words(missing_words.tolist())
    indices = np.arange(len(lexicon_ids))
    indices[missing_indices] = len(lexicon_ids) + np.arange(len(missing_indices))
    ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
        indices[words.indices.to_numpy()]
    )
    return concat_list_groups(ids_by_word, word_lists.value_lengths().to_numpy()).cast(
        pa.list_(pa.int32())
    )


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    packed = ids.values.to_numpy().astype("<u4")
    bounds = pairwise(ids.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(packed[a:b]).hexdigest() for a, b in bounds], pa.string()
    )


def _encode_batches(
    batches: Batches, model: BpeModel, lexicon_file: str
) -> Iterator[pa.RecordBatch]:
    lexicon = Transducer(SparkFiles.get(lexicon_file))
    for batch in slice_by_text_bytes(batches, _ENCODE_BATCH_BYTES):
        ids = encode_texts(batch["text"], model, lexicon)
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})


def _encode_partition(
    batches: Batches, model_file: str, lexicon_file: str
) -> Iterator[pa.RecordBatch]:
    return _encode_batches(batches, _load_model(model_file), lexicon_file)


def _decode_partition(batches: Batches, model_file: str) -> Iterator[pa.RecordBatch]:
    model = _load_model(model_file)
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(
            _DECODE_BATCH_ROWS
        ):
            text = model.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})


def _round_trip_partition(
    batches: Batches, model_file: str, lexicon_file: str
) -> Iterator[pa.RecordBatch]:
    model = _load_model(model_file)
    for batch in _encode_batches(batches, model, lexicon_file):
        ids = batch["token_ids"]
        yield (
            batch.append_column("n_tokens", ids.value_lengths().cast(pa.int64()))
            .append_column("ids_sha256", _compute_checksums(ids))
            .append_column("text", model.decode(ids))
        )


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that matches `tokenizers` when special tokens are neither added nor skipped.

    Each method returns one row per input row, so document ids may be null or duplicated, and empty
    input yields empty output. Null text is treated as empty (no tokens). Other columns are ignored.
    """

    model_file: str
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, model_path: str, max_words: int = MAX_LEXICON_WORDS
    ) -> "BpeCodec":
        """Build a codec for arbitrary text, with up to `max_words` words of `docs` in its lexicon.

        `model_path` is the path to a tokenizer JSON file, or its name within TOKENIZER_DIR.
        """
        spark = docs.sparkSession
        model_json = Path(os.environ.get("TOKENIZER_DIR", ""), model_path).read_bytes()
        model = BpeModel(model_json.decode())
        model_file = _distribute_file(spark, model_json)
        count = partial(_count_words, model_file=model_file)
        counts = documents.materialize_and_free_shuffle(
            map_batches(
                docs.select(documents.text_or_empty()),
                count,
                "word string, occurrences long",
            )
            .groupBy("word")
            .agg(F.sum("occurrences").alias("occurrences"))
            .filter("occurrences > 1")
        )
        top_words = _get_top_words(counts, max_words)
        lexicon = dict(
            zip(map(str.encode, top_words), model.encode_words(top_words).to_pylist())
        )
        return cls(model_file, _distribute_file(spark, compile_transducer(lexicon)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode documents, returning `doc_id` and `token_ids`."""
        texts = docs.select(documents.doc_id(), documents.text_or_empty())
        schema = "doc_id long, token_ids array<int>"
        return map_batches(texts, partial(_encode_partition, **asdict(self)), schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids`, returning `doc_id` and `text`. Null and unknown ids are skipped."""
        ids = encoded.select(documents.doc_id(), "token_ids")
        decode = partial(_decode_partition, model_file=self.model_file)
        return map_batches(ids, decode, "doc_id long, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode documents in a single pass.

        Returns `doc_id`, `token_ids`, `n_tokens`, `ids_sha256` and the decoded `text`.
        The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
        """
        texts = docs.select(documents.doc_id(), documents.text_or_empty())
        schema = "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, text string"
        return map_batches(
            texts, partial(_round_trip_partition, **asdict(self)), schema
        )
