import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from branchvoice.llm.raw_files import list_files
from branchvoice.llm.token_counts import count_tokens
from tests.helpers import assert_rows

EOS_TOKEN_ID = 258
FILES = {
    "random": np.random.default_rng(0).choice([1, 2, 513, EOS_TOKEN_ID], 300).tolist(),
    "one long document": [7] * 5000 + [EOS_TOKEN_ID],
    "100% open": [7] * 70,
    "open end": [EOS_TOKEN_ID, 1, EOS_TOKEN_ID, 1, 1],
    "only ends": [EOS_TOKEN_ID] * 9,
    # A misaligned read across tokens 512 and 1 would decode as the EOS token.
    "misaligned": [512, 1, EOS_TOKEN_ID],
    "empty": [],
}


def reference_counts(filename: str, tokens: list[int]) -> list[tuple]:
    end_offsets = [
        offset for offset, token in enumerate(tokens) if token == EOS_TOKEN_ID
    ]
    end_offsets += [len(tokens)] if tokens and tokens[-1] != EOS_TOKEN_ID else []
    spans = zip([0, *(end + 1 for end in end_offsets)], end_offsets)
    return [
        (filename, i, start, end - start, end < len(tokens))
        for i, (start, end) in enumerate(spans)
    ]


def with_basename(counts_df):
    return counts_df.withColumn("path", substring_index("path", "/", -1))


@pytest.mark.parametrize(
    "dtype, block_bytes", [("<u2", 15), ("<u2", 2**20), (">i4", 64)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, as_if_huge, tmp_path, dtype, block_bytes
):
    for filename, tokens in FILES.items():
        (tmp_path / filename).write_bytes(np.array(tokens, dtype).tobytes() + b"\2")
    counts_df = count_tokens(
        list_files(spark, str(tmp_path)), EOS_TOKEN_ID, dtype, block_bytes
    )
    assert_rows(
        with_basename(counts_df),
        [row for file in FILES.items() for row in reference_counts(*file)],
    )


def test_ignores_duplicate_and_null_file_entries(spark, tmp_path):
    path = str(tmp_path / "tokens")
    np.array(FILES["open end"], "<u2").tofile(path)
    rows = [
        (path, 10, "x", 1),
        (path, 10, "y", 2),
        (None, 10, "x", 1),
        ("unknown", None, "x", 1),
    ]
    files_df = spark.createDataFrame(
        rows, "path string, length long, tokens string, block_start int"
    )
    assert_rows(
        with_basename(count_tokens(files_df, EOS_TOKEN_ID)),
        reference_counts("tokens", FILES["open end"]),
    )
    assert count_tokens(files_df.limit(0), EOS_TOKEN_ID).isEmpty()


def test_rejects_eos_token_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(list_files(spark, str(tmp_path)), 2**16)
