import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size, split

import corpus_pipeline
from tests.helpers import rows_of
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_TEXTS = {n: random_text(n, 3000) for n in range(1, 7)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a test corpus with quality labels and return its directory.

    The corpus has six clean documents split evenly across two sources, plus
    low-quality documents, an exact duplicate and a near-duplicate.
    """
    corpus_dir = tmp_path_factory.mktemp("corpus")
    dirty_texts = {
        7: "too short",
        8: "spam " * 99,
        9: None,
        10: CLEAN_TEXTS[1],
        11: CLEAN_TEXTS[2].upper() + " end",
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2])
        for doc_id, text in (CLEAN_TEXTS | dirty_texts).items()
    ]
    docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    docs_df.select("doc_id", lit(1).alias("quality")).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in STAGES.items():
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = stage_outputs[name] = spark.read.parquet(str(tmp_path / name))
    ids_by_stage = {
        name: sorted(doc_id for (doc_id,) in rows_of(df, "doc_id"))
        for name, df in stage_outputs.items()
    }
    assert ids_by_stage["quality_rules"] == [*CLEAN_TEXTS, 10, 11]
    assert ids_by_stage["exact_dedup"] == [*CLEAN_TEXTS, 11]
    assert ids_by_stage["simhash_near_dedup"] == [*CLEAN_TEXTS]

    mixed_df = stage_outputs["mix_sources"]
    word_counts_df = mixed_df.groupBy("source").agg(F.sum(size(split("text", " "))))
    assert rows_of(word_counts_df) == [
        ("a", round(18_000 * 5 / 7)),
        ("b", round(18_000 * 2 / 7)),
    ]
    assert mixed_df.filter("n_chars != length(text)").isEmpty()
    assert ids_by_stage["bpe_encode_decode"] == ids_by_stage["mix_sources"]
    assert rows_of(corpus_pipeline.run(spark, folder)) == rows_of(docs_df)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    docs_df = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    result_df = STAGES[name](spark, docs_df, folder)
    assert result_df.toArrow().num_rows
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert STAGES[name](spark, docs_df.limit(0), folder).isEmpty()
