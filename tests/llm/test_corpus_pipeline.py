"""Test that each pipeline stage applies its filter and clean documents are packed in full."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import DOCS, generate_text

# The benchmark item and low-quality documents are synthetic.
BENCHMARK_ITEM = generate_text(99, 30)
CLEAN = [
    (1, generate_text(1, 200)),
    (2, generate_text(2, 20_000)),
    (None, generate_text(3, 50)),
]
LOW_QUALITY = [(10, None), (11, ""), (12, "spam " * 100)]
DUPLICATES = [CLEAN[0], (20, CLEAN[0][1]), (21, CLEAN[0][1] + " plus two")]
CONTAMINATED = [(30, f"{generate_text(4, 100)} {BENCHMARK_ITEM}")]


def write_tables(folder, docs_df, table):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table("item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(
    spark, cluttered, table, encode, tmp_path
):
    docs_df = cluttered(CLEAN + LOW_QUALITY + DUPLICATES + CONTAMINATED)
    write_tables(tmp_path, docs_df, table)
    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    expected_by_stage = [CLEAN + DUPLICATES + CONTAMINATED, CLEAN + CONTAMINATED, CLEAN]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == docs_df.dtypes
        assert Counter(
            map(tuple, stage_df.select("doc_id", "text").collect())
        ) == Counter(expected)
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(encode(text)) + 1 for doc_id, text in CLEAN}


def test_no_documents(spark, table, tmp_path):
    write_tables(tmp_path, table(DOCS), table)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
