"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. Results are written to shared storage and read back,
so losing an executor recomputes at most part of one stage. The first three stages filter rows and
preserve all columns; see the operators' docstrings for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import decontamination, jobs, near_duplicates, quality
from tallyworks.llm.rows import load_corpus_table
from tallyworks.sources.workspace import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group and deduplicate repeated rows."""
    return near_duplicates.drop_near_duplicates(docs, jobs.NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return decontamination.drop_contaminated(
        docs, load_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences and return one row per document chunk."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes Parquet files to a new folder under ``output_dir``, named after the stage.
    """
    folder = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
