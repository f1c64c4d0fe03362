"""Jobs that run each operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    packing,
    quality,
    token_shards,
    url_filter,
    warc,
)
from tallyworks.llm.rows import load_corpus_table
from tallyworks.sources.tables import create_literal_table
from tallyworks.sources.workspace import resolve_output_folder

SHARD_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 1024
NEAR_DUPLICATES = near_duplicates.SimilarityConfig(shingle_words=4, min_percent=80)
FOLDS, HELD_OUT_FOLD = 7, 2

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Advertising, adult, gambling and spam domains, blocked when no URL rule applies.
BLOCKED_DOMAINS = [
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
]


def shard_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write document token ids to seekable shards, then read them back and compute checksums."""
    output_path = resolve_output_folder(spark, "token_shards", output_dir)
    docs = load_corpus_table(spark, data_dir, "documents")
    token_shards.write_token_shards(docs, output_path, SHARD_END_ID, tokenizer_path)
    shards_df = token_shards.read_token_shards(spark, output_path)
    return shards_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl policy and domain blocklist."""
    rules_df = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    blocklist_df = create_literal_table(spark, zip(BLOCKED_DOMAINS), "host string")
    return url_filter.classify_urls(
        load_corpus_table(spark, data_dir, "pages"), rules_df, blocklist_df
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and results for the two base rules and the cascade."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(
        load_corpus_table(spark, data_dir, "documents"), report=metric_cols
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < quality.MIN_WORDS) | is_repetitive
    return quality_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = load_corpus_table(spark, data_dir, "pages")
    token_probs = main_text.estimate_token_probabilities(
        main_text.label_by_markup(pages)
    )
    return main_text.extract_main_text(pages, token_probs)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag each group's lowest id as kept."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, NEAR_DUPLICATES)


def build_packing_layout(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    pieces_df = packing.pack_documents(
        docs, SEQUENCE_TOKENS, SEQUENCE_END_ID, tokenizer_path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences with little padding."""
    return build_packing_layout(
        load_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )


def train_and_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on all but the held-out fold, and score every document.

    Rows with a null ``doc_id`` belong to no fold, so they are never held out.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a hash of the matched item ids."""
    docs, benchmark_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the verified records."""
    output_path = resolve_output_folder(spark, "archives", output_dir)
    warc.write_warc(load_corpus_table(spark, data_dir, "pages"), output_path)
    records_df = warc.read_warc(spark, output_path)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
