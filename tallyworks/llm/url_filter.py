"""Classify URLs against allow/block rules and a domain blocklist using a Bloom filter cascade.

Each URL expands to a few candidate keys: the rules and blocklist domains that would match it. The
cascade's universe is the set of all keys in the corpus, so lookups are exact, and pages are never
shuffled or joined with the lists.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import literal_array
from tallyworks.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallyworks.llm.bloom import MAX_CASCADE_BYTES, build_cascades
from tallyworks.sources.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HASHES_PER_KEY = 2
# Each key has a five-letter kind prefix: the rule's verdict, or _LISTED for a blocklist domain.
_KIND_PREFIX_LENGTH = 5
_LISTED = "named"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_hash_columns(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(salt), key) for salt in range(_HASHES_PER_KEY)]


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.select(_build_hash_columns(F.col("key"))).toDF("low", "high")


def _build_rule_entries(
    rules: DataFrame, blocked_domains: DataFrame | None
) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & path.rlike("^(/|$)")
        & ~host.contains("/")
    )
    rule_error = F.raise_error(
        F.format_string("unusable rule: %s %s%s", "verdict", host, path)
    )
    entries = rules.filter("host <> ''").select(
        F.when(is_valid, F.col("verdict")).otherwise(rule_error).alias("kind"),
        host.alias("host"),
        path.alias("path"),
    )
    if blocked_domains is not None:
        blocklist_df = blocked_domains.filter("host <> ''")
        entries = entries.union(blocklist_df.select(F.lit(_LISTED), host, F.lit("")))
    return materialize(entries)


def _keys_by_precedence(entries: DataFrame) -> Column:
    """Build a URL's candidate keys, highest precedence first.

    Keys are generated only for the host label counts and path lengths present in ``entries``.
    """
    # Safe to collect: at most one row per label count and path length, regardless of list size.
    shapes = entries.selectExpr(
        f"kind = '{_LISTED}' AS listed",
        r"size(split(host, '\\.')) AS labels",
        "len(path) AS chars",
    ).distinct()
    shapes = shapes.collect()
    rule_shapes = [shape for shape in shapes if not shape.listed]

    def get_host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    def build_ranked_rule(n_labels: Column, path_length: Column) -> Column:
        rule = F.concat(get_host_suffix(n_labels), F.left("path", path_length))
        return F.struct(
            F.length(rule), F.length(get_host_suffix(n_labels)), rule.alias("rule")
        )

    def build_verdict_keys(rule: Column) -> Column:
        return F.array(F.concat(F.lit("block"), rule), F.concat(F.lit("allow"), rule))

    candidates = F.zip_with(
        literal_array((shape.labels for shape in rule_shapes), "int"),
        literal_array((shape.chars for shape in rule_shapes), "int"),
        build_ranked_rule,
    )
    rules = F.array_distinct(F.sort_array(candidates, asc=False)["rule"])
    domain_keys = F.transform(
        literal_array((shape.labels for shape in shapes if shape.listed), "int"),
        lambda n_labels: F.concat(F.lit(_LISTED), get_host_suffix(n_labels)),
    )
    return F.concat(F.flatten(F.transform(rules, build_verdict_keys)), domain_keys)


def _first_listed_key_index(spark: SparkSession, cascade: Broadcast) -> Column:
    """Return the index of the first of a row's ``keys`` found in the cascade, or null."""

    def probe_cascade(hashes: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            hashes.value_lengths().to_numpy() // _HASHES_PER_KEY
        )
        keys = hashes.flatten().to_numpy().reshape(-1, _HASHES_PER_KEY).T
        hits = np.flatnonzero(cascade.value.contains(keys))
        rows, first_idx = np.unique(
            offsets_to_parent_indices(offsets)[hits], return_index=True
        )
        key_indices = np.full(len(hashes), -1, np.int32)
        key_indices[rows] = hits[first_idx] - offsets[rows]
        return pa.array(key_indices, mask=key_indices < 0)

    hashes = F.flatten(
        F.transform("keys", lambda key: F.array(_build_hash_columns(key)))
    )
    return make_arrow_udf(spark, probe_cascade, "int")(hashes)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match takes precedence;
    ties go to the longer host, then to block. If no rule matches, ``rule`` is null, and the page is
    blocked if it falls under a ``host`` in ``blocked_domains`` and allowed otherwise. The cascade
    uses a few bytes per rule or domain. Above ``max_cascade_bytes`` it is split into shards that
    are broadcast one at a time, which gives the same verdicts at the cost of two extra passes over
    the URLs per shard.

    The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.
    A null URL, or one without ``://``, has an empty host and path and is allowed. A rule without a
    host matches nothing, one without a path matches every path, and one with an invalid verdict
    fails the job. Null and duplicate ids pass through, empty input returns no rows, and other
    columns are ignored.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    entries = _build_rule_entries(rules, blocked_domains)
    keys = _keys_by_precedence(entries)
    urls_df = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None).cast("int").alias("place"),
    ).withColumn("keys", keys)

    # At this rate, the first level yields about as many false positives as it has entries.
    error_rate = min((entries.count() + 1) / (pages.count() + 1), 0.5)
    entry_hashes = _hash_keys(
        entries.select(F.concat("kind", "host", "path").alias("key"))
    )
    universe = _hash_keys(urls_df.select(F.explode("keys").alias("key")))
    for cascade in build_cascades(
        entry_hashes, universe, error_rate, max_cascade_bytes
    ):
        cascade_bc = spark.sparkContext.broadcast(cascade)
        urls_df = urls_df.withColumn(
            "place", F.least("place", _first_listed_key_index(spark, cascade_bc))
        )
        if cascade.shards > 1:
            # Materialize the results so executors can free this shard before loading the next.
            urls_df = materialize(urls_df.drop("keys")).withColumn("keys", keys)
            cascade_bc.destroy()

    matched_key = F.get("keys", "place")
    kind_expr = f"left(winner, {_KIND_PREFIX_LENGTH})"
    return urls_df.withColumn("winner", matched_key).selectExpr(
        "page_id",
        "host",
        "path",
        f"if({kind_expr} = '{_LISTED}', NULL, substr(winner, {_KIND_PREFIX_LENGTH + 1})) AS rule",
        f"if({kind_expr} <> 'allow', 'block', 'allow') AS verdict",
    )
