"""Queries that run the corpus operators with production settings on a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, xxhash64

from liftscope.functions.sql import array
from liftscope.llm.alignment import align_tokens, score_links
from liftscope.llm.count_transducer import load_merge_rules
from liftscope.llm.licenses import scan_licenses
from liftscope.llm.packing import pack_documents
from liftscope.llm.pieces import decode_pieces, load_vocabulary, sample_pieces
from liftscope.llm.pii import find_personal_data, fit_span_classifier
from liftscope.llm.pii_labelers import PII_KINDS
from liftscope.llm.quality_classifier import fit_quality_classifier, score_quality
from liftscope.llm.quality_rules import evaluate_rules, learn_rules
from liftscope.llm.resampling import sample_documents, importance_weights
from liftscope.llm.simhash import near_duplicate_groups
from liftscope.llm.token_counts import count_tokens
from liftscope.llm.tokenizer_pair import load_tokenizer_pair
from liftscope.llm.url_filter import evaluate_url_rules
from liftscope.runtime import local_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def site_columns() -> dict[str, Column]:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}


def packing_items(docs: DataFrame) -> DataFrame:
    """Return each document's token count, source and SimHash near-duplicate cluster."""
    token_counts_df = count_tokens(docs, load_merge_rules(), keep=["text", "source"])
    clustered_df = near_duplicate_groups(token_counts_df, keep=["n_tokens", "source"])
    return clustered_df.selectExpr(
        "doc_id", "n_tokens", "source", "component_id AS cluster"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions or quotes, and the positions of its base phrase matches."""
    return scan_licenses(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(base_matches)) AS n_base",
        "BIGINT(array_min(base_matches.start)) AS first_word",
        "BIGINT(array_max(base_matches.start)) AS last_word",
        "array_join(sort_array(array_distinct(base_matches.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "array_join(transform(detections, d -> concat_ws(':', d.label, d.start, d.stop)), ',') AS detections",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block crawl verdict and the matching rule."""
    rules_df = local_table(spark, URL_RULES, "host STRING, path STRING, verdict STRING")
    return evaluate_url_rules(table(spark, data_dir, "pages"), rules_df)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that mix sources and never contain a near-duplicate pair."""
    return pack_documents(packing_items(table(spark, data_dir, "documents")))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes to the original text."""
    vocabulary = load_vocabulary()
    docs = table(spark, data_dir, "documents").withColumn("digest", xxhash64("text"))
    encoded_df = sample_pieces(docs, vocabulary, keep=["digest"])
    round_trip = xxhash64(decode_pieces("ids", vocabulary)) == col("digest")
    return encoded_df.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_pieces"),
        round_trip.alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text and site, and whether to keep it."""
    docs = table(spark, data_dir, "documents")
    return score_quality(
        docs,
        fit_quality_classifier(docs, table(spark, data_dir, "labels")),
        **site_columns(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    docs = table(spark, data_dir, "documents")

    def format_spans(spans: str) -> str:
        by_kind = array(
            f"filter({spans}, s -> s.kind = '{kind.name}')" for kind in PII_KINDS
        )
        return f"array_join(transform(flatten({by_kind}), s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    pii_df = find_personal_data(docs, fit_span_classifier(docs)).selectExpr(
        "*", "filter(spans, s -> s.base) AS base"
    )
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(base, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in PII_KINDS
            if kind.base
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and whether it passes the learned quality rules."""
    docs = table(spark, data_dir, "documents")
    evaluated_df = evaluate_rules(
        docs, learn_rules(docs, table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact SentencePiece token count and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        table(spark, data_dir, "documents"), load_merge_rules(), limit=4096
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    aligned_df = align_tokens(
        table(spark, data_dir, "documents"), load_tokenizer_pair()
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", expr("IF(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return score_links(hashed_df).select("doc_id", *count_cols, "groups_sha256")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = table(spark, data_dir, "documents")
    target = table(spark, data_dir, "benchmark")
    sampled_df = sample_documents(
        importance_weights(docs, target, max_words=1),
        percent=10,
        min_words=20,
        seed=2024,
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")
