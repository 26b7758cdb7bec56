"""Queries that run each operator on a corpus directory with production parameters and return per-row summaries.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, ...). Large outputs are reported as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe, packing, quality_classifier, quality_rules, secret_scan
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tallyhouse.llm.vocabulary import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus.rstrip('/')}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id reachable via matches within Hamming distance 3."""
    groups = find_near_duplicates(read_table(spark, corpus))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, corpus),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeats of 200 bytes or more and return per-document removal counts and the remaining text's digest."""
    return remove_repeats(read_table(spark, corpus)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, corpus)
    results = quality_rules.apply_rules(
        docs, quality_rules.learn_rules(docs, _read_quality_labels(spark, corpus))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def url_verdicts(
    spark: SparkSession, corpus: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to a model fit on the labelled URLs."""
    return classify_urls(
        read_table(spark, corpus, "pages"), URL_RULES, fit_url_model(labelled_urls)
    )


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the one to keep from its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, corpus))


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the counts and digest of each document's pattern matches, and all its secrets as ``kind:start:end``."""
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, corpus)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def fit_quality_model(
    spark: SparkSession, corpus: str
) -> quality_classifier.NeighbourModel:
    """Fit the quality classifier on the corpus labels, holding out one third for evaluation."""
    train_labels = _read_quality_labels(spark, corpus).filter(~_is_held_out())
    return quality_classifier.fit_classifier(read_table(spark, corpus), train_labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scores = quality_classifier.score_quality(
        read_table(spark, corpus), fit_quality_model(spark, corpus)
    )
    predicted = (col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each chunk's training sequence and offset, with the CRC-32 of its token ids."""
    chunks = packing.split_into_chunks(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers), END_OF_DOCUMENT
    )
    return packing.pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_sequences(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents in the corpus."""
    return packing_plan(read_table(spark, corpus), tokenizers)


def token_round_trips(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, corpus),
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers),
    ).select(
        "doc_id",
        bpe.id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_quality_labels(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
