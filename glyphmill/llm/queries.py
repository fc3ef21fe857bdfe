"""Corpus jobs that each apply one operator to the tables in a data directory, with per-row output."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm import quality_rules
from glyphmill.llm.capture_index import merge_captures
from glyphmill.llm.corpus import in_fold, read_corpus
from glyphmill.llm.decontamination import measure_contamination
from glyphmill.llm.domain_classifier import DomainClassifier, train_domain_classifier
from glyphmill.llm.language_model import score_documents, train_language_model
from glyphmill.llm.minhash import SimilarityConfig
from glyphmill.llm.mixing import fit_mixture, mixture_rates
from glyphmill.llm.near_dedup import group_near_duplicates
from glyphmill.llm.quality_classifier import (
    MAX_LABELLED,
    score_quality,
    train_line_model,
)
from glyphmill.llm.substring_dedup import remove_repeats
from glyphmill.llm.token_counts import count_tokens
from glyphmill.llm.warc import read_captures, read_crawl, write_archives
from glyphmill.sources.scratch import output_folder
from glyphmill.sources.tables import write_table

TOKENIZER_NAME = "word_bpe_49k.json"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents and flag the first of each cluster as ``kept``."""
    similarity_config = SimilarityConfig(shingle_words, min_percent)
    clusters_df = group_near_duplicates(read_corpus(spark, data_dir), similarity_config)
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules.

    The two base rules are derived from the metric columns, so the cascade runs only the others.
    """
    text = F.col("text")
    metrics_df = quality_rules.evaluate_rules(
        read_corpus(spark, data_dir), quality_rules.STYLE_RULES
    ).select(
        "doc_id",
        quality_rules.count_words(text).alias("n_words"),
        quality_rules.count_word_chars(text).alias("word_chars"),
        quality_rules.count_symbols(text).alias("n_symbols"),
        quality_rules.count_duplicate_lines(text).alias("n_dup_lines"),
        quality_rules.count_repeated_words(text).alias("n_repeat_words"),
        "rejected_by",
    )
    is_repetitive = quality_rules.is_mostly_repeated(
        F.col("n_repeat_words"), F.col("n_words")
    )
    base_failed = (F.col("n_words") < quality_rules.MIN_WORDS) | is_repetitive
    passes_rules = ~base_failed & F.col("rejected_by").isNull()
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    ).drop("rejected_by")


def domain_mixture(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    weights: Sequence[str] = (),
    source_weights: Sequence[str] = (),
    max_rate: float | None = None,
) -> DataFrame:
    """Assign each document a sampling rate to reach target token shares by source and domain.

    Weights use the format 'en=0.5'. If omitted, the observed distribution is flattened. Rates are
    uncapped unless ``max_rate`` is set. Missed targets are reported in a warning.
    """

    def parse_weights(pairs: Sequence[str]) -> dict[str, float] | None:
        return {
            name: float(weight) for name, weight in (p.rsplit("=", 1) for p in pairs)
        } or None

    docs = read_corpus(spark, data_dir)
    classifier = learn_domains(docs, read_corpus(spark, data_dir, "labels"), domain)
    mixture = fit_mixture(
        docs,
        classifier,
        parse_weights(weights),
        "source",
        parse_weights(source_weights),
        max_rate=max_rate,
    )
    return mixture_rates(mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        "domain",
        F.array_max("posterior").alias("confidence"),
        "rate",
        "copies",
    )


def learn_domains(
    docs: DataFrame, labels: DataFrame, domain: str = "lang"
) -> DomainClassifier:
    """Train a text classifier to predict the ``domain`` column, using the documents in ``labels``."""
    labelled_df = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    return train_domain_classifier(
        docs, labelled_df.select("doc_id", F.col(domain).alias("label"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched item ids."""
    contamination_df = measure_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and store their merged capture index."""
    output_dir = output_folder(spark, output, "archive")
    write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    index_df = write_table(
        merge_captures(read_captures(spark, output_dir)), f"{output_dir}/index"
    )
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "index_no",
        "capture_no",
    )


def index_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the captures of all WARC archives under ``data_dir`` into an ordered history per URL."""
    return merge_captures(read_crawl(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    counts_df = count_tokens(read_corpus(spark, data_dir), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def line_quality(
    spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score document quality with a line-level model trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_corpus(spark, data_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    model = train_line_model(docs, labels.filter(~held_out), max_labelled)
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes and summarise the result per document."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
