"""Queries that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding). Long outputs
are returned as digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, spans, top_k_search
from strata.llm.frames import read_table
from strata.llm.html_extraction import extract_main_text
from strata.llm.jaccard_join import find_near_duplicate_groups
from strata.llm.language_id import fit_language_filters, identify_language
from strata.llm.line_dedup import remove_boilerplate_lines
from strata.llm.mixing import TemperatureTarget, mix_to_targets
from strata.llm.ngram_sets import SimilarityConfig
from strata.llm.pii import find_pii
from strata.llm.pii_candidates import STRICT_PATTERNS
from strata.llm.profiles import with_profile
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.secret_scan import PATTERN_KINDS, scan_secrets

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

MIX_COLUMNS = ("source", "lang", "topic")
MIX_EXPONENT = 0.7
MIX_KEEP_SHARE = 0.6


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, corpus_dir, "documents").withColumn("held_out", held_out)
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(words=3, threshold=0.9))
    return groups.withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""
    docs = scan_secrets(read_table(spark, corpus_dir, "documents"))
    return _build_span_report(docs, "pattern_spans", PATTERN_KINDS)


def document_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's personal data, with the counts and a digest of the well-formed kinds."""
    docs = find_pii(read_table(spark, corpus_dir, "documents"))
    return _build_span_report(docs, "strict_spans", STRICT_PATTERNS)


def _build_span_report(
    docs: DataFrame, base_spans_col: str, kinds: Iterable[str]
) -> DataFrame:
    return docs.select(
        "doc_id",
        *(
            spans.count_spans(F.col(base_spans_col), kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(F.col(base_spans_col)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def sample_with_temperature(docs: DataFrame) -> DataFrame:
    """Flag a sample of 60% of tokens, downweighting the largest sources, languages and topics."""
    targets = dict.fromkeys(MIX_COLUMNS, TemperatureTarget(MIX_EXPONENT))
    return mix_to_targets(
        with_profile(docs), targets, MIX_KEEP_SHARE, identity=("doc_id", "text")
    )


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability and sampled flag from ``sample_with_temperature``."""
    mix = sample_with_temperature(read_table(spark, corpus_dir, "documents"))
    return mix.select("doc_id", *MIX_COLUMNS, "n_tokens", "probability", "sampled")


def documents_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    docs = remove_boilerplate_lines(
        read_table(spark, corpus_dir, "documents"), site="source"
    )
    return docs.selectExpr("doc_id", "source", "clean_text AS text", "n_lines_removed")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, quantised to 1/64 steps."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = top_k_search.quantise_vectors(embeddings, "vec_id", "embedding", scale=64)
    neighbours = top_k_search.search(
        top_k_search.build_index(vectors), vectors.filter("id % 20 = 0"), k=20
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def load_production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.load_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, corpus_dir, "documents")
    encoded = bpe.encode(
        docs, load_production_ranks(tokenizer_dir), packed=True, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
