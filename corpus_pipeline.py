"""Convert raw documents to training tokens: clean, deduplicate, sample and tokenize.

Each stage takes the session, the output of the previous stage, and the corpus directory. Its result
is materialized as Parquet in the shared directory, so losing an executor recomputes at most part of
one stage. All stages except the last return only the ``documents`` columns, with ``n_chars`` kept
in sync with the text. Empty input produces empty output, and texts are processed without
truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.frames import prepare_session, read_table, materialize
from strata.llm.jaccard_join import drop_near_duplicates
from strata.llm.line_dedup import remove_boilerplate_lines
from strata.llm.ngram_sets import SimilarityConfig
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.queries import load_production_ranks, sample_with_temperature

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that are not prose, and the documents that the quality rules reject.

    Null and empty texts are rejected. Nulls elsewhere and repeated rows pass through.
    """
    prepare_session(spark)
    return _apply_clean_text(apply_quality_rules(docs).filter("kept"))


def remove_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in over 2% of a source's documents. No rows are dropped.

    Null text stays null, rows with a null source form one group, and duplicates count once.
    """
    prepare_session(spark)
    return _apply_clean_text(remove_boilerplate_lines(docs, site="source"))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group.

    Null ids sort last and identical rows are kept once. Texts without words match no other text.
    """
    prepare_session(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def sample_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply temperature sampling to downweight the largest sources, languages and topics.

    A null source or language is its own group, null text has no tokens, and duplicate rows are kept
    or dropped together.
    """
    prepare_session(spark)
    return sample_with_temperature(docs).filter("sampled").select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode to the original.

    No rows are dropped, and null text is treated as empty.
    """
    prepare_session(spark)
    return bpe.encode(docs, load_production_ranks(), with_decoded=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_site_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_copy),
    ("source_mixing", sample_target_mix),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in a corpus directory and return the token table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return docs.withColumns(cleaned_columns).select(*DOCUMENT_COLUMNS)
