"""Exact similarity join on word n-grams (based on Xiao, Wang, Lin and Yu, WWW 2008).

Identical texts are first deduplicated into one class. Classes are joined only on their prefix
n-grams (rarest first), and length, positional and suffix filters prune most pairs within the join.
Each remaining candidate is verified once against both sets. N-grams are compared by a 56-bit hash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import materialize, make_temp_column_name
from strata.llm.linked_groups import merge_linked_groups
from strata.llm.ngram_sets import (
    SIGNATURE_WORDS,
    SimilarityConfig,
    hash_text,
    build_ngram_sets,
)
from strata.operators.joins import broadcast_if_small, lacking_key, lookup
from strata.operators.layout import MEBIBYTE

BLOCK_BYTES = 8 * MEBIBYTE

# Each n-gram's postings are compared in tiles with roughly this many postings per side.
_TILE = 1024
# An n-gram is a hot key if it has more than this many postings outside its largest group.
_CROWD = 128
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(SIGNATURE_WORDS)]


class JoinResult(NamedTuple):
    """The ``links`` between similar classes ``a`` and ``b``, and the ``members`` of each class."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> JoinResult:
    """Return each similar pair of distinct texts once, with its ``jaccard`` similarity.

    ``members`` gives each row's ``id`` and ``class``; rows in a class have the same text. The
    threshold is inclusive, and texts are never truncated. A task uses roughly twenty times
    ``block_bytes`` of memory; larger blocks make n-gram counting cheaper.

    Near duplicates produce quadratically many links. ``find_near_duplicate_groups`` avoids most.
    """
    members, sets = _build_members_and_sets(docs, similarity, key, text, block_bytes)
    postings = _build_postings(sets)
    pairs = _generate_candidate_pairs(_with_posting_stats(postings), similarity)
    return JoinResult(_verified(pairs, sets, similarity), members.select("id", "class"))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Groups are exactly the connected components of ``jaccard_join``. A text without words is its own
    component. Duplicate ids remain separate rows. Rows with null ids are linked as usual but never
    label a component, so ``component_id`` is null only if all ids in the component are null.
    """
    assignments = _assign_groups(docs, similarity, key, text, block_bytes)
    min_ids = assignments.groupBy("group").agg(F.min("id").alias("least_id"))
    return lookup(assignments, min_ids, "group").select(
        "id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least_id"))
        .otherwise(F.col("id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the full row with the minimum id in each group from ``find_near_duplicate_groups``.

    Null ids sort last, and one copy of identical rows is kept. Texts without words are all kept.
    ``docs`` is read several times, so it should be persisted or cheap to compute.
    """
    assignments = _assign_groups(docs, similarity, key, text, block_bytes).filter(
        "size > 0"
    )
    canonical_class = F.min(F.struct(F.isnull("id"), "id", "class"))["class"]
    groups = assignments.groupBy("group").agg(
        canonical_class.alias("winner"), F.count("*").alias("rows")
    )
    class_col = make_temp_column_name()
    is_canonical_col = make_temp_column_name()
    rank_col = make_temp_column_name()
    duplicate_classes = materialize(
        lookup(assignments.select("class", "group").distinct(), groups, "group")
        .filter("rows > 1")
        .select(
            F.col("class").alias(class_col),
            (F.col("class") == F.col("winner")).alias(is_canonical_col),
        )
    )

    flagged_docs = lookup(
        docs.withColumn(class_col, hash_text(text)),
        broadcast_if_small(duplicate_classes),
        class_col,
    )
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    dedup_window = Window.partitionBy(class_col).orderBy(
        F.col(key).asc_nulls_last(), rank_col
    )
    # Spark keeps only each task's first row per class before shuffling for this window.
    canonical_docs = (
        flagged_docs.filter(F.col(is_canonical_col))
        .withColumn(rank_col, row_hash)
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
    )
    return (
        flagged_docs.filter(F.isnull(is_canonical_col))
        .union(canonical_docs.drop(rank_col))
        .drop(class_col, is_canonical_col)
    )


def _build_members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and class, and each class's n-gram set."""
    members = materialize(
        docs.select(
            F.col(key).alias("id"),
            hash_text(text).alias("class"),
            F.octet_length(text).alias("bytes"),
        )
    )
    text_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(text_bytes / block_bytes), 4 * parallelism)
    return members, materialize(build_ngram_sets(docs, text, similarity, num_blocks))


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str, block_bytes: int
) -> DataFrame:
    """Return each row's ``id``, ``class``, set ``size`` and ``group`` (a representative class)."""
    members, sets = _build_members_and_sets(docs, similarity, key, text, block_bytes)
    classes = sets.selectExpr("class", "size", "class AS group")
    for merges in _find_merges(sets, similarity):
        classes = _apply_merges(classes, merges)
    return materialize(lookup(members.select("id", "class"), classes, "class"))


def _find_merges(sets: DataFrame, similarity: SimilarityConfig) -> list[DataFrame]:
    """Return mappings from ``group`` to ``merged`` group, to be applied in order.

    Classes already in the same group need no comparison. Each n-gram's postings are therefore first
    compared with two pivots, which clusters any number of near duplicates in linear time. This
    repeats while it keeps shrinking hot n-grams. The remaining cross-group pairs are compared last.
    """
    merges: list[DataFrame] = []
    checked_pairs: list[DataFrame] = []

    def verify_and_merge(pairs: DataFrame) -> None:
        for previous_pairs in checked_pairs:
            pairs = lacking_key(pairs, previous_pairs.select("a", "b"))
        checked_pairs.append(materialize(pairs))
        links = materialize(
            _verified(checked_pairs[-1], sets, similarity).select("group_a", "group_b")
        )
        merges.append(merge_linked_groups(links))

    postings = _build_postings(sets).withColumn("is_stray", F.lit(True))
    hot_count = math.inf
    while True:
        postings_with_pivots = lookup(postings, _select_pivots(postings), "ngram")
        verify_and_merge(_generate_pivot_pairs(postings_with_pivots, similarity))
        is_resolved = F.isnull("leaders") | F.array_contains(
            "leaders.class", F.col("class")
        )
        remaining = postings_with_pivots.filter(~is_resolved).select(
            *_build_postings(sets).columns
        )
        postings = _with_posting_stats(
            materialize(_apply_merges(remaining, merges[-1]))
        )
        prev_hot_count = hot_count
        hot_count = postings.filter(f"is_stray AND strays > {_CROWD}").count()
        if not 0 < hot_count < 0.75 * prev_hot_count:
            break
    verify_and_merge(_generate_candidate_pairs(postings, similarity))
    return merges


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined_df = lookup(df, merges, "group")
    return joined_df.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one row per class and shared prefix n-gram, with the remaining ``suffix`` length."""
    prefix = F.expr(f"slice(shared, 1, size(signatures) DIV {SIGNATURE_WORDS})")

    def build_posting(ngram: Column, i: Column) -> Column:
        signature_words = (
            F.col("signatures")[i * SIGNATURE_WORDS + j].alias(name)
            for j, name in enumerate(_SIGNATURE_COLUMNS)
        )
        return F.struct(
            ngram.alias("ngram"),
            (F.size("shared") - i).alias("suffix"),
            *signature_words,
        )

    return sets.select(
        "class",
        F.col("class").alias("group"),
        "size",
        F.inline(F.transform(prefix, build_posting)),
    )


def _posting_struct() -> Column:
    return F.struct("class", "group", "size", "suffix", *_SIGNATURE_COLUMNS)


def _select_pivots(postings: DataFrame) -> DataFrame:
    """Select up to two ``is_stray`` postings as pivots for each n-gram with multiple postings.

    The first has the fewest rarer n-grams, as is typical of an original among its edited copies.
    The second is effectively random, so it is likely to belong to the largest cluster.
    """
    is_eligible = F.col("is_stray")
    most_central = F.min(
        F.when(
            is_eligible,
            F.struct(F.col("size") - F.col("suffix"), _posting_struct().alias("entry")),
        )
    )
    pivots = F.array_distinct(
        F.array(most_central["entry"], F.min(F.when(is_eligible, _posting_struct())))
    )
    ngram_pivots = postings.groupBy("ngram").agg(
        pivots.alias("leaders"), F.count("*").alias("postings")
    )
    return ngram_pivots.filter("postings > 1").drop("postings")


def _generate_pivot_pairs(
    postings_with_pivots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    posting_pairs = postings_with_pivots.select(
        _posting_struct().alias("x"), F.explode("leaders").alias("y")
    )
    return _deduplicate_pairs(posting_pairs.filter(_is_candidate_pair(similarity)))


def _with_posting_stats(postings: DataFrame) -> DataFrame:
    """Keep postings whose n-gram occurs in multiple groups, and add its ``postings`` count.

    ``is_stray`` flags postings outside the n-gram's largest group, and ``strays`` counts them.
    """
    ngram_stats = (
        postings.groupBy("ngram", "group")
        .count()
        .groupBy("ngram")
        .agg(
            F.sum("count").alias("postings"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .selectExpr(
            "ngram",
            "postings",
            "postings - largest.count AS strays",
            "largest.group AS main",
        )
        .filter("strays > 0")
    )
    joined_df = lookup(postings, ngram_stats, "ngram").filter("strays > 0")
    return materialize(
        joined_df.withColumn("is_stray", F.col("group") != F.col("main")).drop("main")
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-group pairs that share a prefix n-gram and pass the filters."""

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.ceil(F.col(count_col) / _TILE))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / _TILE) - 1))

    minority_postings = postings.filter("is_stray").select(
        "ngram",
        assign_salt("strays").alias("row"),
        explode_salts("postings").alias("column"),
        _posting_struct().alias("x"),
    )
    all_postings = postings.select(
        "ngram",
        explode_salts("strays").alias("row"),
        assign_salt("postings").alias("column"),
        _posting_struct().alias("y"),
        "is_stray",
    )
    posting_pairs = minority_postings.join(
        all_postings, ["ngram", "row", "column"]
    ).filter("NOT is_stray OR x.class < y.class")
    return _deduplicate_pairs(posting_pairs.filter(_is_candidate_pair(similarity)))


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check whether postings ``x`` and ``y`` are in different groups and could meet the threshold.

    The bounds assume this is their first common n-gram, so a true match passes at least there.
    """
    x, y = F.col("x"), F.col("y")
    # Each differing parity bit in the signatures implies an n-gram found in only one suffix.
    hamming_distance = sum(
        F.bit_count(x[word].bitwiseXOR(y[word])) for word in _SIGNATURE_COLUMNS
    )
    overlap_by_length = F.least(x["size"], y["size"])
    overlap_by_position = F.least(x["suffix"], y["suffix"])
    overlap_by_suffix = F.shiftright(x["suffix"] + y["suffix"] - hamming_distance, 1)
    is_candidate = x["group"] != y["group"]
    for max_overlap in (overlap_by_length, overlap_by_position, overlap_by_suffix):
        is_candidate &= _meets_threshold(max_overlap, x["size"] + y["size"], similarity)
    return is_candidate


def _meets_threshold(
    overlap: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    numerator, denominator = similarity.ratio
    overlap = overlap.cast("long")
    return overlap * denominator >= (total_size - overlap) * numerator


def _deduplicate_pairs(posting_pairs: DataFrame) -> DataFrame:
    first = F.least("x", "y")
    second = F.greatest("x", "y")
    return posting_pairs.select(
        first["class"].alias("a"),
        second["class"].alias("b"),
        first["group"].alias("group_a"),
        second["group"].alias("group_b"),
        (F.col("x.size") + F.col("y.size")).alias("both_sizes"),
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``jaccard`` similarity."""
    shared = sets.filter("size(shared) > 0").select("class", "shared")
    pairs = lookup(
        lookup(pairs, shared.toDF("a", "of_a"), "a"), shared.toDF("b", "of_b"), "b"
    )
    overlap = F.explode(F.array(F.size(F.array_intersect("of_a", "of_b"))))
    return (
        pairs.withColumn("overlap", overlap)
        .filter(_meets_threshold(F.col("overlap"), F.col("both_sizes"), similarity))
        .selectExpr(
            "a",
            "b",
            "group_a",
            "group_b",
            "overlap / (both_sizes - overlap) AS jaccard",
        )
    )
