"""Tests for the similarity join and its connected components against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.llm import jaccard_join as module
from strata.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from strata.llm.linked_groups import merge_linked_groups
from strata.llm.ngram_sets import SimilarityConfig
from strata.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    generate_sentence,
    read_corpus_rows,
    split_words,
)


def _shingles(text: str | None, n: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def _similar_pairs(sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(sets), 2)
        if x and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
        if 100 * len(x & y) >= percent * (len(x) + len(y) - len(x & y))
    ]


def _components(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = [_shingles(text, n) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in _similar_pairs(sets, percent):
        old, new = labels[i], labels[j]
        labels = (
            [new if label == old else label for label in labels]
            if old != new
            else labels
        )
    min_ids: dict[int, int] = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (doc_id, len(shingles), min_ids.get(label))
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    ]


def _generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate distinct texts from a small vocabulary, mostly as minor edits of earlier ones."""
    rng = random.Random(seed)
    texts: list[list[str]] = []
    for _ in range(count):
        is_new = not texts or rng.random() < 0.1
        words = (
            rng.choices("abcdef", k=rng.randint(1, 70))
            if is_new
            else list(rng.choice(texts))
        )
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            "abcdefgh", k=rng.randint(0, 2)
        )
        texts.append(words)
    return list(dict.fromkeys(" ".join(words) for words in texts))


def test_corpus_components_match_brute_force(spark, corpus):
    expected = _components(
        [row[:2] for row in read_corpus_rows(corpus)], n=3, percent=90
    )
    assert_same_rows(near_duplicate_components(spark, corpus), expected)


@pytest.mark.parametrize(("n", "percent"), [(2, 50), (5, 80)])
def test_finds_each_similar_pair_exactly_once(spark, monkeypatch, n, percent):
    monkeypatch.setattr(module, "_TILE", 8)
    texts = _generate_near_duplicates(n, 600)
    edges_df, members_df = jaccard_join(
        create_docs_df(spark, texts), SimilarityConfig(n, percent / 100)
    )
    id_by_class = {row["class"]: row.id for row in members_df.collect()}
    actual = sorted(
        (*sorted([id_by_class[edge.a], id_by_class[edge.b]]), edge.jaccard)
        for edge in edges_df.collect()
    )
    sets = [_shingles(text, n) for text in texts]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in _similar_pairs(sets, percent)
    ]
    assert len(expected) > 100
    assert actual == expected


def test_groups_are_exact_when_leader_comparisons_miss_edges(spark, monkeypatch):
    monkeypatch.setattr(module, "_CROWD", 4)
    texts = _generate_near_duplicates(7, 400)
    groups_df = find_near_duplicate_groups(
        create_docs_df(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert_same_rows(groups_df, _components(list(enumerate(texts)), n=3, percent=85))


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    compared_pairs = []
    original_verify = module._verified

    def verify_spy(pairs_df, *args):
        compared_pairs.extend(pairs_df.select("a", "b").collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(module, "_verified", verify_spy)
    words = generate_sentence(1, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(900)
    ]
    groups_df = find_near_duplicate_groups(
        create_docs_df(spark, texts + [texts[0]] * 900)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 10 * len(texts)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    at_threshold = ["a b c d e", "a b c d"]
    below_threshold = ["p q r s", "p q r"]
    docs_df = create_docs_df(
        spark, [*at_threshold, *below_threshold, None, "", "", "X y", "x\nY", "É", "é"]
    )
    null_id_df = docs_df.filter("doc_id IN (0, 9)").withColumn(
        "doc_id", docs_df.doc_id + None
    )
    input_df = docs_df.union(docs_df.filter("doc_id IN (0, 2)")).union(null_id_df)
    deduplicated_df = drop_near_duplicates(input_df, SimilarityConfig(1, 0.8))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "doc_id") == [0, 2, 3, 4, 5, 6, 7, 9, 10]


def test_merges_long_edge_chains_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 400})
    shuffled_df = spark.range(1_000).filter("id <> 500").orderBy(F.hash("id"))
    merges_df = merge_linked_groups(
        shuffled_df.selectExpr("binary(string(id))", "binary(string(id + 1))")
    )
    assert sorted(
        row["count"] for row in merges_df.groupBy("merged").count().collect()
    ) == [500, 501]
