"""Tests for per-site boilerplate line removal, using handwritten cases and reference SQL."""

from __future__ import annotations

from strata.llm.line_dedup import extract_host, remove_boilerplate_lines
from strata.llm.queries import documents_without_boilerplate
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    run_reference_sql,
)


def test_matches_reference_sql(spark, corpus):
    expected = run_reference_sql("documents_without_boilerplate", corpus)
    assert_same_rows(documents_without_boilerplate(spark, corpus), expected)


def test_removes_line_only_on_sites_where_it_is_frequent(spark):
    pages = [
        ("https://www.A.example/1", "Menu\none\n\nHalf", "one\n\nHalf"),
        ("http://a.example:80/2", " Menu \r\ntwo\nMenu\nHalf", "two\nHalf"),
        ("https://me@a.example?3", "Menu", ""),
        ("https://a.example/4", "four\nfour\nfour", "four\nfour\nfour"),
        ("https://a.example/5", None, None),
        ("https://b.example/1", "Menu\nonly page", "Menu\nonly page"),
        (None, "Footer\nx", "x"),
        ("not a url", "Footer\ny", "y"),
    ]
    docs_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], "doc_id url text want".split()
    )
    cleaned_df = remove_boilerplate_lines(
        docs_df, extract_host("url"), max_share=0.5, min_pages=2
    )
    assert collect_by_doc_id(cleaned_df, "clean_text") == [
        expected for _, _, expected in pages
    ]
    assert collect_by_doc_id(cleaned_df, "n_lines_removed") == [1, 2, 1, 0, 0, 0, 1, 1]


def test_heavily_duplicated_page_is_not_boilerplate(spark):
    docs_df = create_docs_df(
        spark, ["A popular article."] * 50 + [f"Text {n}\nFooter" for n in range(50)]
    )
    cleaned_df = remove_boilerplate_lines(docs_df, "site")
    assert collect_by_doc_id(cleaned_df, "clean_text") == [
        "A popular article."
    ] * 50 + [f"Text {n}" for n in range(50)]
    assert cleaned_df.columns == [*docs_df.columns, "n_lines_removed"]


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(20_000))
    docs_df = create_docs_df(spark, [f"{boilerplate}\nown {n}" for n in range(5)])
    assert collect_by_doc_id(
        remove_boilerplate_lines(docs_df, "site"), "clean_text"
    ) == [f"own {n}" for n in range(5)]
