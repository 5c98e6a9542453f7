"""Remove boilerplate: lines that appear on too large a share of a site's pages.

Only hashes are shuffled to count the lines, and every count is partially aggregated within each
task, so neither a very large site nor a line that appears on every page causes skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import WORD_PATTERN, let, make_struct, sorted_contains
from strata.llm.frames import materialize, with_struct_fields, make_temp_column_name
from strata.operators.joins import broadcast_if_small, lookup

MAX_SHARE = 0.02
MIN_PAGES = 5


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return F.nullif(host, F.lit(""))


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Return each boilerplate line's ``site`` and ``line`` hashes, ``pages`` count and ``share``.

    A line is boilerplate if it appears on more than ``max_share`` of the site's pages and on at
    least ``min_pages``, since any line has a large share on a tiny site. Identical pages within a
    site are deduplicated first, so a heavily duplicated article is not removed as boilerplate.
    """
    lines_with_words = F.filter(
        F.split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    pages = (
        docs.filter(F.col(text_col).isNotNull())
        .select(
            F.xxhash64(site).alias("site"),
            F.xxhash64(text_col).alias("page"),
            F.array_distinct(F.transform(lines_with_words, _hash_line)).alias("lines"),
        )
        .distinct()
    )
    # Append a null sentinel line to every page; its count is the site's total page count.
    line_counts = materialize(
        pages.select(
            "site", F.explode(F.array_append("lines", F.lit(None))).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_totals = line_counts.filter("line IS NULL").selectExpr(
        "site", "pages AS site_pages"
    )
    return (
        lookup(line_counts.filter("line IS NOT NULL"), site_totals, "site")
        .selectExpr("site", "line", "pages", "pages / site_pages AS share")
        .filter(F.col("share") > max_share)
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``clean_text`` and ``n_lines_removed``, dropping lines from ``find_boilerplate_lines``.

    ``site`` is a column such as a source name or ``extract_host("url")``; rows where it is null are
    treated as one site. Lines are trimmed for comparison and counted once per page. Blank lines and
    lines exactly at ``max_share`` are kept. A null text stays null and does not count as a page,
    while an empty text counts as a page with no lines. Texts are never truncated.

    A site has at most (mean lines per page) / ``max_share`` boilerplate lines. If the per-site
    lists are small enough in total, they are broadcast and the texts are not shuffled.
    """
    join_key = make_temp_column_name()
    hashes_col = make_temp_column_name()
    site_boilerplate = (
        find_boilerplate_lines(docs, site, max_share, min_pages, text_col)
        .groupBy(F.col("site").alias(join_key))
        .agg(F.sort_array(F.collect_list("line")).alias(hashes_col))
    )
    joined_df = lookup(
        docs.withColumn(join_key, F.xxhash64(site)),
        broadcast_if_small(materialize(site_boilerplate)),
        join_key,
    )

    def is_content(line: Column) -> Column:
        return ~let(
            _hash_line(line), lambda line: sorted_contains(F.col(hashes_col), line)
        )

    def clean_lines(lines: Column) -> Column:
        return let(
            F.filter(lines, is_content),
            lambda content: make_struct(
                clean_text=F.array_join(content, "\n"),
                n_lines_removed=F.coalesce(
                    F.size(lines) - F.size(content), F.lit(0)
                ).cast("long"),
            ),
        )

    return with_struct_fields(
        joined_df, let(F.split(text_col, "\n"), clean_lines)
    ).drop(join_key, hashes_col)


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.regexp_extract(line, r"(?s)\S(?:.*\S)?", 0))
