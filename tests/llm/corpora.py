"""Small test corpora. All texts, addresses and keys are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.crosscheck import build_query

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
}

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CLASHING_NAMES = (
    "id class group size site line page block count rank score spans kept clean_text probability "
    "sampled topic keyword identity n_tokens token_ids decoded vector language held_out col a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_sentence(seed: int, num_words: int = 80) -> str:
    """Generate a single line of random words ending in a period."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c\n"),
    make_document(4, "one"),
    make_document(5, "ONE"),
    make_document(6, "two words"),
    make_document(7, "12345 ... 678"),
    make_document(8, generate_sentence(1), lang=None),
    make_document(9, generate_sentence(1), source=None),
    make_document(None, generate_sentence(1)),
    make_document(None, generate_sentence(2)),
    make_document(None, None, None, None),
    make_document(10, generate_sentence(3)),
    make_document(10, generate_sentence(3)),
    make_document(10, generate_sentence(4)),
    make_document(
        11,
        "😀 𝒳\u00a0É\u2003é \x00 \ufeff a@b.example 😀 token = 'abcdefabcdef0123456789' 😀",
    ),
    make_document(
        12, "\n".join(generate_sentence(seed, 60) for seed in range(100, 900))
    ),
    make_document(13, "a" * 30_000 + " " + "1" * 30_000),
    make_document(-14, "same line.\n" * 200),
]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "https://example.org/", ""),
    (None, "https://example.org/a", "<p>Tom &amp; 😀"),
    (3, "https://example.org/b", "<article>" + "<p>Long text.</p>" * 20_000),
    (4, "https://example.org/c", "no markup"),
    (4, "https://example.org/c", "no markup"),
]
EDGE_CASE_EMBEDDINGS = [
    (0, [0.5, -0.25, 0.0]),
    (20, [0.0, 0.0, 0.0]),
    (40, None),
    (60, [0.5, None, 0.5]),
    (80, [float("nan"), 0.5, 0.5]),
    (-20, [-1000.0, 3.0, -0.001]),
    (1, [float("inf"), 0.5, 0.5]),
    (None, [0.5, 0.5, 0.5]),
    *((vec_id, [0.25, 0.25, -0.5]) for vec_id in range(101, 140)),
]


def write_corpus(corpus_dir: Path, documents=(), pages=(), embeddings=()) -> str:
    """Write the three corpus tables to Parquet, each with ``CLASHING_NAMES`` as extra columns."""
    for (name, schema), rows in zip(SCHEMAS.items(), (documents, pages, embeddings)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CLASHING_NAMES:
            table = table.append_column(column, pa.repeat("extra", len(rows)))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, name: str = "documents") -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def create_docs_df(
    spark: SparkSession, texts: Sequence[str | None], text_col: str = "text"
) -> DataFrame:
    """Create a DataFrame of texts indexed by ``doc_id``, with ``CLASHING_NAMES`` as extra columns."""
    ids = pa.array(range(len(texts)), pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, text_col: pa.array(texts, pa.string())})
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def collect_by_doc_id(df: DataFrame, column) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(tuple, actual.collect())) == Counter(map(tuple, expected))


def run_reference_sql(query_name: str, corpus_dir: str) -> list[tuple]:
    """Run the library's reference SQL for a query in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for table, schema in SCHEMAS.items():
            columns = ", ".join(schema.names)
            conn.execute(
                f"CREATE VIEW {table} AS SELECT {columns} FROM '{corpus_dir}/{table}.parquet'"
            )
        return conn.sql(build_query(query_name)).fetchall()
