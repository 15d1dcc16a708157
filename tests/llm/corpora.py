"""Builders for small test corpora. All texts, names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from importlib import resources

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\nWORDS",
    "ÉTÉ été 𝔘nicode stays whole \x00 日本語。",
    "a b c d e a b c d e f\n\nsame\nsame\nsame \n \n \n<#*$%&|>",
]

# Names that collide with the operators' temporary columns or are awkward to reference.
CONFLICTING_COLUMNS = [
    "key",
    "Value",
    "count",
    "row",
    "_entry",
    "_KEY",
    "_salt",
    "_value",
    "_own",
    "a.b",
]

_WORDS = [
    a + b + c
    for a in "bdfklmnprst"
    for b in "aeiou"
    for c in ("l", "n", "ra", "sto", "ven")
]


def prose(seed: int, lines: int = 4, words: int = 25) -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    vocabulary = _WORDS + ["the", "of", "and", "to"] * 20
    sentences = (" ".join(rng.choices(vocabulary, k=words)) for _ in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    corrupt = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} {word} {word}",
    ][seed % 4]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed).split("\n")
    )


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    id_text_pairs = zip(ids or range(len(texts)), texts)
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with temporary or output columns, each set to its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *output_cols]]
    )


def assert_conflicting_columns_preserved(rows: list[Row]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def run_in_duckdb(query_name: str, **tables: DataFrame) -> pa.Table:
    """Run one of the package's SQL files in DuckDB against the given tables."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        sql = (
            resources.files("consort.llm").joinpath(f"sql/{query_name}.sql").read_text()
        )
        return pa.table(connection.sql(sql))
