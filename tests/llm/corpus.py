"""Synthetic documents and tables for testing the corpus operators."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "toxic": pa.int32()},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ra ri ro".split(),
    "mü": "mül sch berg heit ung zw öl pf ach lich".split(),
    "жи": "жи вот ско ра ень ый пре дом ли ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "X\x00y",
    "É é İ K",
    "a\xa0b\u2003c",
    "\U0001f333 " * 9,
    "1 2",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket count digest end group keys kind length offset owner piece place
    rank row row_id score shard size slot spans start term word words _hash _salt""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def tokenize_words(text: str | None, char_class: str) -> list[str]:
    return re.findall(
        f"{char_class}+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition ``(doc_id, text)`` DataFrame with extra, conflicting columns."""
    return with_clashing_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(spark.createDataFrame(list(rows), schema).toArrow())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    placeholder = F.create_map(F.lit("unrelated"), F.lit(1))
    return df.withColumns(
        {
            name: placeholder
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to Parquet, empty if not in ``rows``. Short rows are padded with nulls."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_column_by_id(tables_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
