"""Helpers for building small test corpora. All texts are synthetic, including the corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """block bucket clique count digest hash host ids kept n_words position score
    shard size spans start templates tree_id _bits _word""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "x",
    "It's  two spaces,\n\n\nthree lines\r\nand a tab\t.  ",
    "no\xa0break   wide　 \x85 \x1c spaces",
    "Ünïcödé 日本語 📦 é İstanbul ΟΔΟΣ \x00",
    "a <|endoftext|> b<|startoftext|><|endoftext|>",
    "ab" * 3000,
]

Rows = Sequence[tuple[int | None, str | None]]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("clash")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, leaving the metadata columns null."""
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate seeded random text. Texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def with_edge_case_rows(texts: Sequence[str | None]) -> Rows:
    """Number the given and edge-case texts from 0, then add a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, ""), (None, rows[0][1])]


def get_texts_by_id(rows: Rows) -> dict[int, str]:
    """Return the max text per non-null id, treating null text as empty, as cross-row operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
