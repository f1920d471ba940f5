"""Synthetic test data helpers and pure-Python reference implementations of several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = """key row node count size rank times id ids token payload words window position part
    score n_words licenses lang_pred kept document digest original turns origin""".split()

_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that have conflicting names."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWERCASE_TABLE)
    )


def compute_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (id, degree, minimum component id, is root) per row, given row-index edges."""
    parents = list(range(len(ids)))
    degrees = [0] * len(ids)

    def find_root(row: int) -> int:
        while parents[row] != row:
            row = parents[row]
        return row

    for edge in edges:
        for row in edge:
            degrees[row] += 1
        root, child = sorted(
            map(find_root, edge), key=lambda row: (ids[row] is None, ids[row] or 0, row)
        )
        parents[child] = root
    return [
        (ids[row], degrees[row], ids[find_root(row)], find_root(row) == row)
        for row in range(len(ids))
    ]
