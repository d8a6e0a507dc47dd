"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row number key key_id node id bucket queue weight vector cut part a.b".split()
)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "no id"),
    (None, None),
]


def create_dataframe(spark, schema: pa.Schema, rows, partitions: int = 3):
    """Create a DataFrame from `rows`, with an extra column for each conflicting name."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def extra_columns_preserved(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def random_text(
    seed, num_words: int, syllables: str = "ba de fi go ku la mé ni po ru sa tü"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def min_reachable_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each node's connected component. Nodes index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]


def row_counts(rows) -> Counter:
    return Counter(map(tuple, rows))


def run_sql(statement: str, data_dir: Path, table: str = "documents") -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return connection.sql(statement).fetchall()
