"""Builders for small test corpora, and reference implementations of steps shared by several operators.

All text is synthetic, generated from random syllables.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\xbf\u2000-\u207f\u3000-\u303f]+")
SYLLABLES = [
    onset + vowel
    for onset in "b ch d f g k l m n p r s t v".split()
    for vowel in "aeiouäé"
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row rows id order node root digest block shard bucket size target pieces piece parts leaks spans found kept "
    "copies grade severity labels score blocks count weight _key_hash _hash a.b c`d"
).split()


def tokenize_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").lower())


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with generated ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow document table from (doc_id, text) or (doc_id, text, source) rows; `lang` is null."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    records_with_length = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `make_document_table`, with extra columns to expose name collisions."""
    return with_conflicting_columns(spark.createDataFrame(make_document_table(rows)))


def read_input_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    node_ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    root = {node: node for node in node_ids}
    degree = Counter(endpoint for edge in edges for endpoint in edge)
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return {node: (root[node], degree[node]) for node in root}


def has_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
