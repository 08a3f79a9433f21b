"""Small synthetic corpora and reference implementations of steps shared by several operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "ends with a space ",
    "starts right after it",
    "two  spaces \n mixed\t\tand\r\nbreaks  ",
    "it's we'll they'd 'quoted' 12,345.67",
    "no\u00a0break \u2003em \u3000wide \u0085next \u00a0",
    "İstanbul STRAßE e\u0301 ǅ",
    "日本語のテキスト、スペースなし。 한국어 العربية",
    "😀 👩\u200d👩\u200d👧 \U0001d518",
    "nul\x00byte \x1c\x1d \x7f",
    "12345 !!! ???",
]

# Column names used by the operators, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "blob bucket cell class_id component count digest findings group hash ids kept kept_0 key n_links "
    "n_tokens n_words node part path row score signature spans start vector weight _salt"
).split()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that may collide with an operator's own."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def random_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo en ar"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, **options: str) -> str:
    return " ".join(random_words(rng, n_words, **options))


def load_sample_texts(data_dir: Path) -> dict[int, str]:
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return {doc["doc_id"]: doc["text"] for doc in docs}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    neighbours: dict[int, set[int]] = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for root in sorted(neighbours):
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier))
                - component_ids.keys()
            )
    return {node: (component_ids[node], len(neighbours[node])) for node in neighbours}
