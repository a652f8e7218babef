"""Small test corpora. All text, including malformed and edge-case text, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from millwatch.session import create_local_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node root group count offset size position start end spans row original key lot ids digest "
    "score kept payload content n_removed n_words slice rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Padded\ttext \n",
    "no break spaces\x1cor\x85these",
    "1234 !!! ...",
    "İSTANBUL ΟΔΟΣ straße é ́x 漢字かな 🙂👩‍🔧",
    "nul\x00byte <|endoftext|> it's they'll've",
]

ALPHABETS = {"aa": "aeklmnst", "bb": "iourpdgb", "cc": "äöüszchw"}


def generate_words(
    seed: object, count: int, alphabet: str = ALPHABETS["aa"]
) -> list[str]:
    """Generate words in a synthetic language with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    ranks = (int(3000 ** rng.random()) for _ in range(count))
    return [
        "".join(alphabet[int(digit)] for digit in f"{rank + 8:o}") for rank in ranks
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition DataFrame from texts or tuples that begin with ID and text."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in tuples], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions in operators, and split into three partitions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).repartition(
        3
    )


def collect_by_id(data: DataFrame | pa.Table) -> dict:
    """Map each row's first value, which must be unique, to a tuple of its remaining values."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows_by_id = {
        key: tuple(rest) for key, *rest in map(dict.values, table.to_pylist())
    }
    assert len(rows_by_id) == len(table)
    return rows_by_id


def find_component_roots(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
