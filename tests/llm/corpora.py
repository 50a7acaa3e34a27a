"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "key",
    "_KEY",
    "_lane",
    "_source",
    "row",
    "size",
    "score",
    "fingerprint",
    "a.b",
    "odd `name",
)


def random_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeiouéñbcdfghklmnprst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with random ones."""
    return " ".join(
        random_text((positions, i), 1) + "x" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, blank and very long texts; null, extreme and duplicate ids; duplicate rows; unusual characters.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (None, None),
        (None, random_text("no id", 70)),
        (4, random_text("no id", 70)),
        (5, random_text("twice", 60)),
        (5, random_text("twice", 60)),
        (5, random_text("same id", 60)),
        (6, "Word"),
        (7, "nul\x00 İstanbul STRASSE ß 漢字　  😀  x\x1c\x85 it's <|endoftext|> a\\"),
        (8, random_text("long", 120_000)),
        (9, "a" * 20_000),
        (10, "echo " * 3000),
        (-(2**63), random_text("lowest", 3)),
        (2**63 - 1, random_text("highest", 55)),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs.coalesce(num_partitions).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_subset_and_count(filtered_df: DataFrame, docs: DataFrame) -> Counter:
    """Assert that ``filtered_df`` is a subset of ``docs`` with the same schema, and count its (doc_id, text) pairs."""
    rows = to_multiset(filtered_df)
    assert filtered_df.dtypes == docs.dtypes and rows <= to_multiset(docs)
    return Counter(row[:2] for row in rows.elements())
