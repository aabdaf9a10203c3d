"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = """
    doc id key row record findings node score size target copies facts plan kept n_words n_tokens n_lines document
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "no\xa0break space\x1c\x85",
    "ünï 字字 🙂\0",
    "a\x0bb\x0cc\r\nd",
]


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``count`` words from a synthetic vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_sentence(seed: int, count: int, insults: int = 0) -> str:
    """Generate a sentence of ``count`` nonsense words followed by ``insults`` synthetic insults."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["la", "mi", "so", "ren", "ta", "vo", "ne"], k=3))
        for _ in range(count)
    ]
    words += [
        rng.choice(["grumpfish", "SNARKWORM", "blorthead,"]) for _ in range(insults)
    ]
    return " ".join(words) + "."


def make_labels_df(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    """Build a labels DataFrame from ``(doc_id, toxic)`` pairs."""
    columns = {
        "doc_id": [pair[0] for pair in pairs],
        "toxic": [pair[1] for pair in pairs],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}))
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Return ``(doc_id, text)`` rows for ``texts`` plus edge-case texts, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, " ".join(random_words(999, 60))),
        (None, texts[1]),
        (None, None),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], **extra_columns: pa.Array
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with a ``place`` index and ``CLASHING_NAMES`` columns."""
    columns = {
        "place": pa.array(range(len(rows)), pa.int64()),
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        3, "place"
    )
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))


def collect_in_order(df: DataFrame, *overwritten_columns: str) -> list[Row]:
    """Collect rows sorted by ``place``. Among ``CLASHING_NAMES``, assert exactly ``overwritten_columns`` changed."""
    rows = sorted(df.collect(), key=lambda row: row.place)
    assert [row.place for row in rows] == list(range(len(rows)))
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        {name for name in CLASHING_NAMES if row[name] != "theirs"}
        == set(overwritten_columns)
        for row in rows
    )
    return rows
