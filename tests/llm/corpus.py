"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from airledger.runtime import create_small_df
from tests.support import get_sample_data_dir

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "shard",
    "row",
    "key",
    "fingerprint",
    "group",
    "text_hash",
    "component_id",
    "spans",
    "kept",
    "matches",
    "p",
    "score",
    "count",
    "token",
    "length",
    "start",
    "n_tokens",
    "host",
    "path",
    "digest",
    "labels",
    "_salt",
    "a.b",
)


def words(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a string of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "ÉTÉ\u00a0 à\u2003 \n ß 日本語 🙂🙂 \x00\x1c <|endoftext|> it's  \n\n"),
    (905, words(905, 40)),
    (905, words(905, 40)),
    (906, words(906, 40)),
    (906, words(907, 40)),
    (None, words(908, 40)),
    (None, None),
    (-7, words(909, 40)),
    (2**62, words(910, 70_000)),
    (911, "x" * 100_000),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from (ID, text) rows, adding partly null labels and ``CONFLICTING_COLUMNS``."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.select(
        "*",
        expr("nullif(concat('l', pmod(doc_id, 3)), 'l0') AS lang"),
        expr("nullif(concat('s', pmod(doc_id, 4)), 's1') AS source"),
        expr("cast(length(text) AS long) AS n_chars"),
        *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS),
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a generated sample table as row tuples."""
    table = pq.read_table(f"{get_sample_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
