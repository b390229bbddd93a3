"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Each operator defines its own handling of nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airledger.llm import decontamination, packing, queries, repeats, simhash, toxicity
from airledger.runtime import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on ``sf_dir``'s labelled data. Null text counts as empty."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_chain(spark, sf_dir), queries.REJECTED_CATEGORIES
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes found in an earlier document and recompute ``n_chars``. Keeps all rows."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token IDs.

    A null or empty text yields a single separator token.
    """
    return queries.piece_digests(
        packing.pack(docs, queries.load_corpus_tokenizer(spark), queries.SEPARATOR_ID),
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
