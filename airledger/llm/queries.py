"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from airledger.llm import (
    decontamination,
    language_model,
    maxscore,
    packing,
    repeats,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from airledger.llm.tokenizing import TokenizerFile
from airledger.llm.url_filter import Rule
from airledger.runtime import create_scratch_dir, materialize_to_parquet
from airledger.sources.dataset import get_table_path

SEPARATOR_ID = 0
REJECTED_CATEGORIES = ("toxic",)
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_HELD_OUT = "crc32(cast(doc_id AS string)) % 7 <=> 2"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenizerFile:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return TokenizerFile.read(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain that predicts ``junk`` first, then ``toxic`` conditioned on it."""
    labels = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    return toxicity.train_chain(
        read(spark, data_dir, "documents"), labels, ("junk", "toxic")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining bytes."""
    deduplicated = repeats.find_repeats(read(spark, data_dir, "documents"))
    removed_bytes_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata for each page."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    records = (
        warc.read_archives(spark, archive_dir)
        .filter("record_type != 'warcinfo'")
        .selectExpr(
            "cast(headers['page-id'] AS long) AS page_id",
            "page_id AS stored_with",
            "record_type",
            "record_id",
            "refers_to",
            "cast(length(payload) AS long) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    return warc.resolve_revisits(
        materialize_to_parquet(records),
        ["payload_bytes", "payload_digest", "stored_with"],
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', stored_with, NULL) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on the rule-labeled pages."""
    pages = read(spark, data_dir, "pages")
    classifier = url_filter.train_url_classifier(
        url_filter.label_by_rules(pages, URL_RULES)
    )
    return url_filter.classify_urls(pages, URL_RULES, classifier)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on a 6/7 split; ``held_out`` flags those excluded from training."""
    documents = read(spark, data_dir, "documents")
    model = language_model.train_language_model(documents.filter(f"NOT ({_HELD_OUT})"))
    return language_model.score_documents(documents, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.scorer.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    return decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is rejected as toxic, along with the classifier chain's probabilities."""
    chain = train_toxicity_chain(spark, data_dir)
    return toxicity.score_toxicity(
        read(spark, data_dir, "documents"), chain, REJECTED_CATEGORIES
    )


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position and checksum of each piece."""
    return piece_digests(
        packing.pack(
            read(spark, data_dir, "documents"),
            load_corpus_tokenizer(spark),
            SEPARATOR_ID,
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each id divisible by 50, excluding self-matches."""
    vectors = maxscore.quantize(read(spark, data_dir, "embeddings"))
    return maxscore.top_k(
        vectors.filter("id % 50 = 0"), vectors, 5, exclude_self=True
    ).withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
