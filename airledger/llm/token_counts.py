"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so corpus changes never require rescanning existing documents: an insert adds a document's
counts, a delete subtracts them, and an update subtracts the old counts and adds the new ones.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airledger.errors import ValidationError
from airledger.llm.tokenizing import TokenizerFile, encode_batches
from airledger.operators.combining import union_all
from airledger.runtime import create_small_df
from airledger.sources import files

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{measure} long" for measure in MEASURES)]
)


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``n_tokens`` and ``tokenizer_version`` for each input row.

    Null text counts as zero bytes and zero tokens. Other nulls and duplicate rows pass through unchanged.
    """
    definition = tokenizer.definition

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, tokens in encode_batches(batches, definition):
            yield from table.append_column(
                "n_tokens", pa.array(tokens.lengths())
            ).to_batches()

    texts = documents.selectExpr(
        "cast(doc_id AS long)",
        "cast(source AS string)",
        "cast(lang AS string)",
        "cast(coalesce(octet_length(text), 0) AS long) AS n_bytes",
        "make_valid_utf8(text) AS text",
    )
    counts = texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, source string, lang string, n_bytes long, n_tokens long",
    )
    return counts.withColumn("tokenizer_version", lit(tokenizer.version))


def _signed_delta(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = [
        f"{sign}L * coalesce({name}, 0) AS {name}" for name in ("n_tokens", "n_bytes")
    ]
    return counts.selectExpr(*KEYS, f"{sign}L AS n_documents", *signed_measures)


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that adds rows from ``count_tokens`` to the totals. Null counts are treated as 0."""
    return _signed_delta(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that subtracts rows from the totals. The rows must match those originally inserted."""
    return _signed_delta(counts, -1)


def update_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return a delta that replaces previously counted rows. Counts, source, language and tokenizer may all change."""
    return delete_delta(old_counts).unionByName(insert_delta(new_counts))


class _Commit(NamedTuple):
    batch_id: str
    attempt: str


class TokenRollup:
    """Token totals stored in a directory and updated through atomic, idempotent batch commits.

    Each commit writes a snapshot to its own directory and publishes it by renaming a commit marker to the next
    sequence number. A job that fails before the rename leaves the totals unchanged, and a committed batch is never
    reapplied, so ``commit`` is safe to call from a retried job or a stream's ``foreachBatch``. No directory
    listing is needed, so commits stay fast as the history grows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path.rstrip("/")

    def _note(self, version: int) -> str:
        return f"{self._folder}/commits/{version}"

    def _receipt(self, batch_id: str) -> str:
        return f"{self._folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _commit(self, version: int) -> _Commit:
        return _Commit(*json.loads(files.read_marker(self._spark, self._note(version))))

    def _commit_count(self) -> int:
        def is_uncommitted(version: int) -> bool:
            return not files.exists(self._spark, self._note(version))

        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        return bisect_left(range(upper_bound), True, key=is_uncommitted)

    def _read(self, attempt_id: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{files.escape_glob(self._folder)}/totals/{attempt_id}"
        )

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [
            self._commit(version).batch_id for version in range(self._commit_count())
        ]

    def totals(self, commits: int | None = None) -> DataFrame:
        """Return ``KEYS`` and ``MEASURES`` for each non-empty group after the given number of ``commits``.

        Defaults to the latest snapshot. Null is a valid grouping key.
        """
        commits = self._commit_count() if commits is None else commits
        return (
            self._read(self._commit(commits - 1).attempt)
            if commits
            else create_small_df(self._spark, [], _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply insert, delete and update deltas atomically. Return True if applied, or False if already committed.

        Deltas are partially aggregated before the shuffle, so a large source shuffles only one row per task. The
        whole batch is rejected if it would make a total negative or leave nonzero counts in a group with no
        documents. If another writer commits concurrently, this call fails and can be retried.
        """
        batch_id = str(batch_id)
        version = self._commit_count()
        attempt_id = uuid.uuid4().hex
        if version:
            # Each batch's idempotency marker is written by the next call, so publishing remains a single step.
            files.write_marker(
                self._spark, self._receipt(self._commit(version - 1).batch_id), ""
            )
        if files.exists(self._spark, self._receipt(batch_id)):
            return False
        aggregations = (F.sum(name).alias(name) for name in MEASURES)
        new_totals = (
            union_all([self.totals(version), *deltas]).groupBy(*KEYS).agg(*aggregations)
        )
        new_totals.filter(
            " OR ".join(f"{name} != 0" for name in MEASURES)
        ).write.parquet(f"{self._folder}/totals/{attempt_id}")
        if (
            invalid_row := self._read(attempt_id)
            .filter("n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        ):
            raise ValidationError(
                f"batch {batch_id} takes back what was never counted, leaving {invalid_row}"
            )
        staging_path = f"{self._folder}/totals/{attempt_id}/_commit"
        files.write_marker(
            self._spark, staging_path, json.dumps(_Commit(batch_id, attempt_id))
        )
        files.move(self._spark, staging_path, self._note(version))
        return True
