"""URL filtering with allow/block rules, falling back to a character n-gram classifier when no rule matches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from airledger.llm.arrays import (
    SpanHashes,
    bounded_slices,
    from_texts,
    concat_ranges,
    combine_chunks,
)
from airledger.llm.linear import LogisticModel, SparseRows, fit_logistic

_URL_PARTS = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GRAM_LENGTHS = (3, 4, 5)
_HASH_BITS = 18
_BYTES_PER_BATCH = 2**18


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z; empty if absent."""
    host = coalesce(regexp_extract(url, _URL_PARTS, 1), lit(""))
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no host component."""
    return coalesce(regexp_extract(url, _URL_PARTS, 2), lit(""))


def _match_longest_rule(rules: Iterable[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching the ``host`` and ``path`` columns, or null.

    Ties are broken by the longer host, then by block over allow.
    """
    host = col("host")
    path = col("path")
    case_expr = when(lit(False), None)
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        case_expr = case_expr.when(
            is_match, struct(lit(rule.host + rule.path), lit(rule.verdict))
        )
    return case_expr.cast("struct<name: string, verdict: string>")


def _select_url_parts(urls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return urls.select(
        *extra_cols,
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )


def _hash_ngrams(texts: pa.Array, seed: int) -> Iterator[np.ndarray]:
    """Yield each character n-gram's row index and hash packed into one integer. Texts get start and end markers."""
    data, offsets = from_texts(
        pc.binary_join_element_wise(
            "^", combine_chunks(texts).cast(pa.string()), "$", ""
        )
    )
    char_offsets = np.union1d(np.flatnonzero(data >> 6 != 2), offsets)
    text_starts = np.searchsorted(char_offsets, offsets)
    hashes = SpanHashes(data)
    for length in _GRAM_LENGTHS:
        counts = np.maximum(np.diff(text_starts) - length + 1, 0)
        starts = concat_ranges(text_starts[:-1], counts)
        ngram_hashes = hashes.of(
            char_offsets[starts], char_offsets[starts + length], seed
        ) >> (64 - _HASH_BITS)
        yield np.repeat(
            np.arange(len(texts)), counts
        ) << _HASH_BITS | ngram_hashes.astype(np.int64)


def _features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Build n-gram presence features, L2-normalizing host and path separately so a long path cannot dominate."""
    parts = []
    for seed, texts in enumerate((hosts, paths)):
        rows, columns = np.divmod(
            np.unique(np.concatenate(list(_hash_ngrams(texts, seed)))), 1 << _HASH_BITS
        )
        parts.append((rows, columns, np.bincount(rows)[rows] ** -0.5))
    return SparseRows(*map(np.concatenate, zip(*parts)), (len(hosts), 1 << _HASH_BITS))


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path."""

    model: LogisticModel

    def block_probability(self, host: Column | str, path: Column | str) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        model = self.model

        def predict_in_chunks(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            sizes = (
                pc.binary_length(hosts).to_numpy() + pc.binary_length(paths).to_numpy()
            )
            feature_chunks = (
                _features(hosts[rows], paths[rows])
                for rows in bounded_slices(sizes, _BYTES_PER_BATCH)
            )
            return pa.array(
                np.concatenate([model.probabilities(chunk) for chunk in feature_chunks])
            )

        return arrow_udf(predict_in_chunks, "double")(host, path)


def train_url_classifier(
    labelled_urls: DataFrame, max_examples: int = 10_000, l2: float = 0.1
) -> UrlClassifier:
    """Train a classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Unlabelled rows and duplicates are dropped, then up to ``max_examples`` rows are sampled by hash.
    With no training examples, the classifier predicts 0.5 for every URL.
    """
    examples = (
        _select_url_parts(labelled_urls, col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).toArrow()
    features = _features(sample["host"], sample["path"])
    active_buckets, columns = np.unique(features.columns, return_inverse=True)
    compact_features = SparseRows(
        features.rows, columns, features.values, (len(sample), len(active_buckets))
    )
    model = fit_logistic(compact_features, sample["blocked"].to_numpy(), 0, l2)
    weights = np.zeros(features.shape[1], np.float32)
    weights[active_buckets] = model.weights
    return UrlClassifier(LogisticModel(weights, model.bias))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for pages that match a rule, for use as classifier training data."""
    labelled_urls = _select_url_parts(pages, "url").select(
        "url", (_match_longest_rule(rules)["verdict"] == "block").alias("blocked")
    )
    return labelled_urls.filter("blocked IS NOT NULL")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each input row.

    The longest matching rule sets the verdict; ``rules`` should be a short list. If none matches, ``rule`` is null
    and the URL is blocked when its probability exceeds ``threshold``. A URL that is null or has no ``://`` has an
    empty host and path. There is no shuffle, so host skew, null ids and duplicate rows need no special handling.
    """
    scored = _select_url_parts(pages, "page_id").withColumns(
        {
            "fit": _match_longest_rule(rules),
            "block_probability": classifier.block_probability("host", "path"),
        }
    )
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", predicted_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("fit.name").alias("rule"),
        verdict,
        "block_probability",
    )
