"""Toxicity scoring with a classifier chain: one linear model per category, using earlier probabilities as features.

Models are overconfident on their own training data. To avoid target leakage, later links are trained on
out-of-fold probabilities, with each row held out from both feature selection and fitting. This keeps them from
overweighting the predictions of earlier links.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    make_valid_utf8,
    xxhash64,
)

from airledger.llm.arrays import (
    SpanHashes,
    from_lists,
    from_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
    combine_chunks,
)
from airledger.llm.linear import LogisticModel, SparseRows, fit_logistic
from airledger.llm.shards import select_id_and_text, rebatch_by_bytes, text_slices
from airledger.runtime import checkpoint, run_concurrently, materialize_to_parquet

# Word prefixes of these byte lengths serve as stems, matching inflected forms absent from the training data.
_STEM_BYTES = range(4, 13)
# A repeated term adds a feature if it occurs at least once per N words, to distinguish frequent use from a mention.
_ONE_IN = (400, 100)
_STYLE_FEATURES = 3
_TERM_BITS = 48
_BYTES_AT_ONCE = 2**19
# Minimum G-test statistic for a candidate term (the critical value at p = 0.001).
_MIN_EVIDENCE = 10.83

_IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_IS_CAPITAL = np.array([65 <= byte <= 90 for byte in range(256)])
_IS_SYMBOL = ~_IN_WORD & (np.arange(256) > 32)


class _Words:
    """Lowercased alphanumeric words extracted from a batch of texts."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
        )
        data, text_offsets = from_texts(
            pc.binary_join_element_wise(normalized, " ", "")
        )
        self._starts, self._ends = (
            np.flatnonzero(np.diff(_IN_WORD[data], prepend=False)).reshape(-1, 2).T
        )
        self._spans = SpanHashes(data)
        self._hashes = self._spans.of(self._starts, self._ends)
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self._rows = offsets_to_row_indices(self.offsets)

    def stammers(self) -> np.ndarray:
        """Return a mask of words that repeat the previous word in the same text."""
        return np.append(
            False,
            (self._hashes[1:] == self._hashes[:-1])
            & (self._rows[1:] == self._rows[:-1]),
        )

    def terms(self) -> pa.Array:
        """Return the hashes of each text's distinct words, stems and high-frequency terms."""
        rows, hashes = [self._rows], [self._hashes]
        for size in _STEM_BYTES:
            eligible = np.flatnonzero(self._ends - self._starts >= size)
            rows.append(self._rows[eligible])
            hashes.append(
                self._spans.of(
                    self._starts[eligible], self._starts[eligible] + size, seed=size
                )
            )
        # Pack the row index into the high bits and the term into the low bits to count all texts' terms in one sort.
        terms = (np.concatenate(hashes) >> (64 - _TERM_BITS)).view(np.int64)
        keys = np.sort(np.concatenate(rows) << _TERM_BITS | terms)
        bounds = run_offsets(keys)
        keys, counts = keys[bounds[:-1]], np.diff(bounds)

        repeated_keys = keys[counts > 1]
        words_per_occurrence = (
            np.diff(self.offsets)[repeated_keys >> _TERM_BITS] / counts[counts > 1]
        )
        frequent_keys = [
            repeated_keys[words_per_occurrence <= threshold] ^ threshold
            for threshold in _ONE_IN
        ]
        keys = np.sort(np.concatenate([keys, *frequent_keys]), kind="stable")
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << _TERM_BITS)
        return to_lists(keys & ((1 << _TERM_BITS) - 1), offsets)


def _flagged_fractions(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _extract_features(texts: pa.Array) -> pa.StructArray:
    """Extract each text's ``terms`` and ``style`` (ratios of uppercase letters, symbols and consecutive word repeats)."""
    texts = texts.cast(pa.string()).fill_null("")
    words, (data, offsets) = _Words(texts), from_texts(texts)
    style = np.column_stack(
        [
            _flagged_fractions(_IS_CAPITAL[data], offsets),
            _flagged_fractions(_IS_SYMBOL[data], offsets),
            _flagged_fractions(words.stammers(), words.offsets),
        ]
    )
    style_lists = to_lists(style.ravel(), np.arange(len(texts) + 1) * _STYLE_FEATURES)
    return pa.StructArray.from_arrays([words.terms(), style_lists], ["terms", "style"])


def _with_features(examples: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """Replace ``text`` with ``terms`` and ``style`` columns, optionally restricting terms to those in ``only``."""

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches, _BYTES_AT_ONCE):
            terms, style = _extract_features(combine_chunks(table["text"])).flatten()
            if only is not None:
                rows, vocab_indices = _find_terms(terms, only)
                terms = to_lists(
                    only[vocab_indices],
                    lengths_to_offsets(np.bincount(rows, minlength=len(table))),
                )
            passthrough = table.drop_columns("text")
            yield from passthrough.append_column("terms", terms).append_column(
                "style", style
            ).to_batches()

    return examples.mapInArrow(
        featurize_partition,
        "key long, fold long, labels array<double>, terms array<long>, style array<double>",
    )


def _find_terms(
    terms: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each term, skipping out-of-vocabulary terms."""
    hashes, offsets = from_lists(terms)
    vocab_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    found = np.flatnonzero(vocab_indices >= 0)
    return np.searchsorted(offsets, found, "right") - 1, vocab_indices[found].astype(
        np.int64
    )


def _features(
    vocabulary: np.ndarray,
    text_features: pa.StructArray,
    previous_probs: Sequence[np.ndarray],
) -> SparseRows:
    rows, columns = _find_terms(text_features.field("terms"), vocabulary)
    term_matrix = SparseRows(
        rows, columns, np.ones(len(rows)), (len(text_features), len(vocabulary))
    )
    style = from_lists(text_features.field("style"))[0].reshape(-1, _STYLE_FEATURES)
    return term_matrix.beside(np.column_stack([style, *previous_probs]))


@dataclass(frozen=True)
class ChainLink:
    """Model for one category. Feature order is ``vocabulary`` terms, style, then earlier categories' probabilities."""

    category: str
    vocabulary: np.ndarray
    model: LogisticModel


@dataclass(frozen=True)
class ClassifierChain:
    """A sequence of per-category models in prediction order."""

    links: tuple[ChainLink, ...]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities for the full text, treating null as an empty string."""

        def predict(texts: pa.Array) -> pa.StructArray:
            text_features = _extract_features(texts)
            probs = []
            for link in self.links:
                probs.append(
                    link.model.probabilities(
                        _features(link.vocabulary, text_features, probs)
                    )
                )
            return pa.StructArray.from_arrays(
                probs, [link.category for link in self.links]
            )

        def predict_in_chunks(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict(chunk) for chunk in text_slices(texts, _BYTES_AT_ONCE)]
            )

        fields = ", ".join(f"`{link.category}`: double" for link in self.links)
        return arrow_udf(predict_in_chunks, f"struct<{fields}>")(make_valid_utf8(text))


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int,
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` distinct labelled texts with ``key``, ``fold``, per-category ``labels`` and ``text``."""
    label_exprs = [
        F.max(col(f"`{name}`").cast("boolean")).cast("double") for name in categories
    ]
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        array(*label_exprs).alias("labels")
    )
    doc_labels = (
        doc_labels.join(select_id_and_text(documents), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_docs = select_id_and_text(documents).join(broadcast(doc_labels), "doc_id")
    deduplicated_docs = labelled_docs.groupBy("doc_id", "labels").agg(
        F.min("text").alias("text")
    )
    any_positive = array(
        *(F.max(col("labels")[category]) for category in range(len(categories)))
    )
    texts = deduplicated_docs.groupBy("text").agg(
        xxhash64("text").alias("key"), any_positive.alias("labels")
    )
    return materialize_to_parquet(
        texts.selectExpr(
            "key",
            f"pmod(key, {n_folds:d}) AS fold",
            "labels",
            "make_valid_utf8(text) AS text",
        )
    )


def _select_predictive_terms(
    examples: DataFrame, n_categories: int, n_folds: int, limit: int
) -> dict[tuple[int, int], np.ndarray]:
    """Select the top positively associated terms per category and held-out fold. Fold ``n_folds`` uses all rows."""
    model_keys = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(n_folds + 1)
    ]
    count_exprs = [
        count_if((col("labels")[category] == label) & (col("fold") != fold)).alias(
            f"n_{category}_{fold}_{label}"
        )
        for category, fold in model_keys
        for label in (1, 0)
    ]
    totals = examples.agg(*count_exprs).first()
    stack_rows = []
    for category, fold in model_keys:
        pos_col = f"n_{category}_{fold}_1"
        neg_col = f"n_{category}_{fold}_0"
        stack_rows.append(
            f"{category}, {fold}, {pos_col}, {neg_col}, {(totals[pos_col] + 0.5) / (totals[pos_col] + totals[neg_col] + 1)}D"
        )
    term_counts = (
        _with_features(examples)
        .withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    stacked = term_counts.selectExpr(
        "term",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (category, fold, yes, no, rate)",
    )
    scored = stacked.filter("yes > rate * (yes + no)").withColumn(
        "evidence",
        expr(
            "2 * (yes * ln(yes / (yes + no) / rate) + if(no = 0, 0, no * ln(no / (yes + no) / (1 - rate))))"
        ),
    )
    candidates = checkpoint(scored.filter(col("evidence") >= _MIN_EVIDENCE))

    def collect_top_terms(category: int, fold: int) -> np.ndarray:
        ranked = candidates.filter(f"category = {category} AND fold = {fold}").orderBy(
            desc("evidence"), "term"
        )
        return ranked.limit(limit).toArrow()["term"].to_numpy()

    return run_concurrently(
        examples.sparkSession,
        lambda model_key: collect_top_terms(*model_key),
        model_keys,
    )


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    l1: float = 0.3,
    l2: float = 0.03,
) -> ClassifierChain:
    """Train a chain over ``categories``, in order. ``labels`` has ``doc_id`` and a 0/1 column named for each category.

    Up to ``max_examples`` labelled ids are sampled by hash, and each link uses at most ``max_terms`` words and
    stems. Feature selection runs in Spark; only the selected terms are collected to the driver for fitting.

    A null label excludes a text from that category only. Identical texts are deduplicated. An id with multiple
    texts uses the lexicographically smallest, and an id with multiple labels is positive if any label is. Labels
    with no matching document are ignored, and a category with no labels predicts a probability of 0.5.
    """
    if n_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    examples = _sample_examples(documents, labels, categories, n_folds, max_examples)
    vocabularies = _select_predictive_terms(
        examples, len(categories), n_folds, max_terms
    )
    selected_terms = np.unique(np.concatenate(list(vocabularies.values())))
    sample = _with_features(examples, only=selected_terms).toArrow().sort_by("key")
    text_features = pa.StructArray.from_arrays(
        [combine_chunks(sample["terms"]), combine_chunks(sample["style"])],
        ["terms", "style"],
    )
    targets = from_lists(sample["labels"])[0].reshape(-1, len(categories))
    fold_ids = sample["fold"].to_numpy()
    links, out_of_fold_probs = [], []

    def fit(category: int, held_out_fold: int) -> tuple[LogisticModel, SparseRows]:
        features = _features(
            vocabularies[category, held_out_fold], text_features, out_of_fold_probs
        )
        train_mask = (fold_ids != held_out_fold) & ~np.isnan(targets[:, category])
        return (
            fit_logistic(
                features.take(train_mask), targets[train_mask, category], l1, l2
            ),
            features,
        )

    for category, name in enumerate(categories):
        links.append(
            ChainLink(name, vocabularies[category, n_folds], fit(category, n_folds)[0])
        )
        if category < len(categories) - 1:
            probs_by_fold = np.array(
                [
                    LogisticModel.probabilities(*fit(category, fold))
                    for fold in range(n_folds)
                ]
            )
            out_of_fold_probs.append(probs_by_fold[fold_ids, np.arange(len(sample))])
    return ClassifierChain(tuple(links))


def _is_rejected(
    probabilities: Column, reject_categories: Sequence[str], threshold: float
) -> Column:
    return (
        array_max(array(*(probabilities[category] for category in reject_categories)))
        > threshold
    )


def score_toxicity(
    documents: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``rejected`` and one ``<category>_probability`` column per link for each input row.

    A document is rejected if its probability for any of ``reject_categories`` exceeds ``threshold``; other categories
    only feed later links. Rows are scored independently regardless of id, and null text is treated as empty.
    """
    scored = documents.select("doc_id", chain.probabilities("text").alias("p"))
    columns = [
        col("p")[link.category].alias(f"{link.category}_probability")
        for link in chain.links
    ]
    return scored.select(
        "doc_id",
        _is_rejected(col("p"), reject_categories, threshold).alias("rejected"),
        *columns,
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, preserving all input columns."""
    return documents.filter(
        ~_is_rejected(chain.probabilities("text"), reject_categories, threshold)
    )
