"""Tokenization with a ``tokenizers`` file, encoding each distinct word once when that yields identical ids."""

import hashlib
import os
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airledger.errors import MissingSourceError
from airledger.llm.arrays import from_texts, to_binary, combine_chunks
from airledger.llm.shards import rebatch_by_bytes, text_slices
from airledger.sources import files

TEXT_BYTES_PER_BATCH = 2**25
_BYTES_PER_CALL = 2**18
# Lookup table for the second-to-last byte of every non-ASCII Unicode whitespace character.
_ENDS_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# An optional space followed by letters from the Latin, Greek and Cyrillic blocks.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition. It is serialized with each task, so executors need no access to the file."""

    name: str
    definition: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read a tokenizer from the driver's local filesystem or any storage accessible to Spark."""
        definition = files.read_marker(
            spark, f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
        )
        if not definition:
            raise MissingSourceError(f"there is no tokenizer at {path}")
        return cls(os.path.basename(path).removesuffix(".json"), definition)

    @property
    def version(self) -> str:
        """The tokenizer name plus a content hash, so editing the file changes the version."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"


def _is_word_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag word boundaries: a space or newline after definite non-whitespace, or a byte below ``A`` after a letter."""
    current, previous, second_previous = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    follows_non_whitespace = (previous > 32) & ~(
        (previous >= 128) & _ENDS_IN_WIDE_SPACE[second_previous]
    )
    return ((current == 32) | (current == 10)) & follows_non_whitespace | (
        current < 65
    ) & _IS_ASCII_LETTER[previous]


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text and word boundaries. Each word includes its leading whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    boundaries = []
    is_boundary[text_offsets] = True
    for start in range(0, len(is_boundary), _BYTES_PER_CALL):
        candidates = start + np.flatnonzero(data[start : start + _BYTES_PER_CALL] < 65)
        is_boundary[candidates] |= _is_word_end(data, candidates)
        boundaries.append(
            start
            + np.flatnonzero(is_boundary[start : start + _BYTES_PER_CALL]).astype(
                np.int32
            )
        )
    return np.concatenate(boundaries)


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokenization depends only on the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and not getattr(tokenizer.model, "dropout", None)
    )


def _byte_symbols() -> str:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to code points from U+0100 up."""
    printable = set(ByteLevel.alphabet())
    replacements = map(chr, count(256))
    return "".join(
        symbol if symbol in printable else next(replacements)
        for symbol in map(chr, range(256))
    )


def _id_lists(
    texts: pa.Array, encode: Callable[[list[bytes]], list[list[int]]]
) -> pa.ListArray:
    chunks = text_slices(texts.cast(pa.binary()).fill_null(b""), _BYTES_PER_CALL)
    return combine_chunks(
        pa.chunked_array(
            [pa.array(encode(chunk.to_pylist()), _TOKEN_IDS_TYPE) for chunk in chunks],
            _TOKEN_IDS_TYPE,
        )
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens, expanded lazily. ``words`` indexes ``word_ids``, and ``offsets`` delimits each text."""

    word_ids: pa.ListArray
    words: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        tokens_per_word = self.word_ids.value_lengths().take(self.words).to_numpy()
        return np.diff(
            np.cumulative_sum(tokens_per_word, dtype=np.int32, include_initial=True)[
                self.offsets
            ]
        ).astype(np.int64)

    def ids(self, rows: slice) -> np.ndarray:
        """Return the concatenated token ids for a contiguous range of texts."""
        return self.word_ids.take(
            self.words[self.offsets[rows.start] : self.offsets[rows.stop]]
        ).values.to_numpy()


class Encoder:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as plain text.

    Byte-level BPE never merges a word with the whitespace, digit or punctuation that follows it. Texts are
    therefore split at those boundaries and each distinct word is encoded once, which is several times faster.
    Other tokenizers fall back to encoding the unsplit texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _splits_at_word_ends(tokenizer)
        self._symbols = _byte_symbols()

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``, treating nulls as empty strings."""
        if not self._by_word:
            return Tokens(
                _id_lists(texts, self._encode_texts),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
        data, offsets = from_texts(texts)
        boundaries = _word_offsets(data, offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        first_word_indices = np.searchsorted(boundaries, offsets.astype(np.int32))
        return Tokens(
            self._word_ids(words.dictionary),
            words.indices.to_numpy(),
            first_word_indices,
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        ids = [
            _id_lists(words.take(plain_idx), self._encode_plain),
            _id_lists(words.take(other_idx), self._encode_texts),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([plain_idx, other_idx]), kind="stable")
        )

    def _encode_plain(self, words: list[bytes]) -> list[list[int]]:
        """Encode words that the pre-tokenizer would not split by calling the model directly."""
        tokenize = self._tokenizer.model.tokenize
        return [
            [
                token.id
                for token in tokenize(charmap_decode(word, "strict", self._symbols)[0])
            ]
            for word in words
        ]

    def _encode_texts(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode() for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


def encode_batches(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Iterator[tuple[pa.Table, Tokens]]:
    """Yield the non-text columns and tokens for every ``batch_bytes`` bytes of ``text``, which must be valid UTF-8."""
    encoder = None
    for table in rebatch_by_bytes(batches, batch_bytes):
        encoder = encoder or Encoder(definition)
        yield table.drop_columns("text"), encoder.encode(combine_chunks(table["text"]))
        pa.default_memory_pool().release_unused()
