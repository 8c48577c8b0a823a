"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clubmart.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_bounds,
    parent_indices,
    concat_ranges,
    to_text_bytes,
)
from clubmart.llm.columns import valid_text
from clubmart.llm.words import byte_class
from clubmart.llm.workers import map_batches

SEQUENCE_TOKENS = 2048
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 64 << 20
_WORDS_PER_CALL = 2048
_WORDS_PER_LINE = 64
# An optional space, then Latin, Greek or Cyrillic letters. Never split under any Unicode version.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"
_PUNCTUATION = b".,;:!?"
_ASCII_LETTERS = byte_class(string.ascii_letters.encode())
# Bytes that never start a whitespace character in UTF-8.
_VISIBLE_BYTES = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). Only a document's first piece can be shorter than
    ``max_tokens``. Null or empty text produces just ``end_id``. Every row is a separate document,
    even if its id is null or duplicated, and other columns are ignored. ``tokenizer_path`` points
    to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    if max_tokens < 1:
        raise ValueError("A sequence needs room for a token")
    texts = documents.select("doc_id", valid_text("text").alias("text"))
    tokenizer_json = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    use_word_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json.value))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or (_CachingWordEncoder if use_word_cache else _Encoder)(
                tokenizer_json.value
            )
            for start, end in chunk_bounds(
                to_text_bytes(batch["text"]).bounds[:-1], _CHUNK_BYTES
            ):
                ids, bounds = encoder.encode(batch["text"][start:end])
                ids_with_eos = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][start:end],
                    ids_with_eos,
                    np.diff(bounds) + 1,
                    max_tokens,
                )

    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts, tokenize_partition, StructType([texts.schema["doc_id"], *piece_schema])
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_tokens)
    doc_idx = parent_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = ((sizes - 1) % max_tokens + 1)[doc_idx] + piece_idx * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                ids, sizes_to_offsets(ends - starts) * TOKEN_DTYPE.itemsize
            ),
        }
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_keys = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, unsupported_keys))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", ())
        )
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _PlainWordTokenizer:
    """Applies BPE merges directly to words that need no pre-tokenization.

    Pre-tokenization costs more than merging. Words are batched into lines, delimited by a control
    byte that appears in no merge. This fast path is disabled if the vocabulary has no such byte.
    """

    def __init__(self, tokenizer: Tokenizer, vocabulary: dict[str, int]):
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # A byte-level vocabulary encodes control byte n as code point 256 + n.
        merged_chars = set("".join(token for token in vocabulary if len(token) > 1))
        self._gap = next(
            (byte for byte in range(32) if chr(256 + byte) not in merged_chars), None
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.model.ignore_merges or any(
            token.content.isalpha() for token in added_tokens
        ):
            self._gap = None

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``tokenised`` supports."""
        if self._gap is None:
            return np.zeros(len(words), bool)
        is_plain = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD)
        return is_plain.to_numpy(zero_copy_only=False)

    def tokenised(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        data, bounds = to_text_bytes(words)
        data = np.insert(data, bounds[1:], self._gap)
        delimiters_before = np.arange(len(words))
        starts = (bounds[:-1] + delimiters_before)[::_WORDS_PER_LINE]
        lines = to_binary_array(data, np.append(starts, len(data))).cast(pa.string())
        encodings = self._merger.encode_batch_fast(
            lines.to_pylist(), add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        )
        is_delimiter = ids == ids[-1]
        ends = np.flatnonzero(is_delimiter) - delimiters_before
        return to_binary_array(
            ids[~is_delimiter], np.append(0, ends) * TOKEN_DTYPE.itemsize
        )


class _CachingWordEncoder(_Encoder):
    """Produces the same ids as ``_Encoder`` several times faster by caching them per word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Never split an added token or the whitespace that precedes it.
        added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = _VISIBLE_BYTES & ~byte_class(
            bytes(token[0] for token in added_tokens)
        )
        self._marks = [
            byte for byte in _PUNCTUATION if byte not in b"".join(added_tokens)
        ]
        self._plain = _PlainWordTokenizer(self.tokenizer, vocabulary)
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_text_bytes(texts)
        word_bounds = self._cuts(data, bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        encoded = to_text_bytes(self._ids_of(words.dictionary).take(words.indices))
        text_bounds = encoded.bounds[np.searchsorted(word_bounds, bounds)]
        return encoded.data.view(TOKEN_DTYPE), text_bounds // TOKEN_DTYPE.itemsize

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are token boundaries regardless of context.

        A token always starts at the last space or line feed before a visible character, and at
        punctuation that follows a letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[
            space_idx[
                self._opens_word.take(data[1:].take(space_idx))
                & ~is_boundary[1:].take(space_idx)
            ]
        ] = True
        for punctuation in self._marks:
            prev_idx = np.flatnonzero(data[1:] == punctuation)
            is_boundary[prev_idx[_ASCII_LETTERS[data[prev_idx]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the chunk's words, since there are fewer of them than in the cache.
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = self._plain.among(words.take(misses))
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        new_ids = *_tokenize_in_batches(
            self._plain.tokenised, plain_words
        ), *_tokenize_in_batches(self._tokenised, other_words)
        ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, plain_words, other_words])[
            :_MAX_CACHED_WORDS
        ]
        self._ids = ids[:_MAX_CACHED_WORDS]
        if self._ids.nbytes > _MAX_CACHED_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        return ids.take(cache_idx)

    def _tokenised(self, words: pa.Array) -> pa.Array:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        word_bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), to_text_bytes(words).bounds
        )
        return to_binary_array(ids, word_bounds * TOKEN_DTYPE.itemsize)


def _tokenize_in_batches(
    tokenize: Callable[[pa.Array], pa.Array], words: pa.Array
) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield tokenize(words[start : start + _WORDS_PER_CALL])
