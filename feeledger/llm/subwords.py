"""Encode texts as subword token IDs using a ``tokenizers`` file."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from feeledger.llm.arrays import Ragged, split_batches, slice_texts
from feeledger.llm.corpus import readable

DEFAULT_FILE = "word_bpe_49k.json"

# Number of word encodings cached per Python worker.
WORD_CACHE_SIZE = 1 << 21

# A delimiter that is rare in real text. If the input contains it, words are encoded individually.
_SEPARATOR = "\x01"

# Cased Latin-1 letters, which never combine with each other under normalisation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))


class SubwordTokenizer:
    """A tokenizer that is loaded once from ``path`` and broadcast to the executors.

    Defaults to the word-level tokenizer file in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = file.read_text(encoding="utf-8")
        self.vocabulary: dict[str, int] = Tokenizer.from_str(
            self._definition
        ).get_vocab()
        self.size = max(self.vocabulary.values()) + 1
        self.dtype = np.uint16 if self.size <= 1 << 16 else np.uint32

    def encode(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return ``doc_id``, the ``passthrough_cols`` and the token ``ids``, packed as ``dtype``.

        No special tokens are added.
        """
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": self._definition}
        )
        dtype = self.dtype

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
            worker_state = broadcast_state.value
            if "speller" not in worker_state:
                worker_state["speller"] = CachedEncoder(
                    worker_state["definition"], dtype
                )
            for batch in split_batches(batches, limit=1 << 22):
                ids = worker_state["speller"].encode(batch["text"])
                yield batch.drop_columns("text").append_column("ids", ids.to_binary())

        texts = docs.select(docs.doc_id.cast("long"), *passthrough_cols, readable())
        return texts.mapInArrow(
            encode_batches, texts.drop("text").schema.toNullable().add("ids", "binary")
        )


class CachedEncoder:
    """A text encoder that caches token IDs per word when the tokenizer discards whitespace."""

    def __init__(
        self, definition: str, dtype: type, capacity: int = WORD_CACHE_SIZE
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype, self._capacity = dtype, capacity
        self._words = pa.array([], pa.string())
        self._spellings = self._spell(self._words)
        text_tokens = self._spell(pa.array([" One, two\n three.\t4 "]))
        word_tokens = self._spell(pa.array(["One", ",", "two", "three", ".", "4"]))
        self._is_wordwise = np.array_equal(text_tokens.values, word_tokens.values)

        self._letters = [self._prepared(chr(code)) for code in range(0x100)]
        probe = pa.array([*_LETTERS, _LETTERS, _LETTERS[::-1]])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._is_letterwise = not any(
            token.content.isalpha() for token in added_tokens
        ) and (
            np.array_equal(self._spell_letters(probe).values, self._spell(probe).values)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token IDs, identical to those from tokenizing the full text."""
        if not self._is_wordwise:
            return self._spell(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encoded = self._spell_distinct(words.dictionary).take(words.indices.to_numpy())
        return Ragged(encoded.values, encoded.offsets[word_lists.offsets.to_numpy()])

    def _spell_distinct(self, words: pa.Array) -> Ragged:
        """Encode words via the cache, splitting off a trailing comma or period after a letter."""
        has_trailing_punct = pc.match_substring_regex(words, r"\pL[.,]$").to_numpy(
            zero_copy_only=False
        )
        word_bytes = Ragged.of_bytes(words)
        offsets = np.repeat(word_bytes.offsets, 2)[1:]
        offsets[1::2] -= has_trailing_punct
        parts = (
            Ragged(word_bytes.values, offsets)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        cache_indices = self._remember(parts.dictionary)
        encoded = self._spellings.take(cache_indices[parts.indices.to_numpy()])
        return Ragged(encoded.values, encoded.offsets[::2].copy())

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > self._capacity:
            # Keep the oldest entries, since the words seen first tend to be the most frequent.
            retained = np.arange(self._capacity // 2)
            self._words, self._spellings = self._words.take(
                retained
            ), self._spellings.take(retained)
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        only_letters = pc.match_substring_regex(words.take(misses), f"^[{_LETTERS}]+$")
        use_fast_path = (
            only_letters.to_numpy(zero_copy_only=False) & self._is_letterwise
        )
        fast_path_words = words.take(misses[use_fast_path])
        other_words = words.take(misses[~use_fast_path])
        cache_indices[np.append(misses[use_fast_path], misses[~use_fast_path])] = len(
            self._words
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, fast_path_words, other_words])
        self._spellings += self._spell_letters(fast_path_words) + self._spell_words(
            other_words
        )
        return cache_indices

    def _prepared(self, char: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            char = normalizer.normalize_str(char)
        if pre_tokenizer is None:
            return char
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))

    def _spell_letters(self, words: pa.Array) -> Ragged:
        """Encode words of ``_LETTERS`` directly with the model; they need no pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_pylist():
            ids += [token.id for token in tokenize(word.translate(self._letters))]
            offsets.append(len(ids))
        return Ragged(np.array(ids, self._dtype), np.array(offsets))

    def _spell_words(self, words: pa.Array) -> Ragged:
        """Encode like ``_spell``, batching words into delimited lines to halve tokenizer work."""
        lines = (
            f" {_SEPARATOR} ".join([*line, ""])
            for line in batched(words.to_pylist(), 200)
        )
        ids = self._spell(pa.array(lines, pa.string())).values
        separator_ids = self._spell(pa.array([_SEPARATOR])).values
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._spell(words)
        return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _spell(self, texts: pa.Array) -> Ragged:
        values, lengths = [np.empty(0, self._dtype)], []
        for batch_slice in slice_texts(texts, 1 << 18):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), self._dtype))
            lengths += map(len, ids)
        return Ragged.of_lengths(np.concatenate(values), np.array(lengths, np.int64))
