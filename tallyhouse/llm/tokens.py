"""Batch encoding of texts to token ids, with a cache to avoid re-tokenizing repeated words.

A byte-level tokenizer never merges across a space that is followed by a visible character. Texts
can therefore be split before those spaces and encoded by word lookup, which produces identical ids
several times faster. Other tokenizer types receive each text unsplit.
"""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import rebatch_by_bytes, byte_lengths
from tallyhouse.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Word cache size: the number of slots, and the maximum word bytes and token ids per slot.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 2**21, 24, 10
_BATCH_BYTES = 2**20
_BATCH_WORDS = 10_000

# UTF-8 lead bytes of all characters that are or might be whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF)

_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*$""")
_UNAMBIGUOUS_SENTENCE_END = re.compile(r"[\n。！？]$")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local file or a URI that Spark can read.

    The path defaults to `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer, or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return files.read_text(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    # A task has one core, so the tokenizer must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """A tokenizer with a fixed-size cache of token ids for short words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _word_start_mask(json.loads(definition))
        id_type = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._words = np.zeros(_SLOTS, f"S{_SLOT_BYTES}")
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), id_type)
        self._counts = np.zeros(_SLOTS, np.uint8)

        vocab_ids = range(self._tokenizer.get_vocab_size())
        texts = [self._tokenizer.decode([token_id]) for token_id in vocab_ids]
        self._may_end = np.array([bool(_SENTENCE_END.search(text)) for text in texts])
        self._ends = np.array(
            [bool(_UNAMBIGUOUS_SENTENCE_END.search(text)) for text in texts]
        )
        self._opens = np.array([text[:1] == " " for text in texts])
        if not self._opens.any():
            self._opens[:] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Null counts as empty."""
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        ids, counts = zip(
            *(self._encode(batch["text"]) for batch in batches), strict=True
        )
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices in `ids` that follow a line break or sentence-ending punctuation."""
        is_sentence_end = self._ends[ids[:-1]] | (
            self._may_end[ids[:-1]] & self._opens[ids[1:]]
        )
        return np.flatnonzero(is_sentence_end) + 1

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & self._starts_word[
            data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )

        dict_encoded = pc.dictionary_encode(words)
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return ids.values.to_numpy(), np.diff(token_offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses.

        Each word hashes to two slots and uses the second if another word occupies the first.
        """
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        keys = word_bytes.astype(self._words.dtype)
        hashes = np.fromiter(map(hash, word_bytes), np.int64)
        fits_slot = np.char.str_len(keys) == byte_lengths(words)
        primary = hashes % _SLOTS
        fallback = (hashes >> 32) % _SLOTS
        slots = np.where(
            (self._counts[primary] == 0) | (self._words[primary] == keys),
            primary,
            fallback,
        )
        is_cached = fits_slot & (self._words[slots] == keys)

        counts = self._counts[slots[is_cached]]
        cached_ids = self._ids[slots[is_cached]][np.arange(_SLOT_IDS) < counts[:, None]]
        id_chunks = [_to_list_array(cached_ids, counts)]
        misses = np.flatnonzero(~is_cached)
        for start in range(0, len(misses), _BATCH_WORDS):
            batch = misses[start : start + _BATCH_WORDS]
            texts = words.take(batch).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
            )
            counts = id_chunks[-1].value_lengths().to_numpy()

            # If several words in the batch collide on a slot, cache only the first.
            cacheable = np.flatnonzero(fits_slot[batch] & (counts <= _SLOT_IDS))
            target_slots, insert_idx = np.unique(
                slots[batch[cacheable]], return_index=True
            )
            insert_idx = cacheable[insert_idx]
            rows = np.zeros((len(target_slots), _SLOT_IDS), self._ids.dtype)
            rows[np.arange(_SLOT_IDS) < counts[insert_idx, None]] = (
                id_chunks[-1].take(insert_idx).values
            )
            self._words[target_slots], self._ids[target_slots] = (
                keys[batch[insert_idx]],
                rows,
            )
            self._counts[target_slots] = counts[insert_idx]
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.argsort(~is_cached, kind="stable"))
        )


def _to_list_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(counts, dtype=np.int64))
    return pa.LargeListArray.from_arrays(offsets, ids.astype(np.uint32))


def _word_start_mask(definition: dict) -> np.ndarray:
    """Return, per byte value, whether it is safe to split before a space followed by that byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_splittable = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )
    mask = np.full(256, is_splittable)
    mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask
