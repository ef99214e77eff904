"""Byte-level BPE encoding and decoding, using the vocabulary and merges of a tokenizer file.

The symbols of a word form a doubly linked list. A priority queue holds the rank of every mergeable
adjacent pair, and entries invalidated by an earlier merge are skipped when popped. Encoding a word
of n bytes takes O(n log n), so even a text with no spaces is handled efficiently.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.columns import column
from fleetwright.llm.memo import WordCache
from fleetwright.llm.tasks import map_texts, read_model_file, ship_library

# Byte-level pre-tokenization pattern, parameterised by the letter, number and whitespace classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
)
_CLASSES = (r"\p{L}", r"\p{N}", r"\s")

# Every code point below U+0378 has long been assigned. Enumerating the character classes for that
# range lets the standard library's re split texts that stay within it, which is twice as fast.
_COMMON_CHARS = "".join(map(chr, range(0x378)))
_EXTENDED_CHAR_RE = re.compile(f"[^{re.escape(_COMMON_CHARS)}]")
_COMMON_CHAR_CLASSES = [
    re.escape("".join(regex.findall(name, _COMMON_CHARS))) for name in _CLASSES
]
_FAST_WORD_RE = re.compile(_WORD_PATTERN.format(*_COMMON_CHAR_CLASSES))
_UNICODE_WORD_RE = regex.compile(_WORD_PATTERN.format(*_CLASSES))

_TOMBSTONE = -1


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    with_decoded: bool = False,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full and return the ``keep`` columns, token ``ids`` and ``n_tokens``.

    No special tokens are added, but those that appear literally in a text get their ids.
    ``with_decoded`` also adds the round-tripped text as ``decoded``, in the same pass. Null texts
    are treated as empty. Merges of equal rank apply left to right. Duplicate rows are preserved.
    """
    definition = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: list[str]) -> list:
        codec = _load_codec(definition.value)
        ids = codec.encode(texts)
        columns = [ids, pc.list_value_length(ids)]
        return [*columns, codec.decode(ids)] if with_decoded else columns

    result_schema = "ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(docs, encode_batch, result_schema, text_column, keep)


def decode(df: DataFrame, tokenizer_path: str, *, ids_column: str = "ids") -> DataFrame:
    """Decode a column of token ids, including special tokens, into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    definition = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(ids):
        return pa.array(_load_codec(definition.value).decode(ids), pa.string())

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "string")(column(ids_column))
    )


class Codec:
    """A byte-level BPE model loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self.merged_ids = [vocabulary[a + b] for a, b in merges]
        self.byte_ids = [vocabulary[char] for char in _byte_alphabet()]

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._merged = WordCache(self._merge)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        packed = [self._encode_text(text) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids into a string."""
        unk_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        pieces = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
        return [content.decode(errors="replace") for content in joined.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        packed: list[bytes] = []
        for part in self.specials.split(text):
            if part in self.special_ids:
                packed.append(array("i", [self.special_ids[part]]).tobytes())
            else:
                packed.extend(map(self._merged.__getitem__, _split_words(part)))
        return b"".join(packed)

    def _merge(self, word: str) -> bytes:
        """Apply BPE merges to one word and return its token ids as packed 32-bit integers."""
        get_rank = self.ranks.get
        merged_ids = self.merged_ids
        # The trailing sentinel never merges and terminates the linked list in both directions.
        symbols = [*map(self.byte_ids.__getitem__, word.encode()), _TOMBSTONE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        ranks = map(get_rank, pairwise(symbols))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            successor = next_pos[pos]
            if get_rank((symbols[pos], symbols[successor])) != rank:
                continue
            symbols[pos] = merged = merged_ids[rank]
            symbols[successor] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], merged))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((merged, symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return array(
            "i", [symbol for symbol in symbols if symbol != _TOMBSTONE]
        ).tobytes()


def _split_words(text: str) -> list[str]:
    if not _EXTENDED_CHAR_RE.search(text):
        return _FAST_WORD_RE.findall(text)
    if "Cn" in map(unicodedata.category, set(text)):
        # Regex engines disagree on whether the newest characters are letters; defer to tokenizers.
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_UNICODE_WORD_RE.pattern), "isolated"
        )
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
    return _UNICODE_WORD_RE.findall(text)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, count(256))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    """Load one codec per worker process, so that its word cache is reused across tasks."""
    return Codec(definition)


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast[str]:
    ship_library(spark)
    definition = read_model_file(spark, tokenizer_path)
    _validate_byte_level_bpe(json.loads(definition))
    return spark.sparkContext.broadcast(definition)
