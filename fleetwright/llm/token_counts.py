"""Exact token counts for texts of any size, by splicing the encodings of overlapping chunks.

A tokenizer needs about a hundred bytes of memory per character, so large texts are encoded in
chunks. Chunking may change the tokens near a chunk's edges, but a tokenizer first pre-tokenizes
its text into words, without lookbehind, and never merges across words. So if one chunk is correct
up to a word boundary and the next chunk also starts a word there, the next chunk is correct from
that point on. A splice point is accepted only away from both chunk edges, and only if the words
after it match in every token id and offset. If the overlap has no splice point, it is doubled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetwright.llm.memo import WordCache
from fleetwright.llm.tasks import map_texts, read_model_file

_MIN_MATCHING_WORDS = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks. None of them affects token counts.

    Attributes:
        chunk_chars: Chunk size in characters. Longer texts are encoded in chunks.
        overlap_chars: Initial overlap between consecutive chunks, in characters.
        drops_spaces: Set only for a tokenizer that discards whitespace and never looks across it.
            Enables per-word caching of token counts for texts that fit in one chunk.
    """

    chunk_chars: int = 16_384
    overlap_chars: int = 128
    drops_spaces: bool = False

    def __post_init__(self):
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and token count, using a ``tokenizers`` JSON file.

    ``n_bytes`` is the UTF-8 size. ``n_tokens`` matches encoding the whole text at once, without
    added special tokens, truncation or padding. ``n_chunks`` is the number of encodings spliced,
    and ``n_widenings`` is the number of times an overlap was widened. Null texts are treated as
    empty and have no tokens. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_model_file(spark, tokenizer_path))

    def count_batch(texts: list[str]) -> list[tuple]:
        return list(
            zip(*map(_load_tokenizer(definition.value, chunking).measure, texts))
        )

    result_ddl = "n_bytes long, n_tokens long, n_chunks int, n_widenings int"
    return map_texts(docs, count_batch, result_ddl, text_column, keep)


class _Chunk:
    """The encoding of ``text[start:stop]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, stop: int):
        self.start = start
        self.stop = min(stop, len(text))
        self.encoding = tokenizer.encode(text[start:stop], add_special_tokens=False)
        self.ids = self.encoding.ids

    def span(self, token_index: int) -> tuple[int, int]:
        """Return a token's character offsets in the full text. Only needed to search overlaps."""
        start, end = self.encoding.token_to_chars(token_index)
        return self.start + start, self.start + end

    def words(self, start: int, stop: int) -> Iterator[tuple[int, tuple]]:
        """Yield the first token index and per-token (start, end, id) of each whole word in range."""
        token_indices = range(len(self.ids))
        token_to_word = self.encoding.token_to_word
        first, last = (
            bisect_left(token_indices, (offset,), key=self.span)
            for offset in (start, stop)
        )
        # Normalisation may expand one character into two words, which cannot be split apart.
        word_starts = [
            i
            for i in range(max(first, 1), last)
            if token_to_word(i) != token_to_word(i - 1)
            and self.span(i)[0] >= self.span(i - 1)[1]
        ]
        for word_start, next_start in pairwise(word_starts):
            yield word_start, tuple(
                (*self.span(i), self.ids[i]) for i in range(word_start, next_start)
            )


class ChunkedTokenizer:
    """A tokenizer that holds no more than two chunks' encodings at a time."""

    def __init__(self, definition: str, chunking: ChunkingConfig):
        self.chunking = chunking
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Splitting an added token or composed character affects text this far from a chunk edge.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.guard = max([4, *(len(token.content) for token in added_tokens)])
        self._counts = WordCache(self._count)

    def measure(self, text: str) -> tuple[int, int, int, int]:
        """Return ``(n_bytes, n_tokens, n_chunks, n_widenings)`` for a text."""
        text_bytes = text.encode()
        if len(text) > self.chunking.chunk_chars:
            counts, widenings = zip(
                *[(len(ids), n_widenings) for ids, n_widenings in self.splice(text)]
            )
            return len(text_bytes), sum(counts), len(counts), sum(widenings)
        parts = text_bytes.split() if self.chunking.drops_spaces else [text_bytes]
        return len(text_bytes), sum(map(self._counts.__getitem__, parts)), 1, 0

    def splice(self, text: str) -> Iterator[tuple[list[int], int]]:
        """Yield each spliced segment's token ids and the widenings needed to find its end."""
        chunk_size = self.chunking.chunk_chars
        overlap = self.chunking.overlap_chars
        left = _Chunk(self.tokenizer, text, 0, chunk_size)
        start_token = splice_offset = n_widenings = 0
        while left.stop < len(text):
            start = max(left.stop - (overlap << n_widenings), splice_offset)
            right = _Chunk(
                self.tokenizer, text, start, left.stop + chunk_size - overlap
            )
            if splice_point := self._find_seam(left, right):
                splice_offset, stop_token, next_start_token = splice_point
                yield left.ids[start_token:stop_token], n_widenings
                left = right
                start_token = next_start_token
                n_widenings = 0
            else:
                left = _Chunk(
                    self.tokenizer,
                    text,
                    left.start,
                    left.stop + (overlap << n_widenings),
                )
                n_widenings += 1
        yield left.ids[start_token:], n_widenings

    def _find_seam(self, left: _Chunk, right: _Chunk) -> tuple[int, int, int] | None:
        """Return a splice point's character offset and its token index in each chunk, or None."""
        safe_range = right.start + self.guard, left.stop - self.guard
        right_word_starts = {
            word: word_start for word_start, word in right.words(*safe_range)
        }
        matches = []
        for word_start, word in left.words(*safe_range):
            matches = (
                [*matches, (word_start, word)] if word in right_word_starts else []
            )
            if len(matches) == _MIN_MATCHING_WORDS:
                word_start, word = matches[0]
                return word[0][0], word_start, right_word_starts[word]
        return None

    def _count(self, text_bytes: bytes) -> int:
        return len(self.tokenizer.encode(text_bytes.decode(), add_special_tokens=False))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str, chunking: ChunkingConfig) -> ChunkedTokenizer:
    """Load the tokenizer once per worker process, so its word cache is reused across tasks."""
    return ChunkedTokenizer(definition, chunking)
