"""Detect benchmark contamination with a prefix-filtered set join, using only column expressions.

Each benchmark item is split into sliding windows of words. Each window is a set of word shingles,
ordered by ascending corpus frequency. A document that contains a fraction t of a set of size n must
contain one of its first n - ceil(t n) + 1 members. Windows must match in full, so that prefix is
just the rarest shingle, which serves as the join key. A candidate pair is kept if the document is
long enough and the whole window fits around the shingle's position. The words at that position are
then compared with the window's, so hash collisions cannot cause false matches. A window shared by
many items, such as a common instruction, is searched for once and joined to its items afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.columns import column, row_key, join_results
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize, release

# Words are delimited by ASCII control characters, spaces and punctuation. These are listed
# individually: Java uses a lookup table for single characters but tests ranges sequentially, which
# is ten times slower.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# The corpus is prefiltered with a Bloom filter of the benchmark's shingles, each of which sets a few
# of the 64 bits in one slot. This caps the broadcast at 2 ** 21 rows for any benchmark. A larger
# benchmark only raises the false positive rate, to about 1% at ten million words.
_SLOT_BITS = 21
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    Attributes:
        window_words: Window length in words. A shorter, non-empty item forms a single window.
        one_hit_in: A document is contaminated if at least 1 / ``one_hit_in`` of its words match.
        shingle_words: Length of the shingles used as join keys. Does not affect the result.
    """

    window_words: int = 13
    one_hit_in: int = 20
    shingle_words: int = 5


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row of ``docs`` with its overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of words covered by matching windows; ``item_ids``, the
    items those windows come from, as sorted distinct strings; and ``contaminated``. Matching is
    case-insensitive for ASCII letters only.

    Null and empty texts never match. Items with a null id count towards ``n_hit`` but are omitted
    from ``item_ids``. Overlapping matches and duplicate items count once. Document ids may be null
    or duplicated, and duplicate rows are preserved. Texts are searched in full, but only the words
    around a benchmark shingle are shuffled.
    """
    key = row_key(id_column, text_column)
    text = column(text_column)
    windows = materialize(build_item_windows(benchmark, config))
    shingles = materialize(build_window_shingles(windows, config))
    postings = materialize(
        _build_postings(docs.select(key.alias("key"), words(text)), shingles, config)
    )
    occurrences = materialize(
        _occurrences(postings, select_rarest_shingles(shingles, postings))
    )
    release(shingles, postings)
    hits = materialize(
        _count_matched_words(occurrences).join(
            _collect_matched_items(occurrences, windows), "key"
        )
    )
    release(windows, occurrences)

    def build_result_columns(result: Column) -> dict[str, Column]:
        n_hit = F.coalesce(result.n_hit, F.lit(0)).cast("long")
        return {
            "n_hit": n_hit,
            "item_ids": F.coalesce(result.item_ids, F.array().cast("array<string>")),
            "contaminated": (n_hit > 0)
            & (config.one_hit_in * n_hit >= F.col("n_words")),
        }

    n_words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
    return join_results(
        docs.withColumn("n_words", n_words), key, hits, build_result_columns
    )


def words(text: Column) -> Column:
    """Split a text into a ``words`` array, lowercasing ASCII letters only."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), 0).alias(
        "words"
    )


def build_item_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return every sliding ``window`` of words per ``item_id``, with its hash as ``window_id``."""
    items = benchmark.select(F.col("item_id").cast("string"), words(F.col("text")))
    length = F.least(F.size("words"), F.lit(config.window_words))
    return (
        items.select("item_id", "words", F.posexplode("words").alias("start", "word"))
        .filter(F.col("start") + length <= F.size("words"))
        .select("item_id", F.slice("words", F.col("start") + 1, length).alias("window"))
        .withColumn("window_id", F.unhex(F.sha2(F.array_join("window", " "), 256)))
    )


def build_window_shingles(windows: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Explode each distinct ``window`` into a ``shingle`` hash of ``width`` words per ``offset``."""
    offsets = F.sequence(F.lit(0), F.size("window") - F.col("width"))
    return (
        windows.select("window_id", "window")
        .distinct()
        .withColumn("width", F.least(F.size("window"), F.lit(config.shingle_words)))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "shingle",
            F.xxhash64(F.slice("window", F.col("offset") + 1, F.col("width"))),
        )
    )


def select_rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingle.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    return (
        join_lookup(shingles, frequencies, ["shingle"])
        .groupBy("window_id", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select("window_id", "window", "rarest.shingle", "rarest.offset")
    )


def prefilter_by_shingles(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Filter ``rows`` without shuffling them, using a broadcast Bloom filter of ``shingles``.

    Keeps every row whose ``shingle`` is in ``shingles``, plus a few false positives.
    """
    slot = F.shiftrightunsigned("shingle", 64 - _SLOT_BITS).alias("slot")
    bit_positions = [
        F.shiftright("shingle", 6 * i).bitwiseAND(63) for i in range(_BITS_PER_SHINGLE)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    shingle_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    bloom_filter = shingles.groupBy(slot).agg(F.bit_or(shingle_mask).alias("bits"))
    return (
        rows.select("*", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .filter(F.col("bits").bitwiseAND(shingle_mask) == shingle_mask)
        .drop("slot", "bits")
    )


def _build_postings(
    texts: DataFrame, shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the positions of candidate shingles, with enough context to verify a window match."""
    widths = shingles.agg(F.collect_set("width")).first()[0] or [config.shingle_words]
    position = F.col("position")
    window_size = config.window_words
    context_start = F.greatest(
        position - max(window_size - config.shingle_words, 0), F.lit(0)
    )
    word_positions = texts.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    return prefilter_by_shingles(
        word_positions.withColumn("shingle", _hash_shingles_at(position, widths)),
        shingles,
    ).select(
        "key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice(
            "words", context_start + 1, position + window_size - context_start
        ).alias("context"),
    )


def _hash_shingles_at(position: Column, widths: Sequence[int]) -> Column:
    """Hash the shingle of each width at ``position``.

    Equivalent to hashing array slices, but avoids building a slice for every word.
    """
    hashes = [
        F.xxhash64(*[F.get("words", position + offset) for offset in range(width)])
        for width in sorted(widths)
    ]
    return F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]


def _occurrences(postings: DataFrame, prefix: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate_words = F.slice("context", start - F.col("context_start") + 1, length)
    return (
        join_lookup(postings, prefix, ["shingle"], "inner")
        .filter(F.when(in_bounds, candidate_words == F.col("window")))
        .select(
            "key", "window_id", start.alias("start"), (start + length).alias("stop")
        )
    )


def _count_matched_words(occurrences: DataFrame) -> DataFrame:
    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc.reach, span.stop)
        newly_covered = max_stop - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.covered + newly_covered).alias("covered"), max_stop.alias("reach")
        )

    spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    n_hit = F.aggregate(spans, initial, merge_span).covered
    return occurrences.groupBy("key").agg(n_hit.alias("n_hit"))


def _collect_matched_items(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    matched_windows = occurrences.select("key", "window_id").distinct()
    window_items = windows.select("window_id", "item_id").distinct()
    return (
        join_lookup(matched_windows, window_items, ["window_id"], "inner")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
