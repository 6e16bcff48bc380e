"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any match contains at least
one segment verbatim. A single Aho-Corasick pass finds the segments of all items in a document, and
Myers' bit-parallel edit distance verifies the words around each hit.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postlens.llm.edit_distance import match_distances
from postlens.llm.tables import ROW_KEY, join_by_row_key, row_key, unique_column_name

# One edit is allowed per this many words of an item, rounded down.
WORDS_PER_EDIT = 5

# Approximate characters per broadcast block of items. The automaton is about 50 times larger.
BLOCK_CHARACTERS = 4 << 20

_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))

# Scripts written without spaces, where each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MIN_UNSPACED_CODE_POINT = 0x0E00

_SPACE = ord(" ")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    block_characters: int = BLOCK_CHARACTERS,
    name: str = "leaks",
) -> DataFrame:
    """Add a column with the ``item_id`` and minimum ``edits`` of each item found in the full text.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are runs of letters, marks and
    digits, compared case-insensitively. An item of ``n`` words matches if it is within
    ``n // words_per_edit`` word insertions, deletions or substitutions of a span of the text. Very
    short items must therefore match exactly, and flag every text that contains them. The output
    arrays are sorted and deduplicated.

    Items without words never match, and null or empty texts get an empty array. Either table may
    be empty or have null or duplicate IDs, and other columns pass through. A single-block benchmark
    needs no shuffle; a larger one needs one scan of the texts per block, plus a join.
    """
    if words_per_edit < 2:
        raise ValueError("words_per_edit must be at least 2")
    leak_exprs = [
        _find_block_leaks(block, words_per_edit)
        for block in _broadcast_benchmark_blocks(benchmark, block_characters)
    ]
    if len(leak_exprs) == 1:
        return docs.withColumn(name, _deduplicate_and_sort(leak_exprs[0]))
    hits = (
        docs.select(*row_key(), F.explode(expr).alias("leak")) for expr in leak_exprs
    )
    by_row = (
        reduce(DataFrame.union, hits)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("leak").alias("all"))
    )
    joined, leaks = join_by_row_key(docs.withColumn(name, F.lit(None)), by_row, "all")
    return joined.withColumn(
        name, _deduplicate_and_sort(F.coalesce(leaks, F.array()))
    ).drop(leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, words_per_edit: int = WORDS_PER_EDIT
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated_df = find_leaks(docs, benchmark, words_per_edit, name=leaks_col)
    return annotated_df.where(F.size(leaks_col) == 0).drop(leaks_col)


def normalize(text: str | None) -> str:
    """Return the text's lowercased words, separated and surrounded by single spaces."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)
    if codes.max() >= _MIN_UNSPACED_CODE_POINT:
        spaced = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", f" {text} ")
        codes = np.frombuffer(spaced.encode("utf-32-le"), np.uint32)
    codes = _build_case_fold_table().take(codes)
    in_word = codes != _SPACE
    return " " + codes[1:].compress(in_word[1:] | in_word[:-1]).tobytes().decode(
        "utf-32-le"
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table mapping word characters to lowercase and others to spaces."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)


def _deduplicate_and_sort(leaks: Column) -> Column:
    return F.sort_array(F.array_distinct(leaks))


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[Broadcast]:
    """Broadcast the items in one or more size-bounded blocks, reading one partition at a time."""
    sc = benchmark.sparkSession.sparkContext
    block, size = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").where("text != ''").toLocalIterator()
    ):
        if size >= block_characters:
            yield sc.broadcast(block)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield sc.broadcast(block)


def _find_block_leaks(block: Broadcast, words_per_edit: int) -> Column:
    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(block.value, words_per_edit)
        for texts in batches:
            yield pa.array(
                [list(matcher.leaks(text.as_py())) for text in texts], _LEAKS_TYPE
            )

    return match_items("text")


class _BenchmarkMatcher:
    """Fuzzy matcher that indexes the segments of a block of items in an Aho-Corasick automaton."""

    def __init__(self, items: Sequence[tuple[int, str]], words_per_edit: int):
        self._items, index = [], defaultdict(list)
        for item_id, text in items:
            if words := normalize(text).split():
                max_edits = len(words) // words_per_edit
                boundaries = [
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in zip(boundaries, boundaries[1:]):
                    index[f" {' '.join(words[start:end])} "].append(
                        (len(self._items), end)
                    )
                self._items.append((item_id, words, max_edits))
        self._automaton = ahocorasick.Automaton()
        for segment, postings in index.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def leaks(self, text: str | None) -> Iterator[tuple[int, int]]:
        text = normalize(text)
        candidate_starts = self._beginnings(text) if self._items else {}
        text_words = text.split() if candidate_starts else []
        for item_index, positions in candidate_starts.items():
            item_id, words, max_edits = self._items[item_index]
            ranges = _merge_ranges(sorted(positions), max_edits, len(words) + max_edits)
            edits = min(min(match_distances(words, text_words[a:b])) for a, b in ranges)
            if edits <= max_edits:
                yield item_id, edits

    def _beginnings(self, text: str) -> dict[int, set[int]]:
        """Map each item index to the start word offsets its segment hits imply, given no edits."""
        candidate_starts = defaultdict(set)
        word_offset = 0
        char_offset = 0
        for match_end, postings in self._automaton.iter(text):
            word_offset += text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_index, segment_end in postings:
                candidate_starts[item_index].add(word_offset - segment_end)
        return candidate_starts


def _merge_ranges(positions: Sequence[int], before: int, after: int) -> list[list[int]]:
    """Merge overlapping or adjacent ranges around sorted positions to avoid rescanning words."""
    ranges = []
    for position in positions:
        if ranges and position - before <= ranges[-1][1]:
            ranges[-1][1] = position + after
        else:
            ranges.append([max(0, position - before), position + after])
    return ranges
