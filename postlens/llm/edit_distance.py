"""Bit-parallel Levenshtein distance (Myers, 1999), using Python integers as bit vectors.

Each column of the distance matrix is stored as two bit vectors that mark vertical deltas of +1
(``vp``) and -1 (``vn``). Likewise, ``hp`` and ``hn`` mark horizontal deltas, and ``d0`` marks
diagonal deltas of zero.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the edit distance between two strings is at most ``max_edits``.

    Only a band of ``2 * max_edits + 1`` diagonals is computed (Hyyrö, 2003). The band shifts down
    one row per column, and the loop exits early once the final cell's diagonal exceeds the limit.
    """
    distance = abs(len(first) - len(second))
    if distance > max_edits:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (max_edits + len(first) - len(second))
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    rows = [None] * max_edits + list(first)
    for column, symbol in enumerate(second):
        band_symbols = rows[column : column + width]
        match_mask = sum(
            1 << bit for bit, other in enumerate(band_symbols) if other == symbol
        )
        d0, hp, hn = _advance_column(match_mask, vp, vn)
        distance += not d0 & final_diagonal
        if distance > max_edits:
            return False
        shifted_d0 = (d0 & band_mask) >> 1
        vp = (hn | ~(shifted_d0 | hp)) & band_mask
        vn = shifted_d0 & hp
    return True


def match_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> Iterator[int]:
    """Yield the minimum edit distance from the pattern to a span ending at each text position."""
    symbol_masks = {}
    for bit, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << bit
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = column_mask, 0, len(pattern)
    for symbol in text:
        d0, hp, hn = _advance_column(symbol_masks.get(symbol, 0), vp, vn)
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = d0 & hp & column_mask
        yield distance


def _advance_column(match_mask: int, vp: int, vn: int) -> tuple[int, int, int]:
    """Compute the next column's diagonal and horizontal delta vectors ``(d0, hp, hn)``."""
    d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    return d0, vn | ~(d0 | vp), d0 & vp


def _strip_common_prefix(first: str, second: str) -> tuple[str, str]:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return first[low:], second[low:]
