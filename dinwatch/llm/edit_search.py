"""Search texts for benchmark items within a word-level edit distance.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any match
contains at least one segment unchanged. The distance is computed only around these exact segment
matches, using the bit-parallel algorithm of Myers (1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dinwatch.llm.words import split_words

# Segments are indexed by a hash of their first words (the anchor).
_ANCHOR_WORDS = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 24


class Leak(NamedTuple):
    """The best match of an item in a text, with start and end offsets in code points."""

    item_id: int | None
    distance: int
    start: int
    end: int


class Hit(NamedTuple):
    """A match, flagged if it is a short item inside a longer text."""

    leak: Leak
    is_short_quote: bool


class _Item(NamedTuple):
    item_id: int | None
    words: list[int]
    budget: int


class ItemIndex:
    """An index of item segments. Word ids start at 1, and 0 means out of vocabulary."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_words: int
    ) -> None:
        words = split_words([text for _, text in items])
        word_ids = words.ids + 1
        anchors = dict(_anchor_hashes(word_ids))
        self._min_words = min_words
        self._numbers = {
            word: word_id for word_id, word in enumerate(words.vocabulary, 1)
        }
        self._items: list[_Item] = []
        self._pieces: dict[int, list[tuple[int, int, int]]] = {}
        self._anchor_sizes = set()
        for (item_id, _), (item_start, item_end) in zip(
            items, pairwise(words.bounds.tolist())
        ):
            size = item_end - item_start
            max_edits = int(size * error_rate + 1e-9) if size >= min_words else 0
            segment_bounds = (
                [size * i // (max_edits + 1) for i in range(max_edits + 2)]
                if size
                else []
            )
            for start, end in pairwise(segment_bounds):
                anchor_size = min(end - start, _ANCHOR_WORDS)
                anchor = int(anchors[anchor_size][item_start + start])
                self._anchor_sizes.add(anchor_size)
                self._pieces.setdefault(anchor, []).append(
                    (len(self._items), start, end)
                )
            self._items.append(
                _Item(item_id, word_ids[item_start:item_end].tolist(), max_edits)
            )
        self._sieve_slots = _sieve_slots(np.fromiter(self._pieces, np.uint64))

    def search(self, texts: Sequence[str]) -> list[list[Leak]]:
        """Return the leaks in each text, excluding short quotes."""
        return [
            [hit.leak for hit in hits if not hit.is_short_quote]
            for hits in self.hits(texts)
        ]

    def hits(self, texts: Sequence[str]) -> list[list[Hit]]:
        """Return the best match per item found in each text, taking the earliest on ties."""
        words = split_words(texts)
        vocab_ids = [self._numbers.get(word, 0) for word in words.vocabulary]
        word_ids = np.array(vocab_ids, np.int32)[words.ids]
        hits = [[] for _ in texts]
        for (text_idx, item_idx), alignments in self._alignments(
            word_ids, words.bounds
        ).items():
            item = self._items[item_idx]
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            is_short_quote = len(item.words) < min(
                self._min_words, text_end - text_start
            )
            if match := _verify_match(
                item,
                word_ids,
                _candidate_windows(item, alignments, text_start, text_end),
            ):
                distance, start, end = match
                span = (
                    np.array([words.starts[start], words.ends[end - 1]])
                    - words.origins[text_idx]
                )
                hits[text_idx].append(
                    Hit(Leak(item.item_id, distance, *span.tolist()), is_short_quote)
                )
        return hits

    def _alignments(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Return the candidate start positions implied by segment matches, per text and item."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self._sieve_slots] = True
        alignments = defaultdict(set)
        for anchor_size, hashes in _anchor_hashes(word_ids):
            if anchor_size not in self._anchor_sizes:
                continue
            positions = np.flatnonzero(prefilter[_sieve_slots(hashes)])
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            candidates = zip(
                positions.tolist(), text_indices.tolist(), hashes[positions].tolist()
            )
            for position, text_idx, anchor in candidates:
                for item_idx, start, end in self._pieces.get(anchor, ()):
                    segment = self._items[item_idx].words[start:end]
                    if word_ids[position : position + len(segment)].tolist() == segment:
                        alignments[text_idx, item_idx].add(position - start)
        return alignments


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring closest to ``pattern``.

    Bit i of ``vert_pos`` and ``vert_neg`` indicates whether the distance increases or decreases
    from row i to row i + 1 in the current column of the dynamic programming matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return best


def _candidate_windows(
    item: _Item, alignments: set[int], text_start: int, text_end: int
) -> list[list[int]]:
    """Return the text windows that may contain the item at these alignments, merging overlaps."""
    windows = []
    for alignment in sorted(alignments):
        start = max(alignment - item.budget, text_start)
        end = min(alignment + len(item.words) + item.budget, text_end)
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    return windows


def _verify_match(
    item: _Item, word_ids: np.ndarray, windows: list[list[int]]
) -> tuple | None:
    """Return the best match as (distance, start, end) in words, or None if over the edit budget."""
    matches = []
    for start, end in windows:
        distance, length = closest_match(item.words, word_ids[start:end].tolist())
        matches.append((distance, start + length, start))
    distance, end, min_start = min(matches)
    if distance > item.budget:
        return None
    min_start = max(min_start, end - len(item.words) - distance)
    _, length = closest_match(item.words[::-1], word_ids[min_start:end][::-1].tolist())
    return distance, end - length, end


def _anchor_hashes(word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each anchor size with the hashes of all word n-grams of that size."""
    word_ids = word_ids.astype(np.uint64)
    hashes = np.full(len(word_ids) + 1, _MULTIPLIER)
    for size in range(1, _ANCHOR_WORDS + 1):
        hashes = (hashes[:-1] ^ word_ids[size - 1 :]) * _MULTIPLIER
        yield size, hashes


def _sieve_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
