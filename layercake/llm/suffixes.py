"""Suffix arrays of byte strings, and the long strings that shards of them share."""

from __future__ import annotations

import numpy as np

#: Rows compared at a time.
CHUNK = 65_536


def words_at_every_byte(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as a big-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16 - len(text) % 8, np.uint8)])
    out = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        part = padded[shift:shift + (len(padded) - shift) // 8 * 8].view(">u8")
        target = out[shift::8]
        target[:] = part[:len(target)]
    return out[:len(text)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by Larsson and Sadakane's refinement.

    Suffixes are first sorted by eight bytes. Groups that are still equal are
    then sorted by the rank of the suffix behind, which doubles the depth each
    time; suffixes already in place are left alone. The text has under 2**31 bytes.
    """
    n = len(text)
    words = words_at_every_byte(text)
    order = np.argsort(words)
    ordered = words[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if n else np.empty(0, bool)
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    rank[n] = 0
    # Short suffixes end in padding: a suffix of fewer than eight bytes precedes its equals.
    depth, places = 1 if n and (text == 0).any() else 8, np.arange(n)
    if depth == 1:
        order = np.argsort(text, kind="stable")
        new = np.concatenate([[True], text[order][1:] != text[order][:-1]])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while True:
        alone = new & np.concatenate([new[1:], [True]])
        places = places[~alone]
        if not len(places):
            return order
        starts = order[places]
        behind = rank[np.minimum(starts + depth, n)]
        both = (rank[starts] << 32) | behind
        sorted_now = np.argsort(both)
        starts, both = starts[sorted_now], both[sorted_now]
        order[places] = starts
        new = np.concatenate([[True], both[1:] != both[:-1]])
        rank[starts] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))] + 1
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length shared by each suffix in order and the one before it, by Kasai's recurrence.

    In text order the length drops by one from a suffix to the next while both
    follow the same byte as their neighbours; only the others are compared anew.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before < 1) | (at == 0)
    fresh[~fresh] = text[at[~fresh] - 1] != text[before[~fresh] - 1]
    length = np.zeros(n, np.int64)
    words = words_at_every_byte(text)
    todo = np.flatnonzero(fresh & (before >= 0))
    while len(todo):
        a, b = todo + length[todo], before[todo] + length[todo]
        room = n - np.maximum(a, b)
        inside = room > 0
        todo, a, b, room = todo[inside], a[inside], b[inside], room[inside]
        unlike = words[a] ^ words[b]
        same = np.minimum(sum((unlike >> np.uint64(bits)) == 0 for bits in range(0, 64, 8)), room)
        length[todo] += same
        todo = todo[same == 8]
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    length = np.maximum(length[last] - (at - last), 0)
    return length[order]


class Shard:
    """Pieces of text with a suffix array over all of them.

    ``places`` gives for each piece the place of its first byte in the corpus, as
    a number that grows with the corpus order. ``span`` bytes make a string.
    """

    def __init__(self, pieces: list[bytes], places: np.ndarray, span: int) -> None:
        self.text, self.span = np.frombuffer(b"".join(pieces), np.uint8), span
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        first = np.cumsum(lengths) - lengths
        order = suffix_array(self.text)
        # Strings that start a group share ``span`` bytes with all up to the next group.
        group = np.cumsum(common_prefixes(self.text, order) < span)
        piece = np.searchsorted(first, order, side="right") - 1
        inside = order + span <= first[piece] + lengths[piece]
        self.starts, self.piece = order[inside], piece[inside]
        self.place = places[self.piece] + self.starts - first[self.piece]
        _, self.head, self.group = np.unique(group[inside], return_index=True, return_inverse=True)
        self.earliest = np.minimum.reduceat(self.place, self.head) if len(self.head) else np.empty(0, np.int64)

    def strings(self, groups: np.ndarray) -> np.ndarray:
        """The string of each group; a last byte keeps zeros before it from being dropped."""
        rows = np.ones((len(groups), self.span + 1), np.uint8)
        rows[:, :-1] = self.text[self.starts[self.head[groups], None] + np.arange(self.span)]
        return rows.view(f"S{self.span + 1}").ravel()

    def merge(self, other: "Shard") -> None:
        """Find each string of this shard in the other by binary search; keep the earlier place."""
        for begin in range(0, len(self.head) if len(other.head) else 0, CHUNK):
            mine = np.arange(begin, min(begin + CHUNK, len(self.head)))
            wanted = self.strings(mine)
            low, high = np.zeros(len(mine), np.int64), np.full(len(mine), len(other.head) - 1)
            while (low < high).any():
                middle = (low + high) // 2
                less = other.strings(middle) < wanted
                low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
            same = other.strings(low) == wanted
            self.earliest[mine[same]] = np.minimum(self.earliest[mine[same]], other.earliest[low[same]])

    def repeats(self) -> np.ndarray:
        """Places of the strings that also start earlier, in ascending order."""
        return np.unique(self.place[self.place > self.earliest[self.group]])
