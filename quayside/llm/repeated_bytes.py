"""Removes byte strings that already occurred earlier in a corpus.

Windows of `window` bytes that may repeat are put in suffix order by deep-shallow sorting:
a multikey quicksort on characters of eight bytes orders them to a shallow depth, and blind
tries, which keep only the depths at which strings branch, order groups that are still equal.
Windows that no branch separates are equal; all but the earliest are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quayside.llm.shared_windows import Units, keyed_texts, without_repeats

WINDOW, RUN = 100, 30
#: Eight-byte characters that the quicksort looks at before tries take over.
SHALLOW = 3


def _split(group: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (group, char) and the new group of each row in that order."""
    order = np.lexsort((char, group))
    g, c = group[order], char[order]
    return order, np.cumsum(np.concatenate([[0], (g[1:] != g[:-1]) | (c[1:] != c[:-1])]))


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of starts whose next `length` bytes are equal: (indices into `starts`, group of each).

    Starts whose bytes are unique are left out.
    """
    padded = np.concatenate([data, np.zeros(length % 8 + 8, np.uint8)]).astype(np.uint64)
    wide = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        wide |= padded[i : i + len(wide)] << np.uint64(56 - 8 * i)
    last, rest = (length - 1) // 8, length - (length - 1) // 8 * 8

    def char(rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        found = wide[starts[rows] + 8 * depth]
        return np.where(depth == last, found >> np.uint64(64 - 8 * rest), found)

    def shared(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Without the groups of a single row."""
        size = np.bincount(group)
        many = size[group] > 1
        return rows[many], np.cumsum(np.concatenate([[0], np.diff(group[many]) != 0])) if many.any() else group[many]

    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(min(SHALLOW, last + 1)):
        if not len(rows):
            return rows, group
        order, group = _split(group, char(rows, depth))
        rows, group = shared(rows[order], group)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    finished = 0
    while len(rows):
        opens = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0]))
        branch = np.full(len(opens), last + 1)
        for depth in range(last, SHALLOW - 1, -1):
            found = char(rows, depth)
            branch[np.logical_or.reduceat(found != found[opens][group], opens)] = depth
        equal = branch[group] > last
        if equal.any():
            done.append((rows[equal], group[equal] + finished))
            finished += len(opens)
        rows, group, depth = rows[~equal], group[~equal], branch[group[~equal]]
        if len(rows):
            order, group = _split(group, char(rows, depth))
            rows, group = shared(rows[order], group)
    if not done:
        return rows, group
    return np.concatenate([r for r, _ in done]), np.concatenate([g for _, g in done])


def _earlier_windows(length: int):
    def compare(strings: list[bytes], copied: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        size = np.array([len(s) for s in strings], np.int64)
        windows = size - length + 1
        tile = np.repeat(np.arange(len(strings)), windows)
        window = np.arange(len(tile)) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = (np.cumsum(size) - size)[tile] + window
        rows, group = equal_suffixes(np.frombuffer(b"".join(strings), np.uint8), begin, length)
        if not len(rows):
            return np.zeros((0, 2), np.int64)
        where, at = place[tile[rows]], start[tile[rows]] + window[rows]
        order = np.lexsort((at, where, group))
        rows, group, where, at = rows[order], group[order], where[order], at[order]
        opens = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0]))
        of = np.repeat(opens, np.diff(np.append(opens, len(rows))))
        later = np.sort(rows[(where != where[of]) | (at != at[of])])
        return np.stack([tile[later], window[later]], axis=1)

    return compare


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(place, twin, kept, n_units, removed) of every text, as UTF-8 bytes.

    Earlier means a smaller key or, in the same text, an earlier start. `kept` holds the
    remaining bytes, which may break a character in two. NULL counts as an empty text. For
    repeated rows and NULL keys see `keyed_texts`.
    """
    units = Units(words=False, length=window, gram=max(1, min(RUN, window // 2)))
    return without_repeats(keyed_texts(docs, key, text), units, first_stays=True, compare=_earlier_windows(window))
