"""Removes passages of words that occur more than once in a corpus.

A word is removed if any window of `window` consecutive words that covers it also starts
anywhere else, in the same text or another. Consecutive windows with a common minimiser
travel to its bucket as one packed string, and sorting a bucket's windows counts them exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quayside.llm.shared_windows import Units, keyed_texts, without_repeats

WINDOW, RUN = 35, 12


def _count_windows(length: int):
    def compare(strings: list[bytes], copied: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        windows: list[bytes] = []
        owner: list[tuple[int, int]] = []
        for tile, packed in enumerate(strings):
            gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
            begins, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(packed)]
            for i in range(len(begins) - length + 1):
                windows.append(packed[begins[i] : ends[i + length - 1]])
                owner.append((tile, i))
        order = sorted(range(len(windows)), key=windows.__getitem__)
        again = [a for a, b in zip(order, order[1:], strict=False) if windows[a] == windows[b]]
        again += [b for a, b in zip(order, order[1:], strict=False) if windows[a] == windows[b]]
        return np.array(sorted({owner[i] for i in again}), np.int64).reshape(-1, 2)

    return compare


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, carried: list[str] | None = None) -> DataFrame:
    """(place, twin, kept, n_units, removed) of every text, and the `carried` columns as a struct.

    `kept` holds the remaining words joined by one space, `removed` the ranges of words taken
    out. A NULL text has no words; texts shorter than the window stay whole. For repeated rows
    and NULL keys see `keyed_texts`.
    """
    units = Units(words=True, length=window, gram=max(1, min(RUN, window // 2)))
    return without_repeats(keyed_texts(docs, key, text, carried), units, first_stays=False, compare=_count_windows(window))
