"""Passages in which the same words come round again and again, found by splitting texts at rare words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.tables import whole_text

#: The fewest words of a run, and how often its period must fit at least.
SHORTEST, TIMES = 12, 2
#: Blocks of this many words must be equal before two places are compared further.
_BLOCK = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def surviving_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) in which every word occurs twice at least and which can hold a run.

    Each word of a run stands in it again one period away. So a word that a segment holds only
    once belongs to no run there and splits it. The parts are searched again, because a word may be
    rare in a part that was frequent in the whole, until no segment changes.
    """
    segments = [(0, len(words))]
    while segments:
        start, end = segments.pop()
        if end - start < SHORTEST:
            continue
        _, inverse, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[inverse] < TIMES) + start
        if not len(rare):
            yield start, end
            continue
        bounds = np.concatenate([[start - 1], rare, [end]])
        long = np.flatnonzero(np.diff(bounds) > SHORTEST)
        segments.extend(zip((bounds[long] + 1).tolist(), bounds[long + 1].tolist()))


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4, ... a number for the block that begins at each word; equal blocks share it.

    Ends with the first length whose blocks all differ, so equal stretches are shorter than that.
    """
    names = [np.unique(words, return_inverse=True)[1]]
    while True:
        last, width = names[-1], 1 << (len(names) - 1)
        if len(last) <= width:
            return names
        distinct, name = np.unique(last[:-width] * np.int64(len(words)) + last[width:], return_inverse=True)
        names.append(name)
        if len(distinct) == len(name):
            return names


def scan_lags(words: np.ndarray) -> np.ndarray:
    """All runs of a segment as rows (start, length, period).

    In a run of period q, at least max(12 - q, q) words in a row equal the word q places on. So it
    is enough to compare blocks of four words at places that lie a little closer together than
    that. Lags are taken in groups that double, which keeps memory in proportion to the segment, and
    each hit is widened to both sides by comparing ever shorter blocks.
    """
    names, total = block_names(words), len(words)
    level = _BLOCK.bit_length() - 1
    found = [np.empty((0, 3), np.int64)]
    if len(names) <= level or len(names) == level + 1 and len(np.unique(names[level])) == len(names[level]):
        return found[0]
    low = 1
    while low <= total // TIMES:
        lags = np.arange(low, min(2 * low, total // TIMES + 1))
        low *= 2
        steps = np.maximum(SHORTEST - lags, lags) - _BLOCK + 1
        room = total - lags - _BLOCK + 1
        tries = np.maximum(-(-room // steps), 0)
        lag = np.repeat(lags, tries)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(tries) - tries, tries)) * np.repeat(steps, tries)
        equal = names[level][at] == names[level][at + lag]
        lag, at = lag[equal], at[equal]
        if not len(lag):
            continue
        left, right = at.copy(), at.copy()
        for size in range(len(names) - 1, -1, -1):
            name, width = names[size], 1 << size
            fits = np.flatnonzero(right + lag + width <= total)
            same = fits[name[right[fits]] == name[right[fits] + lag[fits]]]
            right[same] += width
            fits = np.flatnonzero(left >= width)
            same = fits[name[left[fits] - width] == name[left[fits] - width + lag[fits]]]
            left[same] -= width
        length = right + lag - left
        long = np.flatnonzero(length >= np.maximum(SHORTEST, TIMES * lag))
        # Several hits widen to one stretch; the first of them has its smallest lag.
        long = long[np.unique(left[long] * (total + 1) + length[long], return_index=True)[1]]
        found.append(np.stack([left, length, lag], axis=1)[long])
    runs = np.concatenate(found)
    # A stretch also repeats at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a text given as word numbers: rows (start, length, period) by start, then period."""
    found = [scan_lags(words[start:end]) + [start, 0, 0] for start, end in surviving_segments(words)]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of each run kept."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of repeating words in every text, and the text with each run cut to one period.

    Words are split at ASCII white space and compared exactly. A run is a longest stretch of at
    least 12 words that holds its smallest period twice or more; runs may overlap. Returns id, runs
    (start word, length and period in words, by start, then period) and collapsed (the kept words
    joined by one space). A null or blank text has no runs and collapses to the empty text. Null or
    repeated ids give one row each, an empty table gives none. Other columns are ignored, whatever
    their names.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, ends, texts = [np.empty((0, 3), np.int64)], [0], []
            for text in batch["text"]:
                words = text.as_py().encode().split()
                numbers = {word: number for number, word in enumerate(set(words))}
                found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                runs.append(found)
                ends.append(ends[-1] + len(found))
                texts.append(without_repeats(words, found).decode())
            parts = pa.StructArray.from_arrays(
                [pa.array(column) for column in np.concatenate(runs).T], ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), pa.array(texts, pa.string())],
                ["id", "runs", "collapsed"],
            )

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {id_type}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
