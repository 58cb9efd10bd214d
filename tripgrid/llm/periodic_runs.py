"""Passages that repeat themselves: maximal runs of words with a period, found by recompression.

The words of some documents are compressed level by level, in turn by blocks (equal neighbours become one symbol) and by
pairs (symbols are split in two classes at random; each of the first class that meets one of the second joins it).
Equal stretches are compressed alike but for their edges, so how far two places agree is found by climbing the levels
while symbols are equal and going down again at the first difference, in a few steps for any length.

A run of period p with at least 2p words holds two equal words at places k*p and (k+1)*p of the text. So for each period
only every p-th place is looked at, n log n places in all, and those that agree are extended on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.words import all_words, join_words, mix, small_batches, spans

#: Text handled at once, and places extended at once.
GROUP_BYTES, PLACES = 3 << 20, 1 << 19
RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


@dataclass
class Level:
    """Symbols, and the symbols of the next level that they become.

    parent: place of that symbol. first, last: for each parent, its first and last symbol here. blocks: parents stand for
    equal neighbours, not for pairs.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    blocks: bool


def _grouped(symbols: np.ndarray, heads: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    first = np.flatnonzero(heads)
    last = np.append(first[1:], len(symbols)) - 1
    above = symbols[first]
    many = np.flatnonzero(last > first)
    tail = (last - first)[many].astype(np.uint64) if blocks else mix(symbols[last[many]])
    above[many] = mix(above[many] * np.uint64(3) + tail * np.uint64(5) + np.uint64(1 + blocks))
    return Level(symbols, np.cumsum(heads) - 1, first, last, blocks), above


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of a text, from its words to a single symbol."""
    levels, seed = [], 0
    while len(symbols) > 1:
        heads = np.append(True, symbols[1:] != symbols[:-1])
        if not heads.all():
            level, symbols = _grouped(symbols, heads, True)
            levels.append(level)
        seed += 1
        right = (mix(symbols + np.uint64(seed)) & np.uint64(1)).astype(bool)
        heads = np.append(True, right[:-1] | ~right[1:])
        if not heads.all():
            level, symbols = _grouped(symbols, heads, False)
            levels.append(level)
    return levels


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from places a on equal those from places b on, to the right (step 1) or the left (-1).

    a and b differ everywhere, and the text begins and ends with symbols that occur only once.
    """
    start, differing = a, []
    asked = np.arange(len(a))
    for level in levels:
        edge = level.first if step > 0 else level.last
        asked, a, b = _stop(level, differing, asked, a, b)
        inside = np.flatnonzero((edge[level.parent[a]] != a) | (edge[level.parent[b]] != b))
        a[inside], b[inside] = _skip(level, a[inside], b[inside], step)
        asked, a, b = _stop(level, differing, asked, a, b, more=True)
        if not len(asked):
            break
        a, b = level.parent[a], level.parent[b]
    found = np.zeros(len(start), np.int64)
    asked, a, b = (np.zeros(0, np.int64) for _ in range(3))
    for depth in range(len(differing) - 1, -1, -1):
        level = levels[depth]
        if len(asked):
            edge = level.first if step > 0 else level.last
            a, b = edge[a], edge[b]
            equal = np.flatnonzero(level.symbols[a] == level.symbols[b])
            a[equal], b[equal] = _skip(level, a[equal], b[equal], step)
        asked, a, b = (np.concatenate(pair) for pair in zip((asked, a, b), differing[depth], strict=True))
    found[asked] = np.abs(a - start[asked])
    return found


def _stop(level: Level, differing: list, asked: np.ndarray, a: np.ndarray, b: np.ndarray, more: bool = False) -> tuple:
    """Put the places whose symbols differ aside, by level, and go on with the others."""
    equal = level.symbols[a] == level.symbols[b]
    aside = tuple(x[~equal] for x in (asked, a, b))
    if more:
        differing[-1] = tuple(np.concatenate(pair) for pair in zip(differing[-1], aside, strict=True))
    else:
        differing.append(aside)
    return asked[equal], a[equal], b[equal]


def _skip(level: Level, a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Step over equal symbols: one, or as many as are left in both blocks."""
    if not level.blocks:
        return a + step, b + step
    end = level.last if step > 0 else level.first
    both = np.minimum(np.abs(end[level.parent[a]] - a), np.abs(end[level.parent[b]] - b)) + 1
    return a + step * both, b + step * both


def find_runs(codes: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs of at least so many words, by start and period, from word codes in rows.

    A run has at least two periods, its period is its smallest one, and no neighbouring word of its row continues it.
    """
    heads = np.flatnonzero(np.diff(row, prepend=-1))
    if not len(heads):
        return (np.zeros(0, np.int64),) * 3
    marks = mix(np.arange(len(heads) + 1, dtype=np.uint64) + np.uint64(1 << 60))  # stand between rows, each only once
    text = np.append(np.insert(codes, heads, marks[:-1]), marks[-1])
    levels = recompress(text)
    short = text.astype(np.uint32)  # equal words are equal here too; different ones are told apart later
    longest = int(np.diff(heads, append=len(codes)).max())
    found, waiting, places = [], [], 0
    for period in range(1, longest // 2 + 1):
        at = np.flatnonzero(short[:-period:period] == short[period::period]) * period
        if max(period, least - period) > 1:  # a neighbour must agree too
            at = at[(short[at - 1] == short[at + period - 1]) | (short[at + 1] == short[np.minimum(at + period + 1, len(short) - 1)])]
        if len(at):
            waiting.append((at, np.full(len(at), period)))
            places += len(at)
        if places > PLACES:
            found.append(_extend(levels, waiting, least))
            waiting, places = [], 0
    if waiting:
        found.append(_extend(levels, waiting, least))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((period, end, start))  # a multiple of a run's period gives the same run once more
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    shift = np.searchsorted(heads + np.arange(len(heads)), start, "right")  # marks before the run
    return (start - shift)[order], (end - shift)[order], period[order]


def _extend(levels: list[Level], waiting: list[tuple], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs around places that agree with those one period later; each run from the first such place in it."""
    at, period = (np.concatenate(part) for part in zip(*waiting, strict=True))
    right = common_length(levels, at, at + period, 1)
    left = common_length(levels, at - 1, at + period - 1, -1)
    own = (left + right >= np.maximum(period, least - period)) & (left < period)
    at, period, left, right = at[own], period[own], left[own], right[own]
    return at - left, at + period + right, period


def find_periodic_runs(docs: DataFrame, least: int = 12, text: str = "text") -> DataFrame:
    """Runs of repeated words in each text, and the text with each run cut to its first period.

    A run is a stretch of at least two periods and at least `least` words in which words a period apart are equal, with
    the smallest such period, and which no neighbouring word continues. Words are runs of characters other than space and
    0x09-0x0D. Returns the columns of docs with runs (first word, from 0, length and period, by start and period) and
    collapsed_text (words joined by one space, without those that lie after the first period of any run); columns of
    these names are replaced. Null and blank texts have no runs and an empty collapsed_text.
    """
    names = ["runs", "collapsed_text"]
    columns = [c for c in docs.columns if c not in names]
    rows = docs.select(F.struct(*columns).alias("_doc"), F.col(text).alias("_text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, batch["_text"], GROUP_BYTES):
                words = all_words(part["_text"], lower=False)
                start, end, period = find_runs(words.code, words.row, least)
                surplus = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(surplus, start + period, 1)
                np.add.at(surplus, end, -1)
                own = words.row[start]
                first = start - np.searchsorted(words.row, own)
                runs = spans(own, len(part), {"start": first, "length": end - start, "period": period})
                left = join_words(part["_text"], words.row, np.cumsum(surplus)[:-1] == 0)
                yield pa.RecordBatch.from_arrays([part["_doc"], runs, left], ["_doc", *names])

    schema = T.StructType([*rows.select("_doc").schema.fields, *T.StructType.fromDDL(RESULT).fields])
    return rows.mapInArrow(search, schema).select("_doc.*", *names)


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """For each document, the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smallest period; exponent_milli is how often it repeats, in
    thousandths.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"), least)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.expr("(-1000 * longest.shorter) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
