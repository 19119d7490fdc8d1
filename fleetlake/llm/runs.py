"""Periodic runs of words: the same stretch over and over.

A run is a stretch of words in which words ``period`` apart are identical, for
no smaller period, with at least four periods and six words, that no
neighbouring word extends.

Words ``period`` apart agree over at least three periods of a run. So for
periods from ``c`` up, a run holds a sequence of ``3 c`` words that stands again
one period later; and for periods of up to half that length it stands nowhere
in between, or the run would have a smaller period. It is therefore enough to
compare each place of a repeated sequence with its next place. Every such pair
lies on a diagonal, the places a fixed lag apart, and is extended along it in
both directions. A table of how far each lag has been covered skips the pairs
inside an extended stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
SLICE_WORDS = 1 << 18  # words searched at once; a longer text is searched alone

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def overlap(period: int) -> int:
    """The fewest words of a run that stand again one period later."""
    return max(LEAST_WORDS, LEAST_PERIODS * period) - period


def _ranks(pairs: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Ids of the sequences that start at ``at``; all other places get ids of their own."""
    ids = np.arange(n, 2 * n)
    found, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    ids[at[repeated]] = inverse[repeated]
    return ids


def _joined(ids: np.ndarray, shift: int) -> np.ndarray:
    """Ids of the sequences made of the one at each place and the one ``shift`` words on."""
    n = len(ids)
    at = np.flatnonzero(ids[:n - shift] < n)
    at = at[ids[at + shift] < n]
    return _ranks(ids[at] * np.int64(n) + ids[at + shift], at, n)


def _agree(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word ``lag`` later."""
    total, block = 0, 64
    while True:
        places = at + step * np.arange(total, total + block)
        places = places[(places >= 0) & (places + lag < len(words))]
        differ = np.flatnonzero(words[places] != words[places + lag])
        if len(differ) or len(places) < block:
            return total + int(differ[0] if len(differ) else len(places))
        total, block = total + block, 2 * block


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of the word ids ``words``, by start and period.

    An id that stands nowhere else ends a text: no run crosses it.
    """
    n = len(words)
    runs, least = [], 1
    # Ids of all sequences of `known` words, doubled as longer ones are needed.
    ids, known = _ranks(words, np.arange(n), n), 1
    while overlap(least) + least <= n:
        seed = overlap(least)
        greatest = (seed + 2) // 2
        while 2 * known <= seed:
            ids, known = _joined(ids, known), 2 * known
        seeds = _joined(ids, seed - known) if seed > known else ids
        places = np.flatnonzero(seeds < n)
        if not len(np.flatnonzero(ids < n)):
            break
        places = places[np.argsort(seeds[places], kind="stable")]
        lags = np.diff(places)
        near = (np.diff(seeds[places]) == 0) & (lags >= least) & (lags <= greatest)
        starts, lags = places[:-1][near], lags[near]
        order = np.argsort(starts)
        covered: dict[int, int] = {}
        for start, lag in zip(starts[order].tolist(), lags[order].tolist()):
            if start < covered.get(lag, 0):
                continue
            end = start + seed + _agree(words, start + seed, lag, 1)
            first = start - _agree(words, start - 1, lag, -1)
            covered[lag] = end
            if end - first >= overlap(lag):
                runs.append((first, end + lag - first, lag))
        least = greatest + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _texts_of_slice(texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text and its words without the repeats."""
    words = [word for text in texts for word in (*text, None)]
    ids, names = pd.factorize(np.array(words, dtype=object), use_na_sentinel=True)
    ends = np.flatnonzero(ids < 0)
    ids[ends] = len(names) + np.arange(len(ends))  # each end is a word of its own
    runs = find_runs(ids)
    repeats = np.zeros(len(ids) + 1, dtype=np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    kept = np.cumsum(repeats)[:-1] == 0
    first_runs = np.searchsorted([run[0] for run in runs], [0, *(ends + 1)])
    found, collapsed = [], []
    for i, (text, end) in enumerate(zip(texts, ends.tolist())):
        begin = end - len(text)
        found.append([(start - begin, length, period) for start, length, period in runs[first_runs[i]:first_runs[i + 1]]])
        collapsed.append(b" ".join([word for word, keep in zip(text, kept[begin:end]) if keep] if found[-1] else text))
    return found, collapsed


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, collapsed = _runs_of_texts(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])


def _runs_of_texts(texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
    split = [(text or "").encode().split() for text in texts]  # splits at ASCII spaces alone
    cuts, size = [0], 0
    for i, words in enumerate(split):
        if size and size + len(words) > SLICE_WORDS:
            cuts.append(i)
            size = 0
        size += len(words) + 1
    runs, collapsed = [], []
    for begin, end in pairwise([*cuts, len(split)]):
        found, short = _texts_of_slice(split[begin:end])
        runs += found
        collapsed += short
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
    flat = np.array([run for text in runs for run in text], dtype=np.int64).reshape(-1, 3)
    struct = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), struct), pa.array([text.decode() for text in collapsed], pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` holds ``start, length, period`` in words, by start and period.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by one space. A null or blank text has no runs and collapses to an
    empty one. Each row is handled by itself, so repeated rows and keys stay.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {key}, runs {RUNS}, collapsed string")


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run and hashes of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
             F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
