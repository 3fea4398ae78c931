"""Periodic runs of words, found on a Re-Pair grammar of the texts.

A run is a stretch of words that repeats itself: words ``period`` apart are
equal, and no neighbouring word continues it. Boilerplate loops, stuck
generators and repeated menus look like that.

The word ids of many texts are compressed together: neighbouring symbols whose
pair occurs most often become one new symbol, until no pair repeats, and what
is left of each text is joined in twos. Every place between two words is then
the inner boundary of exactly one symbol above it, and every run crosses the
boundary of the symbol that just holds it whole. So the runs across each
distinct symbol's boundary are computed once, and hold wherever it occurs; runs
cut off by a symbol's ends lie inside a longer one and are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from trxlens.llm.arrow_rows import document_rows, map_batches, slices

# Odd multipliers of the window hashes; equal windows are compared word by word afterwards.
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_CANDIDATES = 1 << 21  # (symbol, period) pairs looked at together


def _equal_from(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the common beginning of ``x`` and ``y``."""
    at, step, n = 0, 64, min(len(x), len(y))
    while at < n:
        differ = np.flatnonzero(x[at : min(at + step, n)] != y[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


class _Words:
    """Word ids of several texts in a row, with hashes that compare two windows in one step."""

    def __init__(self, ids: np.ndarray, least_length: int, least_repeats: int):
        self.ids, self.least_length, self.least_repeats = ids, least_length, least_repeats
        self.power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(ids), _BASE))))
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * _MIX
        mixed ^= mixed >> np.uint64(29)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * self.power[:-1])))

    def _squares(self, at: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Whether the ``q`` words from ``at`` on are followed by the same ``q`` words, but for hash collisions."""
        first = self.sums[at + q] - self.sums[at]
        return first * self.power[q] == self.sums[at + 2 * q] - self.sums[at + q]

    def _candidates(self, start: np.ndarray, mid: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(symbol, period, where two whole periods begin) beside the boundary, for every period that could fit.

        A run of at least four periods across the boundary has two of them on one side of it.
        """
        longest = (end - start) // self.least_repeats
        for room, left in ((end - mid, 0), (mid - start, 1)):
            most = np.minimum(room // 2, longest)
            total = np.cumsum(most)
            at = 0
            while at < len(most):
                to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _CANDIDATES, side="right")))
                symbol = np.repeat(np.arange(at, to), most[at:to])
                q = np.arange(len(symbol)) - np.repeat(total[at:to] - most[at:to] - (total[at - 1] if at else 0), most[at:to]) + 1
                begin = mid[symbol] - 2 * q * left
                alike = self.ids[begin] == self.ids[begin + q]
                symbol, q, begin = symbol[alike], q[alike], begin[alike]
                alike = self._squares(begin, q)
                yield symbol[alike], q[alike], begin[alike]
                at = to

    def crossing(self, start: np.ndarray, mid: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rows ``symbol, offset, length, period``: runs at the boundary ``mid`` of each symbol, cut off at its ends."""
        long = np.flatnonzero(end - start >= self.least_length)
        found = [np.stack(c) for c in self._candidates(start[long], mid[long], end[long])]
        symbol, q, begin = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        runs, known, last = [], [], -1
        for i in np.lexsort((q, symbol)):
            k, p, b = int(symbol[i]), int(q[i]), int(begin[i])
            if k != last:
                known, last = [], k
            # Two periods inside a run of a shorter period are repeats of that one.
            if any(s <= b and b + 2 * p <= e for s, e in known):
                continue
            low, high = int(start[long[k]]), int(end[long[k]])
            e = b + p + _equal_from(self.ids[b : high - p], self.ids[b + p : high])
            s = b - _equal_from(self.ids[low:b][::-1], self.ids[low + p : b + p][::-1])
            if e - s >= 2 * p:
                known.append((s, e))
            if e - s >= max(self.least_length, self.least_repeats * p):
                runs.append((long[k], s - low, e - s, p))
        return np.array(runs, np.int64).reshape(-1, 4)


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray, names: int) -> np.ndarray:
    """Places whose pair with the next symbol is to be replaced: it repeats, and is more frequent than both overlapping pairs.

    Counts are compared by powers of two and then by a mixed name, so that about a third of the repeating pairs win at once.
    """
    codes, _ = pd.factorize(symbols[:-1][joined] * names + symbols[1:][joined])
    counts = np.bincount(codes)[codes]
    weight = np.zeros(len(joined) + 2, np.int64)
    mixed = (codes * 0x9E3779B1) & 0xFFFFFFFF  # no two names alike
    weight[1:-1][joined] = np.where(counts > 1, (np.frexp(counts)[1].astype(np.int64) << 32) + mixed, 0)
    best = (weight[1:-1] > 0) & (weight[1:-1] >= weight[:-2]) & (weight[1:-1] >= weight[2:])
    # Neighbouring places tie only within a repeated single symbol; there every other one is taken.
    place = np.arange(len(best))
    return np.flatnonzero(best & ((place - np.maximum.accumulate(np.where(best, -1, place))) % 2 == 1))


def find_runs(ids: np.ndarray, bounds: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in texts laid end to end, by start, then period.

    Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``. A run has its smallest
    period, at least ``least_length`` words and ``least_repeats`` (4 or more) periods.
    """
    words = _Words(ids, least_length, least_repeats)
    symbols, names = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    start = np.arange(len(ids))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end, repeats, found = start + 1, True, [np.zeros((0, 3), np.int64)]
    while (joined := text[:-1] == text[1:]).any():
        taken = _frequent_pairs(symbols, joined, names) if repeats else np.zeros(0, np.int64)
        if len(taken):
            codes, pairs = pd.factorize(symbols[taken] * names + symbols[taken + 1])
            first = np.full(len(pairs), len(taken))
            np.minimum.at(first, codes, np.arange(len(taken)))
        else:  # no pair repeats: join what is left of each text in twos
            repeats = False
            place = np.arange(len(text))
            opens = np.concatenate(([True], ~joined))
            taken = np.flatnonzero(joined & ((place - np.maximum.accumulate(np.where(opens, place, 0)))[:-1] % 2 == 0))
            codes = first = np.arange(len(taken))
        own = taken[first]
        runs = words.crossing(start[own], start[own + 1], end[own + 1])
        if len(runs):
            # Every place where such a symbol stands has its runs.
            order = np.argsort(codes, kind="stable")
            low, high = (np.searchsorted(codes[order], runs[:, 0], side=s) for s in ("left", "right"))
            which = np.repeat(np.arange(len(runs)), high - low)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            at = start[taken[order[low[which] + nth]]]
            found.append(np.stack((at + runs[which, 1], runs[which, 2], runs[which, 3]), axis=1))
        symbols[taken] = names + codes
        names += len(first)
        end[taken] = end[taken + 1]
        rest = np.ones(len(text), bool)
        rest[taken + 1] = False
        symbols, start, end, text = symbols[rest], start[rest], end[rest], text[rest]
    return _longest(np.concatenate(found))


def _longest(runs: np.ndarray) -> np.ndarray:
    """Runs that lie in no other run of their period, each once."""
    at, length, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    end = at + length
    _, group = np.unique(period, return_inverse=True)
    reach = np.maximum.accumulate(end + group * (end.max(initial=0) + 1))
    new = np.concatenate(([True], reach[1:] > reach[:-1]))[: len(at)]
    kept = np.stack((at, length, period), axis=1)[new]
    return kept[np.lexsort((kept[:, 2], kept[:, 0]))]


def periodic_runs(documents: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): its runs, and its text with each run cut down to one period.

    Words are what ASCII white space separates. Returns ``doc_id``, ``n_words``,
    ``runs`` (array of ``start, length, period`` in words, by start, then
    period) and ``collapsed`` (the words left, with single spaces between
    them). A word goes if any run holds it after that run's first period. NULL
    and empty texts have no runs and an empty text; repeated rows and ids each
    give a row of their own; other columns are not read.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, "text"):
            split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch.column("text")))
            words, counts = split.flatten(), pc.list_value_length(split).to_numpy()
            blank = pc.equal(words, "").to_numpy(zero_copy_only=False)  # what an empty text is split into
            if blank.any():
                counts = counts - np.bincount(np.repeat(np.arange(len(counts)), counts)[blank], minlength=len(counts))
                words = words.filter(pa.array(~blank))
            bounds = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            ids = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(ids, bounds, least_length, least_repeats)
            # +1 where a run's repeats begin, -1 where they end
            inside = np.zeros(len(ids) + 1, np.int64)
            np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
            np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(inside)[:-1] == 0
            left = np.concatenate(([0], np.cumsum(kept)))[bounds]
            texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
            text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
            columns = (runs[:, 0] - bounds[text], runs[:, 1], runs[:, 2])
            rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run_type))
            first = np.searchsorted(text, np.arange(len(counts) + 1))
            yield {
                "doc_id": batch.column("doc_id"), "n_words": np.diff(bounds),
                "runs": pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows), "collapsed": pc.binary_join(texts, " "),
            }

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(document_rows(documents, "doc_id", "text"), search, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: how many runs it has, the longest one, and digests of its runs and of what is left.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli`` (length by
    period in thousandths), ``runs_sha256`` (a line ``start,length,period`` for
    every run) and ``collapsed_sha256``. Of the longest runs, the one that starts
    first counts, then the one with the shortest period; without runs the four are NULL.
    """
    found = periodic_runs(documents)
    order = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    digests = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), order.alias("top"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.floor(1000 * F.col("top.length") / -F.col("top.period"))
    return digests.select(
        "doc_id", "n_runs", (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
