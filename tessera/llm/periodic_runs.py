"""Words that repeat in a fixed rhythm, such as a phrase pasted over and over.

Words that lie ``lag`` apart and are equal form a diagonal of matches. Texts are read once for each
scale, with windows of 16, 32, 64 ... words. At each word, its nearest earlier occurrence with the same
window gives the lag whose match grows by one. Where that lag changes, its diagonal ends, and one that
is long enough is a run.

The nearest occurrence is enough: a run of period q repeats at least three times, so a window of q to
2q words fits into its match, and in a run no window of at least q words recurs sooner than after q.
Other earlier occurrences, whose number grows with the square of a word's, are never listed. Words
whose window occurs once in a text are left out before windows are doubled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import without
from tessera.llm.words import in_portions, numbered, split_words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _doubled(names: np.ndarray, span: int) -> np.ndarray:
    """Given a name for the ``span`` words from each place, or -1 where they occur once: the same for
    twice as many words."""
    out = np.full(len(names), -1, np.int64)
    at = np.flatnonzero((names[:-span] >= 0) & (names[span:] >= 0)) if span < len(names) else np.zeros(0, np.int64)
    if len(at):
        _, name, times = np.unique(names[at] * len(names) + names[at + span], return_inverse=True, return_counts=True)
        again = times[name] > 1
        out[at[again]] = name[again]
    return out


def find_runs(words: np.ndarray, text: np.ndarray, least: int = 24) -> np.ndarray:
    """Rows (first word, length, period) of all runs, by first word, then period.

    ``words`` has a number for each word and ``text`` the text it is in. A run is a stretch of one text
    with smallest period q that cannot be extended and has at least ``least`` and at least 3q words.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    _, names, times = np.unique(text * (words.max() + 1) + words, return_inverse=True, return_counts=True)
    names = np.where(times[names] > 1, names, -1)
    span, first = 1, 1 << (max(2 * least // 3, 1).bit_length() - 1)  # the shortest match of any run is as long
    found = []
    while (names >= 0).any():
        if span >= first:
            at = np.flatnonzero(names >= 0)
            by = at[np.argsort(names[at], kind="stable")]
            same = names[by[1:]] == names[by[:-1]]
            lag = np.zeros(len(names), np.int64)
            lag[by[1:][same]] = (by[1:] - by[:-1])[same]
            lag[(lag > span) | ((lag <= span // 2) & (span > first))] = 0
            ends = np.flatnonzero(np.diff(lag, prepend=0, append=0))
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                if q := int(lag[start]):
                    size = int(end - start) + span - 1 + q
                    if size >= max(least, 3 * q):
                        found.append((int(start) - q, size, q))
        names = _doubled(names, span)
        span *= 2
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def with_runs(docs: DataFrame, least: int = 24, text_col: str = "text", out: str = "repeats") -> DataFrame:
    """``docs`` with the column ``out``: ``runs`` (first word, length and period of each run, by first
    word, then period) and ``collapsed``, the words joined by one space, without those that any run
    holds after its first period. A column of that name is replaced.

    A null or empty text has no runs and collapses to an empty one. Rows are judged one by one, so
    repeated rows give equal results; an empty table gives an empty one.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def repeats(texts: pa.Array) -> pa.Array:
        counts, runs, kept = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], []
        for portion in in_portions(texts):
            words, row, _ = split_words(portion)
            begins = np.searchsorted(row, np.arange(len(portion) + 1))
            found = find_runs(numbered(words)[0], row, least)
            own = row[found[:, 0]]
            runs.append(found - np.column_stack([begins[own], 0 * own, 0 * own]))
            counts.append(np.bincount(own, minlength=len(portion)))
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, found[:, 0] + found[:, 2], 1)
            np.add.at(gone, found[:, 0] + found[:, 1], -1)
            stay = np.cumsum(gone[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(stay)])[begins]
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), words.filter(pa.array(stay)))
            kept.append(pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.string()))
        runs = np.concatenate(runs)
        listed = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
        ends = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, listed), pa.chunked_array(kept, pa.string()).combine_chunks()], ["runs", "collapsed"])

    return without(docs, [out]).withColumn(out, repeats(F.col(text_col)))


def run_digest(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its number of runs; start, length, period and exponent (length / period, in
    thousandths) of the run that repeats most often; and SHA-256 sums of all runs and of the
    collapsed text. Of equally frequent runs the first one counts, then the one with the shorter
    period; without runs these are null."""
    most = F.expr("""aggregate(repeats.runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.transform("repeats.runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return with_runs(docs).withColumn("most", most).select(
        id_col, F.size("repeats.runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"))
