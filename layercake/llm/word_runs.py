"""Finding and collapsing periodic runs of words.

A run is a stretch of words that repeats itself: words ``period`` apart are equal,
over at least four periods and six words. Generated tables, stuck templates and
looping model output look like this.

Runs are diagonals of the table that marks equal words: word i lies on the diagonal
of lag q if word i - q is the same. Words are read in order. Each one's earlier
occurrence lengthens the match on the diagonal of its lag; when the next word leaves
that diagonal, a match that is long enough gives a run at once. Two things keep the
table sparse, however often a word occurs:

* Words are told apart by the ``reach`` - 1 words after them, for reach 1, 2, 4 and
  so on. Each reach watches the lags from over half of it up to itself. A context
  of at least q words inside a run of smallest period q occurs last exactly q words
  earlier, so only the latest occurrence can lie on the run's diagonal.
* Once no context occurs twice, no longer one does, and the search ends. Most texts
  end after a few words of reach; the longest take n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
SHORTEST = 6
#: Rows handed back at a time.
SLICE_ROWS = 1024
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: list[bytes], periods: int = PERIODS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period.

    ``periods`` (at least 4) is the least length in periods, ``shortest`` that in words.
    """
    if periods < 4:
        raise ValueError("runs are found by contexts that need four periods")
    runs, names, reach = [], words, 1
    while max(shortest, periods * (reach // 2 + 1)) <= len(words):
        latest: dict = {}
        lag = since = 0
        for at, name in enumerate(names):
            step = at - latest.get(name, at)
            latest[name] = at
            if step != lag:
                if reach < 2 * lag <= 2 * reach:
                    length = at - 1 + reach - since + lag
                    if length >= shortest and length >= periods * lag:
                        runs.append((since - lag, length, lag))
                lag, since = step, at
        if reach < 2 * lag <= 2 * reach:
            length = len(words) - since + lag
            if length >= shortest and length >= periods * lag:
                runs.append((since - lag, length, lag))
        if len(latest) == len(names):
            break
        numbers: dict = {}
        names = [numbers.setdefault(pair, len(numbers)) for pair in zip(names, names[reach:])]
        reach *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run only repeats: all after its first period."""
    kept, done = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:max(first, done)]
        done = max(done, end)
    return kept + words[done:]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` (the text with each run cut to one period) of every row.

    Words are parted by ASCII white space. ``runs`` has ``start``, ``length`` and
    ``period`` in words, by start and then period; ``collapsed`` joins the kept words
    by single blanks. Null, empty and blank texts have no runs and collapse to an
    empty text. Null ids and repeated rows stay as they are; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                some, found, kept = batch.slice(start, SLICE_ROWS), [], []
                for text in some.column(1).to_pylist():
                    words = (text or b"").split()
                    runs = find_runs(words)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    kept.append(b" ".join(collapse(words, runs) if runs else words).decode(errors="replace"))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found, pa.list_(RUN)), pa.array(kept, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, fractions included; the first of equal ones, null without runs."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("top", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
