"""Toxic documents by learned abusive terms, their misspellings and their context.

Terms are word beginnings, learned from labelled documents, that occur almost
only in toxic ones; endings may vary. They form a trie that is intersected with
a Levenshtein automaton of one edit, so that misspelled terms are caught too, also
those with a digit or sign for a letter.
The words around a match tell quotation ("he called her an ...") from abuse. How
far each term, spelling and context can be trusted is counted on the labelled
documents, and a document's score combines the trust in all its matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm.labels import is_held_out, training_texts
from layercake.llm.tables import read_table, stage

#: Most labelled documents to learn from; they also bound the number of terms.
TRAINING_ROWS = 20_000
STEM_LENGTHS = range(4, 13)
MIN_DOCUMENTS = 3
MIN_PURITY = 0.6
#: Chance terms expected among all kept ones: one in this many.
CERTAINTY = 100
#: Terms of fewer letters must be spelled exactly.
FUZZY_LETTERS = 5
CONTEXT_CHARS = 60
#: Distinct harmless words each worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
THRESHOLD = 0.5

WORD = re.compile(r"[^\W\d_]+")
#: A word, and what follows it if only a digit or sign parts it from more letters, as in "tr@sh".
WORD_AND_REST = re.compile(r"([^\W\d_]+)(?=((?:[^\w\s]|[\d_])[^\W\d_]+)?)")
QUOTE_MARKS = "\"“”„«»"
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|quoted|quote|the word|the term|insult|slur)\b", re.I)


class FuzzyTrie:
    """A trie of terms intersected with a Levenshtein automaton.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to. States and their transitions are built when first met and kept, so
    most words end after a few dictionary look-ups.
    """

    def __init__(self, terms: Iterable[str], edits: int = 1) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.edits = edits
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.start = self._close({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.found: dict[frozenset, tuple[tuple[int, str], ...]] = {}

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by skipping letters of a term."""
        todo = list(state)
        while todo:
            node, edits = todo.pop()
            if edits < self.edits:
                more = {(child, edits + 1) for child in self.children[node].values()} - state
                state |= more
                todo += more
        return frozenset(state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if edits < self.edits:
                after.add((node, edits + 1))
                after |= {(child, edits + 1) for child in self.children[node].values()}
        return self._close(after)

    def _accepted(self, state: frozenset) -> tuple[tuple[int, str], ...]:
        return tuple((edits, self.term[node]) for node, edits in state
                     if self.term[node] and (edits == 0 or len(self.term[node]) >= FUZZY_LETTERS))

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that begins ``word`` with the fewest edits (the longest of several), and the edits."""
        state, found = self.start, []
        for letter in word:
            key = (state, letter)
            state = self.steps.get(key)
            if state is None:
                state = self.steps[key] = self._step(*key)
                self.found.setdefault(state, self._accepted(state))
            if not state:
                break
            found += self.found[state]
        if not found:
            return None
        edits, term = min(found, key=lambda x: (x[0], -len(x[1]), x[1]))
        return term, edits


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a match report it instead of using it."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    marked = any(m in before for m in QUOTE_MARKS) and any(m in after for m in QUOTE_MARKS)
    return marked or bool(REPORTING.search(before))


class Matcher:
    """Finds the terms of a lexicon in texts; remembers which words are harmless."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.trie = FuzzyTrie(terms)
        self.harmless: set[tuple[str, str]] = set()

    def signals(self, text: str) -> set[tuple[str, int, bool]]:
        """Each term in the text with its edits and whether it is quoted; abuse outweighs quotation."""
        lowered = text.lower()
        hits = {}
        for word in set(WORD_AND_REST.findall(lowered)) - self.harmless:
            if match := self.trie.match(word[0]) or (word[1] and self.trie.match("".join(word))):
                hits[word] = match
            else:
                self.harmless.add(word)
        if len(self.harmless) > REMEMBERED_WORDS:
            self.harmless.clear()
        if not hits:
            return set()
        best: dict[str, tuple[bool, int]] = {}
        for found in WORD_AND_REST.finditer(lowered):
            if match := hits.get(found.groups("")):
                term, edits = match
                sign = (is_quoted(lowered, *found.span()), edits)
                best[term] = min(best.get(term, sign), sign)
        return {(term, edits, quoted) for term, (quoted, edits) in best.items()}


@dataclass
class ToxicityModel:
    """Terms with the share of toxic documents behind each kind of match."""

    terms: list[str]
    base: float = 0.0
    trust: dict[tuple[str, int, bool], float] = field(default_factory=dict)
    kinds: dict[tuple[int, bool], float] = field(default_factory=dict)

    def score(self, signals: Iterable[tuple[str, int, bool]]) -> float:
        clean = 1 - self.base
        for term, edits, quoted in signals:
            clean *= 1 - self.trust.get((term, edits, quoted), self.kinds.get((edits, quoted), 0.0))
        return 1 - clean


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LENGTHS if n <= len(w)}


def _copy_keys(text: str) -> list[int]:
    """Three keys that near copies mostly share: least hashes of the text's five-word shingles."""
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    hashes = np.fromiter(map(xxh64_intdigest, shingles), np.uint64, len(shingles))
    return [int((hashes * np.uint64(odd)).min() >> np.uint64(1)) for odd in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _without_copies(examples: DataFrame) -> DataFrame:
    """One row of each group of near copies; the keys are applied one after another."""
    keys = F.udf(_copy_keys, "array<long>", useArrow=True)
    rows = examples.withColumn("keys", keys("text"))
    for i in range(3):
        rows = (rows.groupBy(F.col("keys")[i], "label")
                .agg(F.min(F.struct(F.xxhash64("text"), "text", "keys")).alias("first"))
                .select("first.text", "first.keys", "label"))
    return stage(rows.select("text", "label"), "toxic-examples")


def _stem_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word beginning occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pa.RecordBatch:
            stems = list(counts[0].keys() | counts[1].keys())
            out = pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)],
                names=["stem", "clean", "toxic"])
            for c in counts:
                c.clear()
            return out

        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(_stems(text))
                if len(counts[0]) + len(counts[1]) > 500_000:
                    yield flush()
        yield flush()
    return (examples.select("text", "label").mapInArrow(run, "stem string, clean long, toxic long")
            .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def choose_terms(counts: Iterable[tuple[str, int, int]]) -> list[str]:
    """The shortest sufficient beginnings: ``(stem, toxic, clean)`` counts to terms.

    A stem gives way to a longer one that covers nine tenths of its toxic
    documents, and then covers all longer ones that begin with it.
    """
    toxic = {stem: n for stem, n, _ in counts}
    longer: Counter = Counter()
    for stem, n in toxic.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    closed = [s for s in toxic if longer[s] < 0.9 * toxic[s]]
    kept: set[str] = set()
    for stem in sorted(closed, key=lambda s: (len(s), s)):
        if not any(stem[:n] in kept for n in STEM_LENGTHS if n < len(stem)):
            kept.add(stem)
    return sorted(kept)


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn terms and their trust from up to ``training_rows`` labelled documents.

    Near copies count once. Without usable labels every text scores 0.
    """
    examples = _without_copies(training_texts(docs, labels, "toxic", training_rows))
    sizes = examples.agg(F.count("*"), F.sum("label")).first()
    share = min(max((sizes[1] or 0) / max(sizes[0], 1), 0.01), 0.9)
    counts = stage(_stem_counts(examples).where(F.col("toxic") >= MIN_DOCUMENTS), "stems")
    n = F.col("toxic") + F.col("clean")
    purity = F.col("toxic") / n
    # How unlikely the counts are by chance, against the number of word beginnings tried.
    surprise = F.col("toxic") * F.log(purity / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - purity) / (1 - share))).otherwise(0)
    best = counts.where((purity >= MIN_PURITY) & (surprise >= math.log(CERTAINTY * max(counts.count(), 1))))
    model = ToxicityModel(choose_terms((r.stem, r.toxic, r.clean) for r in best.collect()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            rows = [(*signal, label) for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for signal in (matcher.signals(text) or [("", 0, False)])]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("term", "edits", "quoted", "label"), r)) for r in rows],
                schema=pa.schema([("term", pa.string()), ("edits", pa.int32()), ("quoted", pa.bool_()),
                                  ("label", pa.int32())]))
    seen = (examples.select("text", "label").mapInArrow(run, "term string, edits int, quoted boolean, label int")
            .groupBy("term", "edits", "quoted").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect())
    kinds: dict[tuple[int, bool], list[int]] = {}
    for r in seen:
        if r.term:
            total = kinds.setdefault((r.edits, r.quoted), [0, 0])
            total[0] += r.toxic
            total[1] += r.n
        else:
            model.base = min(r.toxic / (r.n + 1), 0.4)
    # Kinds of match that were never seen count like a quoted or misspelled sure term.
    model.kinds = {(edits, quoted): 0.9 * (0.6 if edits else 1) * (0.5 if quoted else 1)
                   for edits in (0, 1) for quoted in (False, True)}
    model.kinds |= {k: (toxic + 2 * model.kinds[k]) / (n + 2) for k, (toxic, n) in kinds.items()}
    model.trust = {(r.term, r.edits, r.quoted): (r.toxic + model.kinds[r.edits, r.quoted]) / (r.n + 1)
                   for r in seen if r.term}
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every row.

    Only texts are scored. Null and empty texts get the score of a text without
    any match; repeated rows are scored one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            scores = [model.score(matcher.signals(t.as_py() or "")) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())],
                                             names=["doc_id", "held_out", "score"])
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    return toxicity_scores(docs, learn(docs, read_table(spark, source_dir, "labels")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is not judged toxic, whatever their ids."""
    model, text = learn(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            clean = [model.score(matcher.signals(t.as_py() or "")) < THRESHOLD for t in batch.column(text)]
            yield batch.filter(pa.array(clean, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
