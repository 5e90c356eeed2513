"""Benchmark decontamination: passages of test items inside training documents.

The training text is stored once as a positional inverted index: a posting is a
document row, a word position and a term that occurs in the benchmark. Seeds, a few
test words in a row, propose where an item could lie; the offset-adjusted postings
of its terms then confirm it word by word. Aligned windows of 13 words with every
word in place are exact phrases, those that lack up to ``gaps`` words are proximity
matches. A window has room for ``gaps + 1`` seeds side by side, so whichever words
it lacks, one seed is whole. Items shorter than a window must be there in full, and
their rarest term proposes the place.

Everything runs on DataFrame functions. The benchmark's terms are broadcast only
up to ``MAX_BROADCAST_TERMS``; beyond it Spark chooses the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import free_name, read_table, stage

WINDOW_WORDS = 13
GAPS = 2
#: A document is contaminated if hits make up at least one in so many words.
HIT_SHARE = 20
MAX_BROADCAST_TERMS = 1_000_000
#: What separates words, once A-Z are lower-cased: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; the first and last may be empty strings."""
    text = F.coalesce(text, F.lit(""))
    lowered = (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
               .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.split(lowered, SEPARATORS)


def _small(terms: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(terms) if rows <= MAX_BROADCAST_TERMS else terms


def _runs(words: str, length: int) -> Column:
    """For each word of an array column, the ``length`` words from it on; nulls follow the last."""
    return F.arrays_zip(*(F.slice(words, i + 1, F.size(words)) for i in range(length)))


def item_words(items: DataFrame, window_words: int, seed_words: int) -> DataFrame:
    """``item`` (a key per row), ``item_id``, ``item_words``, ``at``, ``word`` and ``seed`` of every test word.

    ``seed`` is a hash of the ``seed_words`` words from this one on, null in items
    shorter than a window and where fewer words follow.
    """
    keyed = items.select(F.monotonically_increasing_id().alias("item"), "item_id",
                         F.array_remove(split_words(F.col("text")), "").alias("words"))
    placed = keyed.select("item", "item_id", F.size("words").alias("item_words"),
                          F.posexplode(_runs("words", seed_words)).alias("at", "run"))
    whole = (F.col("item_words") >= window_words) & (F.col("at") <= F.col("item_words") - seed_words)
    return stage(placed.select("item", "item_id", "item_words", "at", F.col("run")["0"].alias("word"),
                               F.when(whole, F.xxhash64("run")).alias("seed")), "item-words")


def positional_index(docs: DataFrame, terms: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Postings ``doc`` (a key per row), ``pos``, ``term`` of the documents, as a stored table.

    ``seed`` is set where one of ``seeds`` (``run`` and ``seed``, both its hash) starts.
    Each document also has one row with its ``doc_id`` and ``n_words``, that of
    its last position, whose ``term`` may be null.
    """
    split = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id",
                        split_words(F.col("text")).alias("words"))
    n_empty = (F.element_at("words", 1) == "").cast("int") + (
        (F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    placed = split.select("doc", "doc_id", F.size("words").alias("size"),
                          (F.size("words") - n_empty).alias("n_words"),
                          F.posexplode(_runs("words", seed_words)).alias("pos", "run"))
    placed = placed.withColumn("word", F.col("run")["0"]).withColumn("run", F.xxhash64("run"))
    last = F.col("pos") == F.col("size") - 1
    return stage(placed.join(terms, "word", "left").where(F.col("term").isNotNull() | last).join(seeds, "run", "left")
                 .select("doc", "pos", "term", "seed", last.alias("last"),
                         F.when(last, F.col("doc_id")).alias("doc_id"),
                         F.when(last, F.col("n_words")).alias("n_words")), "postings")


def find_items(postings: DataFrame, words: DataFrame, n_terms: int, window_words: int = WINDOW_WORDS,
               gaps: int = GAPS) -> DataFrame:
    """``doc``, ``item``, ``pos``, ``exact`` of every document word inside a found window."""
    short = words.where(F.col("item_words") < window_words)
    counts = postings.where("term is not null").groupBy("term").agg(F.count("*").alias("n_postings"))
    rarest = (short.join(counts, "term", "left").fillna(0, ["n_postings"])
              .groupBy("item").agg(F.min(F.struct("n_postings", "at", "term")).alias("rare"))
              .where("rare.n_postings > 0").select("item", "rare.at", "rare.term"))
    seeds = words.where("seed is not null").select("item", "at", "seed")
    shift = (F.col("pos") - F.col("at")).alias("shift")
    aligned = (postings.where("seed is not null").join(_small(seeds, n_terms), "seed").select("doc", "item", shift)
               .unionByName(postings.where("term is not null").join(_small(rarest, n_terms), "term")
                            .select("doc", "item", shift)).distinct())
    expected = aligned.join(_small(words.select("item", "at", "term", "item_words"), n_terms), "item").select(
        "doc", "item", "shift", "at", "term", "item_words", (F.col("shift") + F.col("at")).alias("pos"))
    found = expected.join(postings.select("doc", "pos", "term"), ["doc", "pos", "term"])

    line = Window.partitionBy("doc", "item", "shift").orderBy("at")
    need = F.least(F.lit(window_words), F.col("item_words"))
    run = Window.partitionBy("doc", "item", "shift", "run")
    near = line.rangeBetween(0, window_words - 1)
    reach = line.rangeBetween(1 - window_words, 0)
    return (found
            .withColumn("run", F.col("at") - F.row_number().over(line))
            .withColumn("exact", F.count("*").over(run) >= need)
            .withColumn("starts", F.count("*").over(near) >= need - F.when(need == window_words, gaps).otherwise(0))
            .withColumn("close", F.max("starts").over(reach))
            .where("exact or close").select("doc", "item", "pos", "exact"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                   gaps: int = GAPS) -> DataFrame:
    """How far each document repeats the benchmark; one row for every row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside exact phrases),
    ``n_items`` and ``items_sha256`` (items found; SHA-256 of their sorted,
    comma-joined ids), ``contaminated`` and ``n_near`` (words inside exact or
    proximity matches). A window is ``window_words`` consecutive words of an item,
    or all words of a shorter one. Null texts have no words, items without words
    match nothing, a null item id counts as an empty string, and repeated
    documents are judged one by one. Other columns are not read.
    """
    seed_words = max(window_words // (gaps + 1), 1)
    words = item_words(items, window_words, seed_words)
    terms = words.select("word").distinct()
    numbered = stage(terms.select("word", F.monotonically_increasing_id().alias("term")), "terms")
    n_terms = words.count()
    seeds = words.where("seed is not null").select(F.col("seed").alias("run"), "seed").distinct()
    postings = positional_index(docs, _small(numbered, n_terms), _small(seeds, n_terms), seed_words)
    coded = words.join(numbered, "word").select("item", "item_id", "item_words", "at", "term", "seed")
    found = find_items(postings, coded, n_terms, window_words, gaps)
    ids = _small(words.select("item", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"))
                 .distinct(), n_terms)
    by_doc = (found.join(ids, "item").groupBy("doc").agg(
        F.size(F.collect_set(F.when(F.col("exact"), F.col("pos")))).cast("long").alias("n_hit"),
        F.size(F.collect_set("pos")).cast("long").alias("n_near"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items")))
    every = postings.where("last").select("doc", "doc_id", F.col("n_words").cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    return (every.join(by_doc, "doc", "left").fillna(0, ["n_hit", "n_near"])
            .withColumn("items", F.coalesce("items", no_items))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                    "n_near"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by the benchmark's items.

    The verdict depends on the text alone, so id and text, as a hash, tell which rows
    it is about; ids may be null or repeated.
    """
    row = F.struct("doc_id", F.xxhash64("text"))
    bad = benchmark_hits(docs.select(row.alias("doc_id"), "text"), items).where("contaminated")
    name = free_name(docs, "contaminated")
    bad = bad.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(bad, row == F.col(name), "left_anti")
