"""Document operators against brute-force versions on small corpora with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from layercake.llm import decontamination, mixing, repeats, simhash, suffixes, token_files
from tests.llm.rows import SCHEMA, corpus, odd_texts, prose


def brute_repeats(texts, span):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - span + 1):
            if data[i:i + span] in seen:
                gone[i:i + span] = True
            seen.add(data[i:i + span])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


@pytest.mark.parametrize("span,shard_bytes", [(100, 1 << 19), (40, 50)])
def test_repeated_passages(spark, span, shard_bytes):
    texts = odd_texts()
    got = repeats.without_repeats(corpus(spark, texts), span, shard_bytes).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_repeats(texts, span)


@pytest.mark.parametrize("span", [100, 40])
def test_passage_with_many_surroundings(spark, span):
    """A passage whose surroundings all differ is divided until no anchor has more contexts than allowed."""
    rng = random.Random(3)
    shared = prose(rng, 40)
    texts = odd_texts() + [prose(rng, rng.randint(0, 9)) + shared[i % 7:] + prose(rng, rng.randint(0, 9)) for i in range(60)]
    docs = corpus(spark, texts)
    got = repeats.without_repeats(docs, span, most_contexts=4).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_repeats(texts, span)
    rows = docs.selectExpr("doc_id as doc", "0L as twin", "cast(coalesce(text, '') as binary) as text")
    pieces, _ = repeats._divided(rows, repeats._sort_out(repeats._contexts(rows, span)), span, 4)
    assert max(r["count"] for r in pieces.groupBy("anchor").count().collect()) <= 4


def test_text_that_repeats_itself_keeps_its_first_words(spark):
    texts = ["oak " * 30, "fern " * 25 + "ash"]
    got = repeats.without_repeats(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_repeats(texts, 100)


def test_repeated_ids_and_null_ids_do_not_fail(spark):
    text = "a passage that is long enough to be found again " * 4
    docs = spark.createDataFrame([(1, text), (1, text + "x"), (None, text), (1, text)], "doc_id int, text string")
    rows = repeats.without_repeats(docs).collect()
    assert len(rows) == 4
    assert {r.n_removed for r in rows if r.doc_id is None} == {len(text) - 48}


def test_merged_shards_find_strings_of_each_other():
    pieces, places = [b"abcdef", b"xbcdey", b"bcde", b"\0\0\0\0\0"], np.arange(4) * 100
    shards = [suffixes.Shard([p], places[i:i + 1], 4) for i, p in enumerate(pieces)]
    for mine in shards:
        for other in shards:
            if mine is not other:
                mine.merge(other)
    assert [s.repeats().tolist() for s in shards] == [[], [101], [200], [301]]


def brute_groups(texts):
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    return [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_fingerprints_and_groups(spark):
    texts = odd_texts()
    got = simhash.near_duplicates(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in got] == brute_groups(texts)


@pytest.mark.parametrize("n", [40, 600])
def test_members_of_a_posting_are_linked_within_two_bits(n):
    members = np.sort(np.random.default_rng(n).choice(65536, n, replace=False)).astype(np.uint64) << np.uint64(16)
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= 2
    expected = np.arange(n)
    for _ in range(n):
        expected = np.where(near, expected[None, :], n).min(axis=1)
    assert (simhash.posting_roots(members) == expected).all()


def brute_hits(texts, items):
    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    found |= ids
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_benchmark_passages(spark):
    texts = odd_texts()
    items = [(10, texts[8][-260:]), (9, texts[0]), (3, "ash"), (4, None), (5, "--"), (6, "Über nowhere"), (7, texts[10].upper())]
    got = decontamination.benchmark_hits(corpus(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = got.orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == brute_hits(texts, items)
    assert all(r.n_near >= r.n_hit for r in rows)


def test_changed_word_is_a_proximity_match(spark):
    words = [f"w{i}" for i in range(13)]
    docs = corpus(spark, [" ".join(words[:6] + ["other"] + words[7:])])
    row = decontamination.benchmark_hits(docs, spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")).first()
    assert (row.n_hit, row.n_near, row.contaminated) == (0, 12, False)


@pytest.mark.parametrize("changed", [(6,), (0, 6), (6, 12)])
def test_changed_words_may_be_the_rarest(spark, changed):
    """The changed words occur in another document, but less often than the item's others."""
    words = [f"w{i}" for i in range(13)]
    text = " ".join("other" if i in changed else w for i, w in enumerate(words))
    docs = corpus(spark, [text, text, " ".join(words[i] for i in changed)])
    rows = decontamination.benchmark_hits(docs, spark.createDataFrame([(1, " ".join(words))], "item_id int, text string"))
    assert [(r.n_hit, r.n_near) for r in rows.orderBy("doc_id").collect()] == [(0, 13 - len(changed))] * 2 + [(0, 0)]


def test_contaminated_rows_are_dropped_whatever_their_ids(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(None, item), (None, "fine"), (1, item), (1, "good"), (2, None)], "doc_id int, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, "fine"), (1, "good"), (2, None)}


def test_mix_meets_its_targets(spark):
    docs = corpus(spark, odd_texts())
    rows = mixing.mix_sizes(docs, block_words=16, shard_slots=8).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mix_documents(docs, block_words=16, shard_slots=8)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(mixing.WORD_PATTERN, r.text))
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_targets_share_what_full_sources_cannot_give():
    assert mixing.mix_targets([100, 10, 10, 0], [5, 2, 1, 5], 180) == pytest.approx([145, 20, 15, 0], abs=6)
    assert mixing.mix_targets([10, 10], [1, 1], 100) == [20, 20]


@pytest.mark.parametrize("count", [1, 2, 17, 64, 1000])
def test_slots_are_permuted(count):
    places = mixing.permuted(np.arange(count), np.full(count, count), np.full(count, 5))
    assert sorted(places) == list(range(count))


def test_token_files_round_trip(spark, tmp_path):
    texts = [*odd_texts(), "It's 12 <|endoftext|> here\u00a0and\u2028there e\u0301"]
    path, folder = token_files.default_tokenizer(), str(tmp_path / "tokens")
    token_files.write_token_files(corpus(spark, texts), path, folder)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for row, text in zip(got, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_a_long_document_leaves_room_for_other_samples(spark, tmp_path, monkeypatch):
    first, seen = spark.range(9).orderBy(F.xxhash64("id")).first().id, []
    monkeypatch.setattr(token_files, "SAMPLE_BYTES", 1000)
    monkeypatch.setattr(token_files, "train_dictionary", lambda samples: seen.extend(samples) or b"")
    docs = corpus(spark, ["oak " * 900 if i == first else "ash" for i in range(9)])
    token_files.write_token_files(docs, token_files.default_tokenizer(), str(tmp_path / "tokens"))
    assert len(seen) == 8


def test_one_document_is_read_by_its_index(tmp_path):
    fs, base = token_files._open_folder(str(tmp_path))
    writer = token_files.TokenFileWriter(fs, f"{base}/a.tokens", b"")
    for doc in (3, 8):
        writer.add(doc, np.arange(doc, dtype="<u4").tobytes())
    writer.close()
    file = token_files.TokenFile(fs, f"{base}/a.tokens", b"")
    assert file.find(8).tolist() == list(range(8)) and file.find(4) is None
    with pytest.raises(ValueError):
        token_files.TokenFile(fs, f"{base}/a.tokens", b"another dictionary")


@pytest.mark.parametrize("operator", [
    repeats.without_repeats, simhash.near_duplicates, simhash.keep_one_per_group, mixing.mix_sizes, mixing.mix_documents,
    lambda d: token_files.encode_documents(d, token_files.default_tokenizer()),
    lambda d: decontamination.benchmark_hits(d, d.selectExpr("doc_id as item_id", "text")),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_word_encoder_forgets_without_changing_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    encoder = token_files.WordEncoder(tokenizer)
    for text in ["one two three four", "one five", "one two six seven", None, "six one eight nine ten", "two one"]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_word_encoder_agrees_with_the_tokenizer_on_every_kind_of_word():
    """Made-up words: each Latin character in several places, contractions, added tokens, other scripts."""
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    assert token_files.PieceEncoder.suits(tokenizer)
    words = [form.format(chr(c)) for c in range(0x21, 0x250) for form in ("{}", "Ab{}c", "{0}{0}x'S1", "don't{}")]
    words += ["<|endoftext|>", "a<|startoftext|>B", "I'LL'd", "e\u0301a", "\u4f60\u597d,ok", "x\u00a0y", "\u00a0", "\x1c", "a\x85b", "\u0130I"]
    encoder = token_files.WordEncoder(tokenizer)
    for text in [*words, " ".join(words)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], text


def test_pipeline_keeps_clean_documents_and_columns_with_any_name(spark, tmp_path):
    """Made-up documents: two near copies, one that holds the benchmark item, an empty one."""
    rng = random.Random(11)
    item, copied = prose(rng, 30), prose(rng, 80)
    texts = [prose(rng, 60) for _ in range(12)] + [copied, copied + " ", item, None]
    docs = corpus(spark, texts, ("a",))
    for name in ("bad", "contaminated", "_row", "ranges", "_ranges"):
        docs = docs.withColumn(name, F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    passed = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        passed = step(spark, passed, str(tmp_path))
        assert passed.columns == docs.columns, name
    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in written} == set(range(13))
