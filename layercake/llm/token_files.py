"""Documents as token ids in compressed binary files that give quick access to each.

A token file holds one zstandard frame per document, of its ids as little-endian
unsigned 32-bit integers. All files share one dictionary, trained on id arrays,
so that short documents compress well on their own. Layout, little-endian:

    magic "LCTOKEN1" | SHA-256 of the dictionary | frames ...
    per document: doc_id int64 | frame offset int64 | number of ids int64
    number of documents int64

Files are written under a temporary name and then renamed, so a task that is run
again replaces its file and leaves no half-written one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from layercake.llm.tables import read_table
from layercake.session import scratch_path

END_ID = 2
END = struct.pack("<I", END_ID)
MAGIC = b"LCTOKEN1"
HEADER_BYTES = len(MAGIC) + 32
ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n", "<i8")])
FILE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on up to so many documents and bytes of ids.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_BYTES = 8 << 20
LEVEL = 3
#: Stands for a null id; the least long, so that such documents come first.
NO_ID = -(1 << 63)
#: Encoded words and pieces of words that each worker remembers.
REMEMBERED_WORDS = 500_000
REMEMBERED_PIECES = 250_000
#: Visible characters up to Latin Extended-A: composed already, and no white space.
LATIN = "!-~\xa1-\u017f"
LETTERS_TO = "".join(map(chr, range(0x180)))
#: Byte-level vocabularies write visible Latin-1 bytes as themselves, the others as U+0100 onwards in turn.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


def default_tokenizer() -> str:
    """The word-wise tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder that Spark names by URI or by path."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """Encodes words of Latin letters, digits and signs without the tokenizer's own passes over them.

    For tokenizers that lower-case, cut words by a pattern and spell the pieces by
    bytes: such words need no other normalizing, so the pattern cuts them here and
    only new pieces go to the tokenizer's model. Any other word, and any that holds
    a token added to the vocabulary, is left to the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        parts = json.loads(tokenizer.to_str())
        self.unsuited = re.compile("|".join([f"[^{LATIN}]", *(re.escape(t["content"]) for t in parts["added_tokens"])])).search
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":  # only Latin words come here, so these letters and numbers are all there are
            pattern = pattern.replace(f"\\p{{{kind}}}", "".join(c for c in LETTERS_TO if unicodedata.category(c)[0] == kind))
        self.cut = re.compile(pattern).findall
        # The pattern keeps words whole that have letters only, if it does so with a long one.
        self.keeps_letters = (self.cut(string.ascii_lowercase * 99) == [string.ascii_lowercase * 99]
                              and not any(t["content"].isalpha() for t in parts["added_tokens"]))
        options = {k: v for k, v in parts["model"].items() if k not in ("type", "vocab", "merges") and v is not None}
        # Pieces are remembered here; the model's own memory would only slow it down.
        model = BPE(parts["model"]["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                              for m in parts["model"]["merges"]], cache_capacity=0, **options)

        @lru_cache(maxsize=REMEMBERED_PIECES)
        def piece_ids(piece: str) -> bytes:
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
            return _packed([t.id for t in model.tokenize(piece)])
        self.piece_ids = piece_ids

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Whether the tokenizer works in these steps and no others."""
        parts = json.loads(tokenizer.to_str())
        steps = [[step["type"] for step in (parts[kind] or {}).get(name, [])]
                 for kind, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        if steps != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] or parts["model"]["type"] != "BPE":
            return False
        blanks, (split, spell) = parts["normalizer"]["normalizers"][1], parts["pre_tokenizer"]["pretokenizers"]
        return (blanks["pattern"] == {"Regex": r"\s+"} and "Regex" in split["pattern"] and split["invert"]
                and split["behavior"] == "Removed" and not spell["add_prefix_space"] and not spell["use_regex"])

    def encode(self, word: str) -> bytes:
        """The ids of a word that is not ``unsuited``."""
        word = word.lower()
        if self.keeps_letters and word.isalpha():
            return self.piece_ids(word)
        pieces = self.cut(word)
        return self.piece_ids(pieces[0]) if len(pieces) == 1 else b"".join(map(self.piece_ids, pieces))


class WordEncoder(dict[bytes, bytes]):
    """Encodes texts by a tokenizer that drops white space, word by word.

    As no token spans white space, the ids of a text are those of its words in
    turn. Most words recur, so this dictionary remembers their ids; once it is full,
    its words become ``older`` and are forgotten unless they recur before it is full again.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.pieces = PieceEncoder(tokenizer) if PieceEncoder.suits(tokenizer) else None
        self.plain = self.pieces.piece_ids if self.pieces and self.pieces.keeps_letters else None
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.plain and word.isalpha():  # of bytes, true for letters in ASCII only
                ids = self[word] = self.plain(word.lower().decode())
                return ids
            text = word.decode()
            if self.pieces and not self.pieces.unsuited(text):
                ids = self.pieces.encode(text)
            else:
                ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids and the end id, as little-endian unsigned 32-bit integers; null is empty."""
        if len(self) > REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split())) + END


def train_dictionary(samples: Iterable[bytes]) -> bytes:
    """A zstandard dictionary from id arrays; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(samples)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


class TokenFileWriter:
    """Writes one token file of the given dictionary."""

    def __init__(self, fs: pafs.FileSystem, path: str, dictionary: bytes) -> None:
        self.fs, self.path, self.draft = fs, path, f"{path}.{uuid.uuid4().hex}.tmp"
        self.out = fs.open_output_stream(self.draft)
        self.out.write(MAGIC + hashlib.sha256(dictionary).digest())
        self.entries: list[tuple[int, int, int]] = []
        self.position = HEADER_BYTES
        self.pack = zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.pack.compress(ids)
        self.out.write(frame)
        self.entries.append((doc_id, self.position, len(ids) // 4))
        self.position += len(frame)

    def close(self) -> None:
        self.out.write(np.array(self.entries, ENTRY).tobytes() + struct.pack("<q", len(self.entries)))
        self.out.close()
        self.fs.move(self.draft, self.path)


class TokenFile:
    """Reads a token file: its index at once, its documents one by one."""

    def __init__(self, fs: pafs.FileSystem, path: str, dictionary: bytes) -> None:
        self.file = fs.open_input_file(path)
        head, size = self.file.read_at(HEADER_BYTES, 0), self.file.size()
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        n, = struct.unpack("<q", self.file.read_at(8, size - 8))
        self.frames_end = size - 8 - n * ENTRY.itemsize
        self.index = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, self.frames_end), ENTRY)
        self.unpack = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, place: int) -> bytes:
        """The ids of the document at a place in the index."""
        start = int(self.index["offset"][place])
        end = int(self.index["offset"][place + 1]) if place + 1 < len(self.index) else self.frames_end
        return self.unpack.decompress(self.file.read_at(end - start, start))

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if the file does not hold it."""
        place = int(np.searchsorted(self.index["doc_id"], doc_id))
        if place == len(self.index) or self.index["doc_id"][place] != doc_id:
            return None
        return np.frombuffer(self.ids(place), "<u4")


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode every text and write token files to ``folder``; returns a manifest.

    ``tokenizer_path`` is a ``tokenizers`` file that drops white space. Documents
    are in ascending order of ``doc_id`` within and across files; equal ids are
    ordered by text. A null text is empty and has only the end id; rows with a
    null id come first. The manifest has a row per
    file: ``file``, ``part``, ``number`` (its order), ``n_docs`` and ``n_ids``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = map(_encoder(sent.value).encode, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])
    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE_DOCUMENTS)
    samples, taken = [], 0
    for row in sample.select("text").mapInArrow(encode, "ids binary").toLocalIterator():
        if taken + len(row.ids) <= SAMPLE_BYTES:
            taken += len(row.ids)
            samples.append(bytes(row.ids))
    dictionary = train_dictionary(samples)
    fs, base = _open_folder(folder)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open_folder(folder)
        part, done, writer = TaskContext.get().partitionId(), [], None
        encoder = _encoder(sent.value)

        def finish() -> None:
            writer.close()
            done.append({"file": writer.path.rpartition("/")[2], "part": part, "number": len(done),
                         "n_docs": len(writer.entries), "n_ids": sum(n for _, _, n in writer.entries)})
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    writer = TokenFileWriter(fs, f"{base}/part-{part:05d}-{len(done):04d}.tokens", dictionary)
                writer.add(NO_ID if doc_id.as_py() is None else doc_id.as_py(), encoder.encode(text.as_py()))
                if writer.position >= FILE_BYTES:
                    finish()
                    writer = None
        if writer is not None:
            finish()
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema(
            [("file", pa.string()), *((c, pa.int64()) for c in ("part", "number", "n_docs", "n_ids"))]))
    manifest = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                .mapInArrow(write, "file string, part long, number long, n_docs long, n_ids long"))
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` is the number of ids before the document in the order of the files.
    """
    def of(place: int, ids: bytes, start: int) -> dict:
        return {"start": start, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
    return read_documents(spark, folder, of, "start long, n_tokens long, ids_crc32 long")


def read_documents(spark: SparkSession, folder: str, describe: Callable[[int, bytes, int], dict],
                   columns: str) -> DataFrame:
    """``doc_id`` and what ``describe(place in file, ids, start)`` gives for every document."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    placed = manifest.withColumn("start", F.sum("n_ids").over(
        Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_ids"))
    fs, base = _open_folder(folder)
    with fs.open_input_file(f"{base}/dictionary") as f:
        dictionary = f.read()
    schema = f"doc_id long, {columns}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source, rows = TokenFile(fs, f"{base}/{name}", dictionary), []
                for place, entry in enumerate(source.index):
                    rows.append({"doc_id": int(entry["doc_id"]), **describe(place, source.ids(place), start)})
                    start += int(entry["n"])
                yield pa.RecordBatch.from_pylist(rows)
    return (placed.select("file", "start").repartition(F.col("file")).mapInArrow(read, schema)
            .withColumn("doc_id", F.when(F.col("doc_id") != F.lit(NO_ID), F.col("doc_id"))))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and describe them as read back."""
    folder = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer_path, folder)
    return read_token_files(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids in the token files."""
    return encode_documents(read_table(spark, source_dir, "documents"), default_tokenizer())
