"""Fill-in-the-middle examples: texts cut in three and written with the middle last.

A model trained on them learns to fill a gap from what stands before and after it.
``psm`` writes prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain``
leaves the text as it is. Each piece follows its mark, so that the text can be
rebuilt from the output and its form.

Forms and cuts are drawn by a hash of the document id, so reruns agree. The pieces
are made by Arrow's compute functions over whole batches: code points become lists,
are flattened with the row they belong to, numbered within it, filtered by the piece
they fall into, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of texts that are cut, and of those written suffix first.
CUT_SHARE = 90
SPM_SHARE = 20
SEED = 1
#: Texts are cut in slices of about so many bytes; a longer one is a slice of its own.
SLICE_BYTES = 4 << 20


def code_points(texts: pa.StringArray) -> pa.ListArray:
    """Every text as a list of its code points; ``texts`` has no nulls."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_buffer()
    starts = np.flatnonzero((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, joined.size).astype(np.int32)), joined)
    return pa.ListArray.from_arrays(_offsets(pc.utf8_length(texts)), units)


def _offsets(sizes: pa.Array) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False))), pa.int32())


def pieces(texts: pa.StringArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, cut after ``first`` and ``second`` code points."""
    units = code_points(texts)
    flat, rows = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets.cast(pa.int64()), rows))
    after = [pc.greater_equal(ordinals, pc.take(cut, rows)) for cut in (first, second)]
    roles = [pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]]
    sizes = [first, pc.subtract(second, first), pc.subtract(pc.utf8_length(texts).cast(pa.int64()), second)]
    return [pc.binary_join(pa.ListArray.from_arrays(_offsets(size), pc.filter(flat, role)), "")
            for role, size in zip(roles, sizes)]


def write_examples(texts: pa.StringArray, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The output for every text; those of form ``plain`` may have null cuts."""
    cut = pc.not_equal(forms, "plain")
    prefix, middle, suffix = pieces(texts.filter(cut), first.filter(cut), second.filter(cut))
    written = pc.if_else(pc.equal(forms.filter(cut), "spm"),
                         pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                         pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    return pc.replace_with_mask(texts, cut, written)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _draw(n: int, seed: int) -> Column:
    """The n-th eight hex digits of a hash of the document id, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, cut_share: int = CUT_SHARE, spm_share: int = SPM_SHARE, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    Empty texts, and those that hold a mark already, stay plain, with null sizes. A
    null text is empty. Rows that share an id get the same draws, those without one
    too; repeated rows stay repeated. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("n") == 0) | marked | (_draw(2, seed) % 100 >= cut_share), "plain")
            .when(_draw(3, seed) % 100 < spm_share, "spm").otherwise("psm"))
    cuts = [_draw(i, seed) % (F.col("n") + 1) for i in (0, 1)]
    planned = (docs.select("doc_id", text.alias("text")).withColumn("n", F.char_length("text").cast("long"))
               .withColumn("form", form)
               .withColumns({"first": F.when(F.col("form") != "plain", F.least(*cuts)),
                             "second": F.when(F.col("form") != "plain", F.greatest(*cuts))}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _slices(batch):
                doc_id, text, n, form, first, second = some.columns
                yield pa.RecordBatch.from_arrays(
                    [doc_id, n, form, first, pc.subtract(second, first), write_examples(text, form, first, second)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    kind = dict(docs.dtypes)["doc_id"]
    return planned.mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        one = F.substring_index(output, second, 1)
        rest = F.substr(output, F.char_length(one) + len(second) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return F.substr(one, F.lit(len(first) + 1)), two, F.substr(rest, F.char_length(two) + len(MIDDLE) + 1)
    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix_first, prefix_second, last = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_second, last, suffix_first)).otherwise(output))


def document_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, source_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"))
