"""Quality rules for documents, with the frequency of lines across a host's documents.

A line that very many documents of one host share is page furniture, not text. Words in such lines don't count, and
a document of which too little is left is rejected. Lines are compared by the hash of their words in lower case, and
copies of one text count as one document, so a text that is merely copied often keeps its lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import FOLDED, GOLDEN, SYMBOLS, Words, covered, part_hashes, repeated, running, windows
from cairn.llm.shared import as_table, kept
from cairn.llm.tokens import slices

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOL_BYTES = np.isin(np.arange(256), [*b"#*$%&|<>"])
PHRASE = 5


def full_lines(words: Words) -> tuple[np.ndarray, ...]:
    """First byte, end (before the line break), text number, first word and end word of each line that has words."""
    breaks = np.flatnonzero(words.data == 10)
    begins = np.union1d(words.texts[:-1], breaks + 1)
    begins = begins[begins < len(words.data)]
    ends = np.append(begins[1:], len(words.data))
    text = np.searchsorted(words.texts, begins, side="right") - 1
    ends -= (ends > begins) & (words.data[ends - 1] == 10)
    low, high = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    full = high > low
    return tuple(x[full] for x in (begins, ends, text, low, high))


def measure(documents: DataFrame, host: str) -> DataFrame:
    """Per document: its measures, a hash of its words, and the hash and word count of each distinct line."""
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def measured(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text"), 1 << 20):
                words = Words(texts)
                of = words.text_of().astype(np.uint64)
                hashes = words.hashes()
                starts, found = windows(hashes, words.first, PHRASE)
                shared, _ = repeated(found + of[starts] * GOLDEN)
                phrases = covered(starts[shared], PHRASE, len(of))

                begins, ends, text, low, high = full_lines(words)
                _, again = repeated(part_hashes(running(SYMBOLS[words.data]), begins, ends) + text.astype(np.uint64) * GOLDEN)
                folded = running(words.hashes(FOLDED))
                lines = part_hashes(folded, low, high)
                _, seen = repeated(lines + text.astype(np.uint64) * GOLDEN)
                sizes = high - low
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                columns = [
                    words.counts,
                    per_text(words.inside & ((words.data & 0xC0) != 0x80), words.texts),
                    per_text(SYMBOL_BYTES[words.data], words.texts),
                    per_text(again, bounds),
                    per_text(phrases, words.first),
                ]
                # A line that a document repeats is listed once, with the words of all its occurrences.
                order = np.lexsort((lines, text))
                heads = np.flatnonzero(~seen[order])
                offsets = pa.array(np.searchsorted(text[order][heads], np.arange(len(texts) + 1)).astype(np.int32))
                totals = np.add.reduceat(sizes[order], heads) if len(heads) else np.empty(0, np.int64)
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("host"), *(pa.array(x.astype(np.int64)) for x in columns),
                     pa.array(part_hashes(folded, words.first[:-1], words.first[1:]).view(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(lines[order][heads].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(totals.astype(np.int32)))],
                    names=["doc_id", "host", *(x.split()[0] for x in MEASURES.split(", ")), "text_hash", "lines", "line_words"])

    return documents.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        measured, f"doc_id long, host string, {MEASURES}, text_hash long, lines array<long>, line_words array<int>")


def judge(documents: DataFrame, host: str = "source", least_documents: int = 30, most_share: float = 0.05,
          least_left: float = 0.2) -> DataFrame:
    """Measures and verdict of every document.

    A line is over the limit if it stands in at least `least_documents` different texts of a host and in more than
    `most_share` of them. A document is rejected (kept is false) if it has under 10 words, if over a fifth of its words
    lie in repeated 5-word phrases, or if lines over the limit hold so many of its words that less than `least_left`
    remain. Null texts count as empty; documents without a host form a host of their own.

    Returns doc_id, the measures, base_failed, n_frequent_line_words, frequent_lines (hashes of its lines over the limit,
    null if it has none) and kept.
    """
    measured = kept(measure(documents, host))
    by_host = measured.groupBy("host").agg(F.countDistinct("text_hash").alias("host_texts"))
    lines = (measured.select("host", "text_hash", F.explode("lines").alias("line"))
             .groupBy("host", "line").agg(F.countDistinct("text_hash").alias("texts"))
             .where(F.col("texts") >= least_documents).alias("l")
             .join(by_host.alias("h"), F.expr("l.host <=> h.host"))
             .where(F.col("texts") > most_share * F.col("host_texts"))
             .select("l.host", "line"))
    frequent = as_table(lines, "frequent-lines")

    listed = measured.select("doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    lost = (listed.select("doc_id", "host", "x.lines", "x.line_words").alias("d")
            .join(frequent.alias("f"), F.expr("d.lines = f.line AND d.host <=> f.host"))
            .groupBy("doc_id").agg(F.sum("line_words").alias("n_frequent_line_words"), F.collect_set("line").alias("frequent_lines")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_line_words")
    return (measured.drop("host", "text_hash", "lines", "line_words").join(lost, "doc_id", "left")
            .fillna(0, ["n_frequent_line_words"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= least_left * F.col("n_words"))))


def without_frequent_lines(documents: DataFrame, **limits) -> DataFrame:
    """The documents that judge keeps, with all their columns, but without their lines over the limit.

    A line goes with its line break; all other text stays as it is. Of rows that share a doc_id, all stay if one is kept,
    and each loses the lines of them all. Rows without a doc_id go.
    """
    verdicts = (judge(documents, **limits).where("kept").groupBy("doc_id")
                .agg(F.flatten(F.collect_list("frequent_lines")).alias("_frequent")))

    columns = documents.columns

    def cleaned(batches):
        for batch in batches:
            place = batch.schema.names.index("text")
            listed = batch.column("_frequent")
            for at, texts in slices(batch.column("text"), 1 << 20):
                rows = batch.slice(at, len(texts))
                frequent = listed.slice(at, len(texts))
                sizes = pc.list_value_length(frequent).to_numpy(zero_copy_only=False)
                if sizes.any():
                    words = Words(texts)
                    begins, ends, text, low, high = full_lines(words)
                    lines = part_hashes(running(words.hashes(FOLDED)), low, high) + text.astype(np.uint64) * GOLDEN
                    over = (frequent.flatten().to_numpy().view(np.uint64)
                            + np.repeat(np.arange(len(texts), dtype=np.uint64), sizes) * GOLDEN)
                    gone = np.isin(lines, over)
                    change = np.zeros(len(words.data) + 2, np.int64)
                    broken = np.append(words.data, 0)[ends] == 10
                    np.add.at(change, begins[gone], 1)
                    np.add.at(change, (ends + broken)[gone], -1)
                    left = np.cumsum(change)[:len(words.data)] == 0
                    bounds = words.texts.tolist()
                    rows = rows.set_column(place, "text", pa.array(
                        [words.data[a:b][left[a:b]].tobytes().decode() for a, b in zip(bounds, bounds[1:])], pa.string()))
                yield rows.select(columns)

    return documents.join(verdicts, "doc_id").select(*columns, "_frequent").mapInArrow(cleaned, documents.schema)
