"""Removing passages that stand in an earlier document already.

A passage is any run of `width` symbols (words or bytes), wherever it starts. Every passage holds its smallest hash of
`gram` symbols, its anchor. Neighbouring passages mostly share one, so a text falls into short stretches with an anchor
each, and equal passages always have equal anchors:

1. Stretches are compared by anchor. An equal stretch in an earlier place makes a stretch a repeat as a whole. If all
   stretches with an anchor are equal, the first one is new text. Only anchors with different stretches are left open.
   Each task settles the repeats among its own texts first, some megabytes at a time, so a passage of very many documents
   is sent a few times a task.
2. Open stretches are split by longer anchors and compared again, at last by anchors as long as a passage.
3. Each text drops what its repeats cover.

Places travel as packed columns, one row for many places, sorted into buckets by hash on the way there and into groups of
documents on the way back. The texts themselves are shuffled once, into groups of a size that doesn't grow with the input.

Rows with the same doc_id count as documents one after another, in an order that their texts give. Those without a doc_id
come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import SYMBOLS, Words, part_hashes, running
from cairn.llm.shared import as_table
from cairn.llm.tokens import slices

#: Bytes of text that are hashed at once. Each takes some 100 bytes of memory meanwhile.
SLICE = 1 << 18
#: About how many bytes of text a group of documents holds, and how many a task settles at once.
GROUP_BYTES = 8 << 20
MARK_COLUMNS = "key int, doc_ids binary, starts binary, counts binary, kinds binary"
SENT_COLUMNS = "key int, doc_ids binary, starts binary, counts binary, anchors binary, hashes binary, kinds binary"
MARKS = [x.split()[0] for x in MARK_COLUMNS.split(", ")]
SENT = pa.schema([(x.split()[0], pa.int32() if x.endswith(" int") else pa.binary()) for x in SENT_COLUMNS.split(", ")])
REPEAT, OPEN = 1, 2


def packed(values: np.ndarray, size: int) -> bytes:
    """The lowest `size` bytes of each value, all first bytes first, which compresses well."""
    return np.ascontiguousarray(values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpacked(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The values (int64) of all rows of a packed column."""
    parts = [np.empty(0, np.int64)]
    for data in column.to_pylist():
        planes = np.frombuffer(data, np.uint8).reshape(size, -1)
        whole = np.zeros((planes.shape[1], 8), np.uint8)
        whole[:, :size] = planes.T
        parts.append(whole.view("<i8")[:, 0])
    return np.concatenate(parts)


def dealt(keys: np.ndarray, columns: dict[str, tuple[np.ndarray, int]]) -> pa.Table:
    """One row for each key: key and its packed columns."""
    order = np.argsort(keys, kind="stable")
    heads, begins = np.unique(keys[order], return_index=True)
    ends = np.append(begins[1:], len(keys))
    table = {"key": pa.array(heads.astype(np.int32))}
    for name, (values, size) in columns.items():
        values = values[order]
        table[name] = pa.array([packed(values[a:b], size) for a, b in zip(begins, ends)], pa.binary())
    return pa.table(table)


class Symbols:
    """The symbols of some texts as hashes; first: number of each text's first one."""

    def __init__(self, texts: pa.LargeStringArray, bytewise: bool):
        self.words = Words(texts)
        self.first = self.words.texts if bytewise else self.words.first
        self.sums = running(SYMBOLS[self.words.data] if bytewise else self.words.hashes())

    def stretches(self, width: int, gram: int, among: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """text, start, number of passages, anchor and hash of each stretch; `among` marks the passages to look at."""
        size = len(self.sums) - 1
        counts = np.maximum(np.diff(self.first) - width + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(counts.sum()) + np.repeat(self.first[:-1] - (np.cumsum(counts) - counts), counts)
        if among is not None:
            text, starts = text[among[starts]], starts[among[starts]]
        if not len(starts):
            return (starts,) * 3 + (np.empty(0, np.uint64),) * 2
        low = part_hashes(self.sums, np.arange(size - gram + 1), np.arange(gram, size + 1))
        place = np.arange(len(low))
        span, wanted = 1, width - gram + 1
        while span < wanted:
            step = min(span, wanted - span)
            left = low[:-step] <= low[step:]
            low, place = np.where(left, low[:-step], low[step:]), np.where(left, place[:-step], place[step:])
            span += step
        new = np.ones(len(starts), bool)
        new[1:] = (place[starts[1:]] != place[starts[:-1]]) | (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        lengths = np.diff(np.append(heads, len(starts)))
        begins = starts[heads]
        return text[heads], begins, lengths, low[begins], part_hashes(self.sums, begins, begins + lengths + width - 1)


def first_of(keys: tuple[np.ndarray, ...], docs: np.ndarray, starts: np.ndarray, within: bool) -> np.ndarray:
    """Whether each place has no equal one before it: in a smaller document or, if `within`, earlier in the same one."""
    order = np.lexsort((starts, docs, *keys))
    new = np.ones(len(docs), bool)
    new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    if not within:
        heads = np.flatnonzero(new)
        new = docs[order] == np.repeat(docs[order][heads], np.diff(np.append(heads, len(docs))))
    first = np.empty(len(docs), bool)
    first[order] = new
    return first


def places(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> dict[str, tuple[np.ndarray, int]]:
    return {"doc_ids": (docs, 8), "starts": (starts, 5), "counts": (counts, 2)}


def sent(found: list[tuple[np.ndarray, ...]], buckets: int, within: bool,
         known: list[tuple[np.ndarray, ...]] = ()) -> pa.Table:
    """Stretches on their way to the bucket of their anchor, and known repeats on their way to their texts.

    Stretches that repeat another one of these are known at once. A bucket holds few enough for shorter hashes.
    """
    docs, starts, counts, anchor, content = (np.concatenate(x) for x in zip(*found))
    first = first_of((content,), docs, starts, within)
    again = tuple(np.concatenate(x) for x in zip((docs[~first], starts[~first], counts[~first]), *known))
    docs, starts, counts, anchor, content = (x[first] for x in (docs, starts, counts, anchor, content))
    tables = [SENT.empty_table(), dealt((anchor % np.uint64(buckets)).astype(np.int64), places(docs, starts, counts) | {
        "anchors": ((anchor >> np.uint64(32)).view(np.int64), 4), "hashes": (content.view(np.int64), 6)}),
        dealt(again[0] % buckets, places(*again) | {"kinds": (np.full(len(again[0]), REPEAT), 1)})]
    return pa.concat_tables(tables, promote_options="default").select(SENT.names)


def anchored(batches: Iterable[pa.RecordBatch], width: int, gram: int, buckets: int, bytewise: bool,
             within: bool) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts (columns: number, text), settled for GROUP_BYTES at a time, however large a batch is."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, part in slices(batch.column(1), GROUP_BYTES):
            found = []
            for at, texts in slices(part, SLICE):
                symbols = Symbols(texts, bytewise)
                text, begins, *rest = symbols.stretches(width, gram)
                found.append((ids[first + at + text], begins - symbols.first[text], *rest))
            yield from sent(found, buckets, within).to_batches()


def numbered(documents: DataFrame, number: str) -> tuple[DataFrame, int]:
    """The documents with a column `number`, unique and in the order of doc_id, and the bytes of all texts."""
    size, most, unnamed = documents.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size"),
    ).agg(F.sum("size"), F.max("rows"), F.max(F.col("doc_id").isNull())).first()
    if not unnamed and (most or 0) <= 1:
        return documents.withColumn(number, F.col("doc_id").cast("long")), size or 0
    # Numbers given along a sort hold only for that run of it, so they are written down.
    in_order = documents.sort(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return as_table(in_order.withColumn(number, F.monotonically_increasing_id()), "numbered-documents"), size or 0


def repeat_finder(documents: DataFrame, width: int, bytewise: bool, within: bool,
                  finish: Callable[[pa.Table, Symbols, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Calls finish(rows, symbols, covered) for all documents, with the symbols that repeated passages cover."""
    unused = "_" * max(map(len, documents.columns))  # no column has a longer name
    group, number = f"{unused}group", f"{unused}number"
    documents, size = numbered(documents, number)
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES) | 1
    first_gram, *grams = 2 * width // 5, 7 * width // 10, width

    def judge(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_valid(table["kinds"])).select(MARKS)
        table = table.filter(pc.is_null(table["kinds"]))
        docs, starts, counts = unpacked(table["doc_ids"], 8), unpacked(table["starts"], 5), unpacked(table["counts"], 2)
        anchor, content = unpacked(table["anchors"], 4), unpacked(table["hashes"], 6)
        first = first_of((content, anchor), docs, starts, within)
        order = np.lexsort((content, anchor))
        heads = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1])[:len(order)])
        last = np.append(heads[1:], len(order))[:len(heads)] - 1
        mixed = np.empty(len(docs), bool)
        mixed[order] = np.repeat(content[order][heads] != content[order][last], last - heads + 1)
        told = ~first | mixed
        found = dealt(docs[told] % buckets, places(docs[told], starts[told], counts[told])
                      | {"kinds": (np.where(first, OPEN, REPEAT)[told], 1)})
        return pa.concat_tables([known, found.select(MARKS)])

    def located(rows: pa.Table, marks: pa.Table):
        """(rows, numbers, symbols, and the text, place, passages and kind of the marks) of each slice of a group's texts."""
        ids = rows[number].to_numpy()
        rows = rows.drop_columns([group, number])
        docs = unpacked(marks["doc_ids"], 8)
        columns = [unpacked(marks["starts"], 5), unpacked(marks["counts"], 2), unpacked(marks["kinds"], 1)]
        by_id = np.argsort(ids)
        row = by_id[np.searchsorted(ids[by_id], docs)] if len(docs) else docs
        order = np.argsort(row, kind="stable")
        row, columns = row[order], [x[order] for x in columns]
        for at, texts in slices(rows["text"], SLICE):
            symbols = Symbols(texts, bytewise)
            own = slice(*np.searchsorted(row, [at, at + len(texts)]))
            text = row[own] - at
            starts, counts, kinds = (x[own] for x in columns)
            yield rows.slice(at, len(texts)), ids[at:at + len(texts)], symbols, text, starts + symbols.first[text], counts, kinds

    def spread(begins: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
        """Whether each of `size` places is within one of the runs."""
        change = np.zeros(size + 1, np.int64)
        np.add.at(change, begins, 1)
        np.add.at(change, begins + lengths, -1)
        return np.cumsum(change[:-1]) > 0

    def narrowed(gram: int):
        """Splits open stretches by longer anchors. Repeats that are known already pass through their group's bucket."""
        def split(rows: pa.Table, marks: pa.Table) -> pa.Table:
            found, known = [], []
            for _, docs, symbols, text, begins, counts, kinds in located(rows, marks):
                left = kinds == OPEN
                among = spread(begins[left], counts[left], symbols.first[-1])
                new, places_, *rest = symbols.stretches(width, gram, among)
                found.append((docs[new], places_ - symbols.first[new], *rest))
                text, begins = text[~left], begins[~left]
                known.append((docs[text], begins - symbols.first[text], counts[~left]))
            return sent(found, buckets, within, known) if found else SENT.empty_table()
        return split

    def drop(rows: pa.Table, marks: pa.Table) -> pa.Table:
        results = []
        for part, _, symbols, text, begins, counts, kinds in located(rows, marks):
            # Stretches still open are single passages whose shortened anchor another one happens to have.
            again = kinds == REPEAT
            results.append(finish(part, symbols, spread(begins[again], counts[again] + width - 1, symbols.first[-1])))
        return pa.concat_tables(results)

    # Every step reads the same grouping of the texts, so Spark shuffles them once.
    texts = documents.withColumn(group, F.pmod(number, F.lit(buckets)).cast("int")).groupBy(group)
    stretches = documents.select(number, "text").mapInArrow(
        lambda batches: anchored(batches, width, first_gram, buckets, bytewise, within), SENT_COLUMNS)
    marks = stretches.groupBy("key").applyInArrow(judge, MARK_COLUMNS)
    for gram in grams:
        stretches = texts.cogroup(marks.groupBy("key")).applyInArrow(narrowed(gram), SENT_COLUMNS)
        marks = stretches.groupBy("key").applyInArrow(judge, MARK_COLUMNS)
    return texts.cogroup(marks.groupBy("key")).applyInArrow(drop, schema)


def kept_bytes(symbols: Symbols, gone: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """How many symbols each text lost, and what is left of its bytes."""
    bounds = symbols.first
    lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
    data = symbols.words.data
    return lost, [data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes()
                  for a, b, n in zip(bounds[:-1].tolist(), bounds[1:].tolist(), lost)]


def digests(texts: list[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(x).hexdigest() for x in texts])


def repeated_bytes(documents: DataFrame, width: int = 50) -> DataFrame:
    """What each document loses if bytes go that `width`-byte passages of documents with smaller doc_ids cover.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256. Null texts are empty.
    """
    def finish(rows, symbols, gone):
        lost, left = kept_bytes(symbols, gone)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = symbols.first[:-1][symbols.first[:-1] < len(gone)]
        begins[edges] = gone[edges]
        spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[symbols.first])
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": np.diff(symbols.first), "n_removed": lost, "n_spans": spans,
                         "kept_sha256": digests(left)})

    return repeat_finder(documents.select(F.col("doc_id").cast("long"), "text"), width, True, False, finish,
                         "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_bytes(documents: DataFrame, width: int = 50) -> DataFrame:
    """The documents without those bytes; characters that were cut apart go, and so do documents with nothing left."""
    def finish(rows, symbols, gone):
        _, left = kept_bytes(symbols, gone)
        texts = pa.array([x.decode("utf-8", "ignore") for x in left], pa.string())
        return rows.set_column(rows.column_names.index("text"), "text", texts)

    found = repeat_finder(documents, width, True, False, finish, documents.schema)
    return found.where("text <> ''")


def repeated_words(documents: DataFrame, width: int = 20) -> DataFrame:
    """What each document loses if words go that `width`-word passages cover which stand earlier already.

    Earlier means in a document with a smaller doc_id, or before in the same one. Returns doc_id, n_words, n_removed and
    kept_sha256, of the kept words joined by spaces. Null texts have no words.
    """
    def finish(rows, symbols, gone):
        words = symbols.words
        lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        sizes = words.ends - words.starts + 1
        begins = np.cumsum(sizes[~gone]) - sizes[~gone]
        copied = np.empty(int(sizes[~gone].sum()), np.uint8)
        at = np.arange(len(copied)) + np.repeat(words.starts[~gone] - begins, sizes[~gone])
        copied[:] = np.append(words.data, 0)[at]
        copied[begins + sizes[~gone] - 1] = 32
        bounds = np.concatenate([[0], np.cumsum(np.where(gone, 0, sizes))])[words.first]
        left = [copied[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.table({"doc_id": rows["doc_id"], "n_words": words.counts, "n_removed": lost, "kept_sha256": digests(left)})

    return repeat_finder(documents.select(F.col("doc_id").cast("long"), "text"), width, False, True, finish,
                         "doc_id long, n_words long, n_removed long, kept_sha256 string")
