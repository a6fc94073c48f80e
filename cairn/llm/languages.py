"""Language of documents by cross-parsing: the text is cut into the longest phrases that a language's sample contains.

A suffix automaton of the sample knows every phrase in it. Read from its start, it follows the text for as long as the
phrase stands somewhere in the sample; then the next phrase begins. The language whose sample needs the fewest phrases, for
its size, wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents a language, and characters of each, that its sample is made of. More make it slower, not much better.
SAMPLE_DOCUMENTS = 40
SAMPLE_CHARACTERS = 800
# Texts are read in strips of this many symbols side by side; a phrase ends with its strip.
STRIP = 256
SYMBOLS_AT_ONCE = 1_000_000
FOUND = "doc_id long, lang_pred string, score double"


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the automaton that reads every phrase of `text`: a row per state (0 is the start), -1 for none."""
    following, link, longest, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            there = following[at][symbol]
            if longest[there] == longest[at] + 1:
                link[state] = there
            else:
                copy = len(following)
                following.append(dict(following[there]))
                longest.append(longest[at] + 1)
                link.append(link[there])
                while at >= 0 and following[at].get(symbol) == there:
                    following[at][symbol] = copy
                    at = link[at]
                link[there] = link[state] = copy
        last = state
    table = np.full((len(following), symbols), -1, np.int64)
    for state, steps in enumerate(following):
        table[state, list(steps)] = list(steps.values())
    return table


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


class Parser:
    """Samples of languages, read side by side. Symbols: 0 for anything between words, 1 for letters in no sample, 2 for what
    fills up a strip, then the samples' letters."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        points = [np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) for _, text in samples]
        known = np.unique(np.concatenate(points))
        known = known[letters()[known]]
        self.symbol = letters().astype(np.uint16)
        self.symbol[known] = np.arange(3, 3 + len(known))
        width = 3 + len(known)
        tables, self.starts, self.bits, offset = [], [], [], 0
        for text in points:
            text = self.without_runs(self.symbol[text])[0]
            table = suffix_automaton(text, width)
            # A step holds the next state's row, doubled, plus 1 if a phrase begins with it.
            first = np.where(table[0] >= 0, (table[0] + offset) * width, offset * width) * 2 + 1
            steps = np.where(table >= 0, (table + offset) * width * 2, first)
            steps[0] = first
            steps[:, 2] = offset * width * 2
            tables.append(steps)
            self.starts.append(offset * width * 2)
            # What it takes to point at a phrase in the sample. Small samples, which match little, gain nothing from their size.
            self.bits.append(np.log2(len(text) + width**2))
            offset += len(table)
        self.steps = np.concatenate(tables).ravel().astype(np.int32)

    @staticmethod
    def without_runs(symbols: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Symbols with one 0 for each run of them, and which were kept. Runs end at `breaks`."""
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        if breaks is not None:
            keep[breaks[breaks < len(symbols)]] = True
        return symbols[keep], keep

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by each language, and whether the text has a letter."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in lowered])
        starts = ends - [len(t) for t in lowered]
        has_letter = np.concatenate([[0], np.cumsum(letters()[points])])
        has_letter = has_letter[ends] > has_letter[starts]
        symbols, keep = self.without_runs(self.symbol[points], starts)
        place = np.concatenate([[0], np.cumsum(keep)])
        starts, sizes = place[starts], place[ends] - place[starts]
        strips = -(-sizes // STRIP)
        whose = np.repeat(np.arange(len(texts)), strips)
        if not len(whose):
            return np.zeros((len(texts), len(self.names)), np.int64), has_letter
        number = np.arange(len(whose)) - np.repeat(np.cumsum(strips) - strips, strips)
        begin = starts[whose] + number * STRIP
        at = begin + np.arange(STRIP)[:, None]
        rows = np.where(at < (starts + sizes)[whose], symbols[np.minimum(at, len(symbols) - 1)], 2).astype(np.int64)
        found = []
        for start in self.starts:
            step, count = np.full(len(whose), start), np.zeros(len(whose), np.int64)
            for row in rows:
                step = self.steps.take((step >> 1) + row)
                count += step & 1
            found.append(np.bincount(whose, count, len(texts)))
        return np.stack(found, axis=1).astype(np.int64), has_letter

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        total, any_letter = np.zeros((len(texts), len(self.names))), np.zeros(len(texts), bool)
        part, whose, size = [], [], 0

        def flush() -> None:
            if part:
                counts, has = self.phrases(part)
                np.add.at(total, whose, counts)
                np.logical_or.at(any_letter, whose, has)
        for i, text in enumerate(texts):
            for at in range(0, len(text), SYMBOLS_AT_ONCE):  # very long texts in pieces
                part.append(text[at:at + SYMBOLS_AT_ONCE])
                whose.append(i)
                size += len(part[-1])
                if size >= SYMBOLS_AT_ONCE:
                    flush()
                    part, whose, size = [], [], 0
        flush()
        needed = total * self.bits
        best = needed.argmin(1)
        lowest = needed[np.arange(len(texts)), best]
        needed[np.arange(len(texts)), best] = np.inf
        second = needed.min(1)
        score = np.where(any_letter, 1 - lowest / np.maximum(second, 1e-9), 0.0)
        return [self.names[b] if a else "und" for a, b in zip(any_letter, best)], score


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """Made once in each worker."""
    return Parser(samples)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents by the checksum of their id; no model learns from them, nor from those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def samples(documents: DataFrame, documents_each: int, characters: int) -> tuple[tuple[str, str], ...]:
    """Text of each language, from the labelled documents (doc_id, text, lang) whose ids have the smallest hashes.

    They are chosen without reading any text. What comes back is as large as the two limits allow for each language.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id").withColumn("number", F.row_number().over(first))
              .where(F.col("number") <= documents_each).select("lang", "doc_id").distinct())
    texts = (usable.select("lang", "doc_id", F.substring("text", 1, characters).alias("text"))
             .join(F.broadcast(chosen), ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text")))
    found: dict[str, list[str]] = {}
    for r in texts.orderBy("lang", "doc_id").collect():
        found.setdefault(r["lang"], []).append(r["text"] or "")
    joined = ((lang, "\n".join(parts)) for lang, parts in found.items())
    return tuple((lang, text) for lang, text in joined if any(map(str.isalpha, text)))


def identify(documents: DataFrame, labelled: DataFrame, documents_each: int = SAMPLE_DOCUMENTS,
             characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """The language of each document (doc_id, text), as learned from labelled ones (doc_id, text, lang).

    Returns doc_id, lang_pred and score: how many fewer phrases the best language needs than the next one, from 0 (equal; the
    name that sorts first wins) to 1. Texts that are null or have no letter, and all texts if nothing is labelled, get `und`
    and 0. A text in letters that no sample has gets score 0 too. Whole texts are read, however long.
    """
    known = samples(labelled, documents_each, characters)

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = parser(known).judge(texts) if known else (["und"] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])
    return documents.select("doc_id", "text").mapInArrow(run, FOUND)
