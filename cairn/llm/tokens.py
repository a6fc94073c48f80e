"""Tokenising Arrow text columns with a cache of word encodings."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
CACHE_WORDS = 400_000
MARK = " 0"
#: How a word may begin that follows MARK in one text.
FREE = re.compile(r"[ A-Za-z.,;:!?]")
#: Words encoded as one text: fewer cost more calls, more cost more in each.
JOINED = 20
#: Words of these letters only, with or without a space before them, need neither normalising nor splitting.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
PLAIN = re.compile(f" ?[{LETTERS}]+\\Z")
#: Further places between which no tokenizer merges: a single line break between other text and a letter, and what ends a
#: sentence or clause after a letter. Words are then known again whatever follows them.
CUTS = ((r"([^\s\x00])\n(\pL)", "\\1\n\x00\\2"), (r"(\pL)([.,;:!?\n])", "\\1\x00\\2"))
#: A space with white space on both sides (or at the end) belongs to a longer run, which must not be cut.
UNSAFE = r"[\s\x00\x0b\x1c-\x1f\x{85}\p{Z}] (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)|\x00"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES):
    """(first row, strings without nulls) in runs of rows of about `most` bytes; a longer text makes a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield first, column.slice(first, last - first)
        first, done = last, ends[last - 1]


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length], one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class WordTokenizer:
    """Encodes whole texts exactly as the tokenizer does, but each distinct word only once.

    Byte-level and word BPE never merge across a space that stands before a word, nor between a letter and the
    punctuation behind it, so a text's ids are those of its pieces cut there. Texts with longer runs of white space are
    encoded in one go.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.plain_mark, = self._encode([MARK[1:]], self.plain)[0]
        # How the model gets to see each letter, and a space before one.
        self.forms = str.maketrans({c: self._form(c) for c in LETTERS} | {" ": self._form(" a")[:-1]})
        self._clear()

    def _form(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.seen = np.zeros(1 << 16, np.int64)
        self.ids = np.empty(1 << 20, np.uint32)
        self.starts = np.empty(1 << 16, np.int64)
        self.lengths = np.empty(1 << 16, np.int64)
        self.used = 0

    def _forget(self) -> None:
        """Keep only words that came up in several texts' worth of words, at most half of what fits."""
        words, seen = list(self.known), self.seen[:len(self.known)]
        kept = np.flatnonzero(seen > 1)
        kept = np.sort(kept[np.argsort(-seen[kept], kind="stable")[:CACHE_WORDS // 2]])
        lengths, ids = self.lengths[kept], ragged_take(self.ids, self.starts[kept], self.lengths[kept])
        self._clear()
        if len(kept):
            self._remember([words[i] for i in kept.tolist()], ids, lengths)

    def _encode(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _encode_joined(self, words: list[str], mark: str, mark_id: int, tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has, from texts of many words with a mark behind each."""
        ids = np.concatenate(self._encode([mark.join(words[at:at + JOINED]) + mark for at in range(0, len(words), JOINED)], tokenizer))
        return ids[ids != mark_id], np.diff(np.flatnonzero(ids == mark_id), prepend=-1) - 1

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while first + len(words) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.seen = np.concatenate([self.seen, np.zeros_like(self.seen)])
            self.lengths = np.concatenate([self.lengths, np.empty_like(self.lengths)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[first:first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:first + len(words)] = lengths
        self.used += len(ids)
        self.known.update(zip(words, range(first, first + len(words))))

    def _words(self, words: list[str]) -> np.ndarray:
        """Cache number of each word, encoding those not seen yet.

        Words are encoded many at a time, with MARK behind each. Its id stands for a lone digit, so it comes from no
        word without that digit. Words that have it, or begin with what could join a digit before them, are encoded one by
        one.
        """
        if len(self.known) + len(words) > CACHE_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if PLAIN.match(w)]
        if plain:
            forms = [w.translate(self.forms) for w in plain]
            self._remember(plain, *self._encode_joined(forms, f" {MARK[1:]} ", self.plain_mark, self.plain))
        rest = [w for w in new if w not in self.known]
        joined = [w for w in rest if FREE.match(w) and MARK[1] not in w]
        if joined:
            self._remember(joined, *self._encode_joined(joined, MARK, self.mark, self.tokenizer))
        apart = [w for w in rest if not FREE.match(w) or MARK[1] in w]
        if apart:
            found = self._encode(apart)
            self._remember(apart, np.concatenate(found), np.array([len(ids) for ids in found], np.int64))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.seen[numbers] += 1
        return numbers

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (uint32), and how many each text has. Texts hold no nulls."""
        whole = np.flatnonzero(pc.match_substring_regex(texts, UNSAFE).to_numpy(zero_copy_only=False))
        if len(whole):
            mask = np.zeros(len(texts), bool)
            mask[whole] = True
            apart = self._encode(texts.take(pa.array(whole)).to_pylist())
            texts = pc.if_else(pa.array(mask), "", texts)
        for pattern, cut in CUTS:
            texts = pc.replace_substring_regex(texts, pattern, cut)
        parts = pc.split_pattern(pc.replace_substring(texts, " ", "\x00 "), "\x00")
        coded = parts.flatten().dictionary_encode()
        numbers = self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[numbers]
        ids = ragged_take(self.ids, self.starts[numbers], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        counts = np.diff(offsets)
        if len(whole):
            runs = np.split(ids, offsets[whole])
            joined = [runs[0]]
            for own, rest in zip(apart, runs[1:]):
                joined += [own, rest]
            ids = np.concatenate(joined)
            counts[whole] = [len(own) for own in apart]
        return ids, counts


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a worker process, kept between tasks."""
    return WordTokenizer(path)


def encode_batches(batches, path: str, end_id: int):
    """(record batch rows as (first row, row count), ids, counts) of each slice, with end_id closing every document."""
    tokenizer = word_tokenizer(path)
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            ids, counts = tokenizer.encode(texts)
            yield batch.slice(first, len(texts)), np.insert(ids, np.cumsum(counts), end_id), counts + 1
