"""Whitening, vector codes and languages against brute force and held-out documents, odd rows included."""

import hashlib
import math
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest

from cairn.llm import codes
from cairn.llm.codes import compress
from cairn.llm.languages import STRIP, Parser, identify, is_held_out
from cairn.llm.whitening import whiten
from cairn.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, parts string"


def _vectors(spark, count, length=6, seed=1):
    """Made-up vectors with copies, ties, a frequent label and rows that take no part."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.3) * (j + 1) for j in range(length)], rng.choice([0, 0, None, 2]), "clash") for i in range(count)]
    rows += [(count + i, rows[0][1], 0, "clash") for i in range(5)]
    odd = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [0.5] * (length - 1) + [None], 1, "x"), (903, [math.nan] * length, 1, "x"),
           (904, [math.inf] + [0.0] * (length - 1), 1, "x"), (905, [1.0], 1, "x")]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3), [r for r in rows]


def _whole(row, scale):
    return [math.floor(float(np.float32(x)) * scale) for x in row[1]]


def test_whitening_equals_exact_fractions(spark):
    table, rows = _vectors(spark, 60)
    x = [[v + 1_000_000 for v in _whole(r, 64)] for r in rows]
    n, d = len(x), len(x[0])
    sums = [sum(v[i] for v in x) for i in range(d)]
    cov = np.array([[float(Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x), n**3)) for j in range(d)] for i in range(d)])
    found = {(r["vec_id"], r["component"]): r for r in whiten(table, 4).collect()}
    assert len(found) == n * 4
    values, axes = np.linalg.eigh(cov)
    for c in range(1, 5):
        axis, value = axes[:, -c], values[-c]
        want = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in x]) @ axis / math.sqrt(value)
        got = np.array([found[r[0], c]["whitened"] for r in rows])
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-8
        one = found[rows[0][0], c]
        assert one["explained"] == pytest.approx(value / cov.trace(), rel=1e-12) and one["identity_error"] < 1e-9 and one["n"] == n
    assert all(found[r[0], 1]["deviation"] == sum((n * a - s)**2 for a, s in zip(v, sums)) for r, v in zip(rows, x))


def test_whitening_without_spread_gives_no_rows(spark):
    table, _ = _vectors(spark, 3)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(i, [0.5, 1.0], 0, "") for i in range(4)], SCHEMA)).count() == 0


def test_huge_components_are_added_exactly(spark):
    rows = [(i, [1e30 * (-1)**i, 0.1 * i], 0, "") for i in range(40)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 80 and max(r["identity_error"] for r in found) < 1e-6
    assert {r["deviation"] is None or r["deviation"] > 2**55 for r in found} == {True}


def _codes_by_hand(rows, width, entries, rounds):
    """The same codes from comparing every part with every entry in every round."""
    x = {r[0]: _whole(r, 1024) for r in rows}
    first = sorted(x)[:entries]
    books = [[x[i][p * width:(p + 1) * width] for i in first] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b)**2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for turn in range(rounds + 1):
        found = {i: [nearest(v[p * width:(p + 1) * width], books[p]) for p in range(4)] for i, v in x.items()}
        for p in range(4 if turn < rounds else 0):
            for k in range(len(first)):
                mine = [x[i][p * width:(p + 1) * width] for i in x if found[i][p][1] == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    text = ",".join(str(c) for book in books for e in book for c in e)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries", [1, 7, 256])
def test_codes_equal_those_of_full_comparisons(spark, monkeypatch, entries):
    monkeypatch.setattr(codes, "ENTRIES", entries)
    table, rows = _vectors(spark, 150, length=8, seed=entries)
    want, checksum = _codes_by_hand(rows, 2, entries, 4)
    found = compress(table).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == want
    assert {r["codebooks_sha256"] for r in found} == {checksum}
    label = {r[0]: r[2] for r in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if label[i] == label[r["vec_id"]])


def test_bounds_spare_comparisons_without_changing_codes():
    rng = np.random.default_rng(3)
    rows = rng.normal(0, 300, (2000, 4)).astype(np.int64)
    history = [rng.normal(0, 300, (16, 4)).astype(np.int64)]
    code, bound, stamp = np.zeros(2000, np.int32), np.zeros(2000), np.full(2000, -1, np.int32)
    for turn in range(8):
        error = codes.assign(rows, history, code, bound, stamp)
        apart = ((rows[:, None] - history[-1])**2).sum(2)
        assert (code == apart.argmin(1)).all() and (error == apart.min(1)).all()
        history.append(history[-1] + rng.integers(-9, 10, (16, 4)))
    assert (stamp < turn).any()


def test_vectors_of_odd_lengths_are_filled_up(spark):
    table, _ = _vectors(spark, 10, length=5)
    assert compress(table).count() == 15 and compress(table.limit(0)).count() == 0


# ------------------------------------------------------------------ languages

def _phrases(text, sample):
    """Greedy phrases of a text that stand in the sample, strip by strip."""
    def symbols(t):
        out = []
        for c in t.lower():
            c = c if c.isalpha() else " "
            if c != " " or not out or out[-1] != " ":
                out.append(c)
        return "".join(out)
    text, sample, count = symbols(text), symbols(sample), 0
    for at in range(0, len(text), STRIP):
        strip, begin = text[at:at + STRIP], 0
        while begin < len(strip):
            size = 1
            while begin + size < len(strip) and strip[begin:begin + size + 1] in sample:
                size += 1
            begin, count = begin + size, count + 1
    return count


def test_phrases_are_the_longest_that_a_sample_contains():
    rng = random.Random(5)
    known = (("a", " ".join("".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(150))),
             ("b", " ".join("".join(rng.choices("abxy", k=rng.randint(1, 6))) for _ in range(90))))
    texts = ["", "!!", "a", "Abc, é", "zzz ж", "".join(rng.choices("abcéxy  ,", k=STRIP * 3 + 7)), "x" * STRIP, " a" * STRIP]
    found, has_letter = Parser(known).phrases(texts)
    assert found.tolist() == [[_phrases(t, sample) for _, sample in known] for t in texts]
    assert has_letter.tolist() == [any(c.isalpha() for c in t) for t in texts]


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([(i, "the cat sat on the mat " * 3, "en") for i in range(1, 4)] + [(9, None, "xx"), (10, "der Hund und die Katze " * 3, "de"), (11, "?", None)],
                                     "doc_id long, text string, lang string")
    texts = [(1, None), (2, ""), (3, "12 .,!"), (4, "the mat"), (5, "die Katze"), (6, "шум"), (7, "the cat " * 200_000), (7, "und der Hund"), (None, "the")]
    rows = identify(spark.createDataFrame(texts, "doc_id long, text string"), labelled).collect()
    found = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in rows)
    assert found[:6] == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de")] and found[7:] == [(7, "de"), (7, "en")]
    assert all(0 <= r["score"] <= 1 for r in rows) and all(r["score"] == 0 for r in rows if r["lang_pred"] == "und")
    none = identify(spark.createDataFrame(texts[:5], "doc_id long, text string"), labelled.limit(0)).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}


def test_held_out_documents_are_recognised(spark):
    documents = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    learned = documents.where(~is_held_out())
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 for r in learned.select("doc_id").collect())
    lang = {r["doc_id"]: r["lang"] for r in documents.where(is_held_out()).select("doc_id", "lang").collect()}
    right = [r["lang_pred"] == lang[r["doc_id"]] for r in identify(documents, learned).where(is_held_out()).collect()]
    assert len(right) == len(lang) and sum(right) >= 0.97 * len(right)
