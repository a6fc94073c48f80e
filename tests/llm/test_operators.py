"""Corpus operators against brute force on small rows. All texts, URLs and labels here are made up for the test."""

import hashlib
import random
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm.components import components
from cairn.llm.hashing import SYMBOLS, part_hashes, repeated, running
from cairn.llm.licenses import TEMPLATES, scan_licenses
from cairn.llm.mixing import mix, mixed_documents
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.neighbours import nearest
from cairn.llm.packing import pack_documents, plan_layout
from cairn.llm.quality import judge, without_frequent_lines
from cairn.llm.repeats import anchored, repeated_bytes, repeated_words, without_repeated_bytes
from cairn.llm.shared import new_folder
from cairn.llm.token_files import BLOCK, pack_bits, read_token_files, unpack_bits, write_token_files
from cairn.llm.tokens import WordTokenizer, tokenizer_file
from cairn.llm.url_rules import judge_urls

WORD = r"[^\x20\x09-\x0D]+"
LINE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions in a deep stone cellar today"
TEXTS = [
    None, "", " \n\t ", "one", "a b c d", LINE, LINE, LINE.upper(), LINE + " and more words follow here", f"start {LINE}",
    "a b " * 60, "é" * 70 + "q" + "é" * 60, "w " * 30, "\n".join([LINE, "", LINE, "end # * $"]),
    " ".join(f"n{i}" for i in range(3000)), " ".join(f"n{i}" for i in range(1000, 1400)), "x   y \n \n z", "nul\x00 byte",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, text, None if i % 5 == 0 else f"s{i % 3}", i, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, key string").repartition(3)


def rows_by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def texts():
    return [(3 * i, text or "") for i, text in enumerate(TEXTS)]


def test_packing_places_every_token_once_without_gaps(documents):
    rows = pack_documents(documents, tokenizer_file("word_bpe_49k.json"), 64, 1).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in texts():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        pieces = sorted(r for r in rows if r["doc_id"] == doc_id)
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 64))
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together_give_the_ids_of_whole_texts(name):
    texts = ["", "0", " 0 0", "a 0 b", "10 000 b0b 0", "it's ' 0's", "x\n y\n0 z", "two  spaces 0", "end ", "<|endoftext|> 0 a",
             "é e\u0301 \u0301 \uff10 ٠ ₀", " ".join(f"word{i} w{chr(97 + i % 26)}{'x' * i}" for i in range(90))]
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    tokenizer = WordTokenizer(tokenizer_file(name))
    for again in range(2):
        ids, counts = tokenizer.encode(pa.array(texts, pa.large_string()))
        found = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tolist() for x in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_layout_pairs_large_pieces_and_fills_gaps():
    for counts, least in (({60: 3, 40: 3}, 3), ({40: 5}, 3), ({34: 4, 32: 2}, 2), ({100: 2, 1: 100}, 3), ({}, 0)):
        runs = plan_layout(counts, 100)
        assert runs[:, 2].sum() == sum(counts.values())
        assert len({s for _, _, n, first, _ in runs.tolist() for s in range(first, first + n)}) == least


def test_bits_round_trip():
    for width in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(1).integers(0, 1 << width, 1000, np.uint64).astype(np.uint32)
        assert (unpack_bits(pack_bits(ids, width), width, 1000) == ids).all()
    assert BLOCK % 64 == 0


def test_token_files_hold_all_documents_in_order(spark, documents):
    folder = new_folder(spark, "ids")
    write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), 50_257, 2)
    rows, start = rows_by_id(read_token_files(spark, folder)), 0
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in texts():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_quality_drops_documents_that_are_only_page_furniture(spark):
    menu = "home about news contact imprint privacy terms help search login"
    rows = [(i, f"{menu}\n" + (" ".join(f"t{i}x{j}" for j in range(40)) if i < 35 else f"w{i}"), "h") for i in range(40)]
    rows += [(100 + i, " ".join(f"c{j}" for j in range(30)), "h") for i in range(50)] + [(200, None, None), (201, "a b " * 30, "h")]
    kept = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i]["kept"] == (i < 35) for i in range(40))
    assert all(kept[100 + i]["kept"] for i in range(50))  # copies of one text are no furniture
    assert kept[200]["base_failed"] and kept[201]["base_failed"] and kept[201]["n_repeat_words"] == 60


def test_frequent_lines_leave_the_texts_of_kept_documents(spark):
    menu = "Home about  news contact imprint privacy terms help search login"
    own = [" ".join(f"t{i}é{j}" for j in range(120)) for i in range(40)]
    texts = [f"{menu}\n{t}\n\n{menu.lower()}" if i % 2 else f" \n{t}\r\n {menu} \n{t[:9]}\n" for i, t in enumerate(own)]
    rows = [(i, 1, t, "h", "x") for i, t in enumerate(texts)]
    rows += [(90, 1, own[0] + " end\n", None, "x"), (91, 1, None, "h", "x"), (92, 1, menu, "h", "x")]
    table = spark.createDataFrame(rows, "doc_id long, frequent_lines int, text string, source string, kept string")
    left = without_frequent_lines(table)
    assert left.schema == table.schema
    found = {r["doc_id"]: r["text"] for r in left.collect()}
    assert found == {i: f"{t}\n\n" if i % 2 else f" \n{t}\r\n{t[:9]}\n" for i, t in enumerate(own)} | {90: own[0] + " end\n"}


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(700, 8)), 1).astype(np.float32)
    vectors[5] = vectors[6] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (901, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 100 = 0"), 10, shard_size=200).collect()
    for query in range(0, 700, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(700), apart))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[1] for g in got] == want.tolist() and np.allclose([g[2] for g in got], apart[want], rtol=1e-12)
    assert len(found) == 70


def without_repeats(texts):
    """What repeated_words and repeated_bytes return for texts in this order, without the doc_id."""
    seen, seen_bytes = set(), set()
    for text in texts:
        own = re.findall(WORD, text)
        gone = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, g in zip(own, gone) if not g).encode()
        data = text.encode()
        starts = [i for i in range(len(data) - 49) if data[i:i + 50] in seen_bytes]
        lost = {i for s in starts for i in range(s, s + 50)}
        seen_bytes |= {data[i:i + 50] for i in range(len(data) - 49)}
        left_bytes = bytes(b for i, b in enumerate(data) if i not in lost)
        yield ((len(own), sum(gone), hashlib.sha256(left).hexdigest()),
               (len(data), len(lost), sum(i - 1 not in lost for i in lost), hashlib.sha256(left_bytes).hexdigest()))


def test_repeated_passages_match_brute_force(documents):
    words, passages = rows_by_id(repeated_words(documents)), rows_by_id(repeated_bytes(documents))
    for (doc_id, _), (of_words, of_bytes) in zip(texts(), without_repeats(text for _, text in texts())):
        assert tuple(words[doc_id]) == (doc_id, *of_words)
        assert tuple(passages[doc_id]) == (doc_id, *of_bytes)
    assert without_repeated_bytes(documents).columns == documents.columns


def test_passages_with_equal_short_hashes_are_no_repeats(spark):
    """Made-up texts: 50 random letters each, of which a few pairs agree in bucket and shortened anchor."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) | 1
    letters = np.random.default_rng(7).integers(97, 123, (50, 20_000, 50), np.uint8)
    starts = np.arange(20_000) * 50
    hashes = np.concatenate([part_hashes(running(SYMBOLS[part.reshape(-1)]), starts, starts + 50) for part in letters])
    keys = (hashes >> np.uint64(32)) * np.uint64(buckets) + hashes % np.uint64(buckets)
    _, again = repeated(keys)
    alike = [letters.reshape(-1, 50)[i].tobytes().decode() for i in np.flatnonzero(np.isin(keys, keys[again]))]
    assert len(alike) > 10
    # A shifted copy of each text leaves its stretch open up to the last comparison.
    rows = list(enumerate(text for one in alike for text in (one, "-" + one[:-1])))
    found = repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found} == {(50, 0, 0)}


def test_memory_for_passages_does_not_grow_with_the_batch():
    letters = np.random.Generator(np.random.PCG64(5)).integers(97, 123, (32, 1 << 20), np.uint8)
    texts = pa.array([x.tobytes().decode() for x in letters.reshape(-1, 1 << 14)])

    def most(count):
        batch = pa.record_batch([pa.array(np.arange(count)), texts[:count]], names=["number", "text"])
        tracemalloc.start()
        found = sum(len(x) for x in anchored([batch], 50, 20, 5, True, False))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak, found

    (small, few), (large, many) = most(512), most(2048)
    assert few and many == 4 * few
    assert large < 1.2 * small < 200e6


def test_rows_that_share_or_lack_an_id_count_one_after_another(spark):
    rows = [(i % 7 if i % 3 else None, f"{text or ''} {LINE}" if i % 2 else text, i) for i, text in enumerate(TEXTS + TEXTS[5:9])]
    table = spark.createDataFrame(rows, "doc_id int, text string, _group int").repartition(4)
    in_order = table.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).collect()
    want = list(zip([r["doc_id"] for r in in_order], without_repeats(r["text"] or "" for r in in_order)))
    assert sorted(map(tuple, repeated_words(table).collect()), key=str) == sorted(((i, *w) for i, (w, _) in want), key=str)
    assert sorted(map(tuple, repeated_bytes(table).collect()), key=str) == sorted(((i, *b) for i, (_, b) in want), key=str)
    assert without_repeated_bytes(table).schema == table.schema


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    rows = [(i, "w " * (i % 50 + 1), ["b", "a", None][i % 3] if i % 2 else "a") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix(table)
    sources = taken.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                          F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    for r in sources:
        assert r["most"] <= 2 and r["target"] <= 2 * r["size"] and abs(r["taken"] - r["target"]) <= 100
    assert sorted(taken.collect(), key=str) == sorted(mix(table.repartition(7)).collect(), key=str)
    assert mixed_documents(documents).columns == documents.columns


def test_given_rules_come_first_and_mined_rules_judge_the_rest(spark):
    urls = ["http://www.Example.com/en/1?x", "http://example.com/en/2", "http://a.com/x", "http://b.net/es/1", "no url", None, "http://com"]
    urls += [f"http://bad{i % 2}.org/spam/{i}" for i in range(60)] + [f"http://good{i % 2}.org/text/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id >= 7 AND page_id % 7 > 0").select("page_id", F.col("url").contains("spam").alias("blocked"))
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    rows = rows_by_id(judge_urls(pages, labels, rules))
    assert [(rows[i]["rule"], rows[i]["verdict"]) for i in range(7)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow")]
    assert all(rows[i]["verdict"] == ("block" if i < 67 else "allow") for i in range(7, 127))
    assert (rows[0]["host"], rows[0]["path"], rows[4]["host"], rows[5]["path"]) == ("www.example.com", "/en/1", "", "")


def test_changed_notices_are_found_and_phrases_counted(spark):
    rows = [(i, "some words " * 20 + text.replace(" and ", " plus ", 1) + " the end") for i, (_, text) in enumerate(TEMPLATES)]
    rows += [(50, None), (51, "MIT License, then the mit-license; É"), (52, "mit"), (53, "!!")]
    found = rows_by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, (label, _) in enumerate(TEMPLATES):
        assert label in found[i]["labels"].split(",") and 0.6 <= found[i]["score"] <= 1
    assert tuple(found[51])[1:7] == (7, 2, 0, 4, "mit", "mit")
    assert found[50]["n_words"] == found[53]["n_words"] == 0 and found[52]["labels"] == ""


def test_groups_of_near_duplicates_match_brute_force(spark, documents):
    base = [f"b{i}" for i in range(80)]
    more = [(1000 + i, " ".join(base[:i] + ["changed"] + base[i + 1:]), None, i, "clash") for i in range(0, 80, 3)]
    table = documents.union(spark.createDataFrame(more, documents.schema))
    sets = {}
    for r in table.collect():
        words = re.findall(WORD, (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = rows_by_id(near_duplicates(table))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(1, 1), (7, 5), (5, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5}


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("false")
    folder = new_folder(spark, "ids")
    write_token_files(none, folder, tokenizer_file("byte_bpe_50k.json"), 50_257, 2)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (pack_documents(none, tokenizer_file("word_bpe_49k.json")), judge(none), nearest(vectors, vectors),
                   repeated_words(none), repeated_bytes(none), mix(none), scan_licenses(none), near_duplicates(none),
                   read_token_files(spark, folder), judge_urls(pages, pages.selectExpr("page_id", "true AS blocked"), {"com/": "allow"})):
        assert result.count() == 0


def test_words_forgotten_and_learned_again_keep_their_ids(monkeypatch):
    from cairn.llm import tokens
    monkeypatch.setattr(tokens, "CACHE_WORDS", 40)
    parts = ["The", "the", "École", "don't", "end.\nNext", "a,b", "x\n\ny", "n0", "Straße;", "10", "…", "?!", "ﬁne", "ét", "A.B:", "'s", "q\nR"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(parts + [f"w{i}x" for i in range(60)] + ["new" + "abcdé"[i % 5] * i for i in range(30)], k=25)) for _ in range(40)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own, plain = WordTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
        for at in range(0, 40, 4):
            ids, counts = own.encode(pa.array(texts[at:at + 4], pa.large_string()))
            want = [plain.encode(t, add_special_tokens=False).ids for t in texts[at:at + 4]]
            assert ids.tolist() == [i for w in want for i in w] and counts.tolist() == [len(w) for w in want]


@pytest.mark.parametrize("block", [1000, 7])
def test_no_link_is_lost_in_a_crowded_region(spark, monkeypatch, block):
    from cairn.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_SETS", block)
    rng = random.Random(block)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(220):  # changed copies of one text, most of them about as far apart as links may be
        words = list(base)
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(60)] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(56)} for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            least[b] = a
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(table).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
