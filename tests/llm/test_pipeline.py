"""The corpus pipeline from end to end. All texts are made up for the test."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from cairn.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 9))) for _ in range(words))


def rows_of(texts):
    return [(i, text, "en", None if i % 4 == 0 else f"s{i % 3}", len(text or "")) for i, text in texts.items()]


def test_each_stage_works_on_what_the_one_before_left(spark, tmp_path):
    passage = prose("shared", 30)
    clean = {i: prose(i) for i in range(10, 40)}
    texts = clean | {
        1: None, 2: "", 3: "too short", 4: "again and again " * 40,
        50: clean[10], 51: clean[11].replace(" ", "  ", 3) + " end", 52: clean[12].upper(),
        60: f"{prose(60)} {passage} {prose(61)}", 70: f"{prose(70)} {passage} {prose(71)}"}
    spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))

    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
        left.append(docs.collect())
        assert all(r["n_chars"] == len(r["text"]) for r in left[-1])
    judged, single, cut, mixed = left
    assert {r["doc_id"] for r in judged} == set(texts) - {1, 2, 3, 4}
    assert {r["doc_id"] for r in single} == set(clean) | {60, 70}
    found = {r["doc_id"]: r["text"] for r in cut}
    assert found == clean | {60: texts[60], 70: f"{prose(70)}{prose(71)}"}
    times = [r["doc_id"] for r in mixed]
    assert all(found[r["doc_id"]] == r["text"] for r in mixed) and max(map(times.count, times)) <= 2

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sizes = [len(tokenizer.encode(found[i], add_special_tokens=False).ids) + 1 for i in times]
    assert sum(r["length"] for r in packed) == sum(sizes)
    assert sorted(r["doc_id"] for r in packed) == sorted(times)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
