"""Measures, targets, URL rules and license phrases against plain versions. All texts and URLs are made up for the test."""

import re
from collections import Counter

import pytest

from cairn.llm.licenses import PHRASES, scan_licenses
from cairn.llm.mixing import mix
from cairn.llm.quality import judge
from cairn.llm.url_rules import judge_urls

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", " \t\n\r\n ", "word", "a b c d e a b c d e", "x " * 9, "one two three four five six seven eight nine ten",
    "é ü\n\né ü\né ü \n# * $ % & | < > #\n# * $ % & | < > #", "tag <b>bold</b> & more | 50% $5 " * 3, "same line\r\nsame line\nsame line",
    "\u00a0 no\u2003break \x1c spaces \x85", " ".join(f"w{i % 37}" for i in range(200)), " ".join(f"w{i}" for i in range(5000)) + " w0 w1 w2 w3 w4",
    "𝒜 𝒷 𝒸\n𝒜 𝒷 𝒸",
]


def test_measures_of_documents_match_a_plain_version(spark):
    rows = [(i, text, "h" if i % 2 else None, "clash") for i, text in enumerate(TEXTS)]
    found = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string, host string")).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(text or "" for text in TEXTS):
        words = re.findall(WORD, text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        phrases = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
        failed = len(words) < 10 or 100 * len(phrases) > 20 * len(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(phrases), failed)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want, text
        assert not (r["kept"] and failed)


@pytest.mark.parametrize("sizes", [
    {"Z": 10, "a": 4000, "é": 900, "z": 70, None: 5000}, {"a": 100}, {None: 30, "b": 30}, {"a": 1, "b": 2, "c": 3000, "d": 5}, {"a": 0, "b": 50},
])
def test_targets_share_the_excess_by_weight(spark, sizes):
    rows = [(10_000 * k + i, "w " * 10 if i else "w " * (size % 10), source)
            for k, (source, size) in enumerate(sizes.items()) for i in range(size // 10 + 1)]
    found = {r["source"]: r for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
             .select("source", "source_size", "target").distinct().collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if over else weights[s] * level for s in over or free}
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    assert {s: r["source_size"] for s, r in found.items()} == sizes
    assert {s: r["target"] for s, r in found.items()} == pytest.approx(target)


def test_the_longest_fitting_rule_judges_a_url(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    hosts = ["example.com", "WWW.Example.COM", "a.www.example.com", "notexample.com", "com", "xcom", "b.net", "net", "c.org", "É.com", "", "u:p@b.net:80"]
    tails = ["", "/", "/en", "/en/", "/en/x?y=/es/", "/EN/", "/es/1#a", "?/en/", "#/fr/", "/fr/\n2", "/a://net/es/"]
    urls = [f"{start}{host}{tail}" for start in ("http://", "://", "HTTPS:/", "") for host in hosts for tail in tails] + [None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages, pages.selectExpr("page_id", "false AS blocked"), rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [rule for rule in rules
                if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert tuple(found[i])[1:5] == (host, path, rule, rules.get(rule, "allow")), url


def test_license_phrases_match_a_plain_version(spark):
    texts = [None, "", "MIT License", "the mit-license; CC BY 4.0, cc_by", "gnu general public", "GNU General Public License " * 40,
             "Apache\nLicense apache licensed", "éMIT License", "m\u0130t license", "cc cc by by", "x " * 3000 + "apache license", "CC0 BY cc\x00by"]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items()
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        labels = {label for _, label in places}
        assert tuple(found[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(found[i]["labels"].split(",")) and 0 <= found[i]["score"] <= 1


def test_only_ascii_letters_lose_their_case(spark):
    rows = [(1, "\u212aind Book"), (2, "KIND book")]  # the first one starts with the sign for kelvin
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"kind book": "kind"}).collect()
    assert {r["doc_id"]: r["n_base"] for r in found} == {1: 0, 2: 1}
