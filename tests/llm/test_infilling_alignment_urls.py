"""Fill-in-the-middle texts, tokenizer alignment and URL filters against brute-force versions and on odd rows."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm import fill_in_middle, token_alignment, url_filters
from dimforge.llm.queries import tokenizer_model
from dimforge.llm.url_filters import Rule

# Extra columns share names with the operators' own intermediate ones.
SCHEMA = "doc_id long, text string, pair long, block string, code int, output string, h int"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: empty, repeated, with markers, markup of tokenizers, odd white space and many scripts."""
    rng = random.Random(11)
    bits = ["the ", "alignment", "é", "中文", "😀", "\n", "\n\n", " ", "  ", "x1", "\t", "ing ", "½", "_", "<0x0A>", "</s>", "<|endoftext|>", "Straße "]
    texts = [None, "", "\n", "a", "no line end", "one\ntwo\n", "has <S> inside", "\u2581piece mark", "\u2581", "end <", "x" * 3000, "word " * 5000, "é\n" * 4000]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    rows = [(i, t, 1, "b", 2, "o", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:8], (None, "an id is missing\nhere", 1, "b", 2, "o", 3)], SCHEMA).cache()


def _rearranged(doc_id, text, unit, percent, suffix_first):
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, percent, suffix_first", [("line", 100, 50), ("character", 60, 30)])
def test_rearranged_texts_equal_brute_force_and_are_restored(docs, unit, percent, suffix_first):
    made = fill_in_middle.fill_in_middle(docs, unit, percent=percent, suffix_first_percent=suffix_first)
    rows = made.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    assert Counter(tuple(r)[:-1] for r in rows) == Counter((i, *_rearranged(i, t, unit, percent, suffix_first)) for i, t in texts)
    assert Counter((r.doc_id, r.back) for r in rows) == Counter(texts)
    assert len({r.form for r in rows}) == 3


def test_positions_convert_both_ways():
    text = "aé中😀b\n" * 3
    index = fill_in_middle.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    ends = np.array([len(text[:k].encode()) for k in characters])
    assert (index.bytes(characters) == ends).all() and (index.characters(ends) == characters).all()


def test_markers_that_overlap_are_refused(docs):
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(docs, markers=("<P>", ">S", "<M>"))


def test_empty_tables_give_empty_results(docs, models):
    none = docs.where("false")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert token_alignment.align_tokenizers(none, *models).count() == 0


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenizer_model("byte_bpe_50k.json"), file.read()


def _spans(entries):
    at, out = 0, []
    for entry in entries:
        out.append((at, at + len(entry)))
        at += len(entry)
    return out


def test_alignment_equals_brute_force(docs, models):
    first = Tokenizer.from_str(models[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    letters = token_alignment.byte_letters()
    links, expected = Counter(), []
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    for doc_id, text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            expected.append((doc_id, 0, 0, [], None))
            continue
        spans_a, spans_b = _spans(bytes_a), _spans(bytes_b)
        mine, j = [], 0
        for i, (start, end) in enumerate(spans_a):
            while spans_b[j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans_b[k][0] < end:
                mine.append((a[i], b[k]))
                k += 1
        common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = []
        for start, end in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, spans) if start < e <= end) for ids, spans in ((a, spans_a), (b, spans_b))))
        links.update(mine)
        expected.append((doc_id, len(a), len(b), mine, groups))
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    want = Counter(
        (i, n_a, n_b, len(groups or []), len(mine), sum(links[p] == highest[p[1]] for p in mine), sum(links[p] for p in mine), sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, n_a, n_b, mine, groups in expected
    )
    assert sum(groups is None for *_, groups in expected) >= 4
    assert Counter(map(tuple, token_alignment.align_tokenizers(docs.repartition(5), *models).collect())) == want


def test_gallop_finds_the_first_large_enough_end():
    rng = np.random.default_rng(5)
    ends = np.sort(rng.choice(5000, 900, replace=False))
    wanted = np.sort(rng.integers(0, ends[-1] + 1, 300))
    assert (token_alignment.gallop(wanted, ends, np.zeros(300, np.int64)) == np.searchsorted(ends, wanted)).all()


RULES = [Rule.parse(r) for r in ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/")]


def test_longest_rule_decides_and_odd_addresses_pass(spark):
    pages = spark.createDataFrame(
        [
            (1, "HTTP://WWW.Example.com/en/1?x=/es/", "", "x"), (2, "https://blog.example.com/en/1#top", "", "x"), (3, "https://badexample.com/en/1", "", "x"),
            (4, "http://a.net/es/x", "", "x"), (5, "http://a.net/ES/x", "", "x"), (6, None, None, "x"), (7, "example.com/en/1", "", "x"),
            (8, "http://com", "", "x"), (9, "", "", "x"), (None, "http://net/es/", "", "x"), (4, "http://a.net/es/x", "", "x"), (10, "http://É.COM/a://b.net/es/", "", "x"),
        ],
        "page_id long, url string, html string, alias string",
    )
    rows = [tuple(r) for r in url_filters.judge(pages, RULES).collect()]
    assert sorted(rows, key=str) == sorted(
        [
            (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (2, "blog.example.com", "/en/1", "example.com/en/", "block"), (3, "badexample.com", "/en/1", "com/", "allow"),
            (4, "a.net", "/es/x", "net/es/", "block"), (4, "a.net", "/es/x", "net/es/", "block"), (5, "a.net", "/ES/x", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
            (8, "com", "", None, "allow"), (9, "", "", None, "allow"), (None, "net", "/es/", "net/es/", "block"), (10, "É.com", "/a://b.net/es/", "com/", "allow"),
        ],
        key=str,
    )
    assert url_filters.judge(pages.where("false"), RULES).count() == 0


def test_blocks_spread_over_redirects_and_canonical_links_unless_allowed(spark):
    """Invented pages: a chain of redirects, canonical links in several spellings, and a hub with many aliases."""
    link = '<html><head><link {}></head>'
    pages = [
        (1, "http://a.org/1", ""), (2, "http://a.org/2#x", ""), (3, "https://A.org/3", link.format('REL=canonical href=http://a.org/2')),
        (4, "http://a.org/4", link.format('href="/5" rel="canonical"')), (5, "http://a.org/5", ""),
        (6, "http://a.org/6", link.format('rel="canonical-ish" href="http://a.net/es/1"')), (7, "http://b.org/7", ""), (8, "http://b.org/8", link.format("rel='canonical' href='//a.net/es/9'")),
    ]
    hub = [(100 + k, f"http://many.org/{k}", "") for k in range(300)]
    redirects = [
        ("http://a.org/1", "http://a.org/2"), ("http://a.org/2", "http://a.net/es/1"), ("http://a.org/5", None), ("http://b.org/7", "http://a.net/es/2"), ("http://b.org/7", "http://x.com/"),
        *[(url, "http://a.net/es/hub") for _, url, _ in hub],
    ]
    judged = url_filters.judge(spark.createDataFrame(pages + hub, "page_id long, url string, html string"), RULES, spark.createDataFrame(redirects, "from_url string, to_url string"))
    verdicts = {r.page_id: r.verdict for r in judged.collect()}
    assert [k for k in range(1, 9) if verdicts[k] == "block"] == [1, 2, 3, 8]
    assert all(verdicts[k] == "block" for k, _, _ in hub) and len(verdicts) == 308
