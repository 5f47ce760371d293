"""Text operators on small built rows: brute-force versions, round trips, and odd rows."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from dimforge.llm import bpe, fingerprint, language_id, language_model, length_histogram, packing, passage_dedup, quality_classifier, quality_rules, similarity_join
from dimforge.llm.queries import fold, tokenizer_model
from dimforge.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns that share names with the operators' own intermediate ones.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, value string, part int, n long, component string, start int, kept string"


def invented(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 7))) for _ in range(words))


def table(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, "web", None if t is None else len(t), 1, "x", 2, 3, "y", 4, "z") for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Invented texts with nulls, empty ones, ties, repeats, one very long word and one very long text."""
    long = invented(1, 60)
    texts = [None, "", " \n\t ", "a", long, long, long + " extra", "A b c", "a B C", "é ß\n中文 ½", "x" * 50_000, invented(2, 9_000), "same " * 40, None]
    return table(spark, texts).union(table(spark, texts[:5])).cache()


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark, odd):
    model = tokenizer_model("byte_bpe_50k.json")
    ours, theirs = bpe.BytePairEncoder(model), Tokenizer.from_str(model)
    rng = random.Random(4)
    bits = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "中", "12", "²", "'s", "'ll", "!", "<|endoftext|>", "\x1c", "\xa0", "_"]
    samples = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + [t for _, t in texts_of(odd)]
    for text in samples:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids, text[:80]
        assert ours.decode(ids).decode() == text
    assert bpe.round_trip_digests(odd, model).count() == odd.count()


def test_length_histogram_answers_every_limit(spark, odd):
    lengths = length_histogram.token_counts(odd, tokenizer_model("byte_bpe_50k.json"))
    n = [r.n_tokens for r in lengths.collect()]
    rows = length_histogram.length_histogram(lengths).collect()
    assert sorted(r.limit for r in rows) == sorted(set(n))
    for r in rows:
        assert r.n_docs == n.count(r.limit)
        assert r.n_docs_longer == sum(x > r.limit for x in n)
        assert r.tokens_kept == sum(min(x, r.limit) for x in n)
        assert r.tokens_cut == sum(n) - r.tokens_kept
        assert r["quantile"] == pytest.approx(sum(x <= r.limit for x in n) / len(n))


def test_packing_holds_every_id_once(spark, odd):
    model = tokenizer_model("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(model)
    pieces = packing.pack(odd, model, window=256).toPandas()
    expected = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts_of(odd))
    assert pieces.length.sum() == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    ids = np.array(tokenizer.encode(invented(2, 9_000), add_special_tokens=False).ids + [2], np.uint32)
    for r in pieces[pieces.doc_id == 11].itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_short_texts_are_packed_with_little_padding(spark):
    for text, n in (("a", 6000), (invented(3, 5), 900)):
        rows = packing.pack(table(spark, [text] * n), tokenizer_model("word_bpe_49k.json")).collect()
        ids, sequences = sum(r.length for r in rows), len({r.sequence_id for r in rows})
        assert len(rows) == n and max(r.offset + r.length for r in rows) <= 4096
        assert sequences <= ids / 4096 * 1.05 + 1


def test_least_squares_repeats_fill_windows():
    histogram = np.zeros(65, np.int64)
    histogram[[10, 20, 44, 54, 64]] = [500, 30, 30, 470, 7]
    used = np.zeros(65, np.int64)
    sequences = 0
    for times, way in packing.recipes(histogram, 64):
        assert sum(b * n for b, n in way.items()) <= 64
        sequences += times
        for b, n in way.items():
            used[b] += times * n
    assert (used == histogram).all()
    assert sequences <= 1.02 * (histogram * np.arange(65)).sum() / 64 + 2


def test_quality_rules_count_like_a_loop(spark, odd):
    text = "one two three four five six\none two three four five six\n# $ line\n\n" + invented(3, 30)
    docs = odd.union(table(spark, [text]).withColumn("doc_id", F.lit(99).cast("long")))
    texts = {**dict(texts_of(docs))}
    for r in quality_rules.judge(docs, min_docs=3).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        places = {}
        for i, w in enumerate(windows):
            places.setdefault(w, []).append(i)
        covered = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(map(len, words))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_cutoffs_of_a_small_source_beside_a_large_one(spark):
    # Invented texts: every document of the small source has two symbols in ten words.
    small = [f"{invented(s, 8)} # #" for s in range(19)]
    docs = table(spark, small + [invented(s, 10) for s in range(100, 200)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 19, "small").otherwise("large"))
    rows = quality_rules.judge(docs, min_docs=20).where("doc_id < 19").collect()
    assert all(r.kept for r in rows)
    assert rows[0].max_symbols_per_word == pytest.approx(0.95 * 0.3 + 0.05 * 0.1, abs=1e-6)


def test_similarity_join_equals_all_pairs(spark, odd):
    rng = random.Random(8)
    base = [invented(s, 80).split() for s in range(6)]
    edited = []
    for k in range(90):
        words = list(base[k % 6])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = invented(rng.randrange(10**6), 1)
        edited.append(" ".join(words))
    docs = table(spark, [*edited, None, "", "a b", "A  B", "a b c d"])
    sets = {}
    for i, t in texts_of(docs):
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_sets_of_one_prefix_group_are_compared(spark):
    texts = [f"{invented(5, 60)} {invented(100 + k, 1)}" for k in range(40)]  # most differ behind their first n-grams only
    batch = pa.record_batch([pa.array(range(40)), pa.array(texts)], names=["doc_id", "text"])
    (part,) = slices(batch)
    doc, value, count, key = similarity_join._sets(part, 4)
    group = similarity_join._prefixes(doc, value, count, 85, np.zeros(1 << 20, np.uint8))[2]
    assert len(set(group.tolist())) < len(set(key.tolist())) / 2
    found = similarity_join.similar_documents(table(spark, [*texts, invented(6, 60)]).repartition(3), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {**dict.fromkeys(range(40), 0), 40: 40}


def test_repeated_passages_are_found_inside_other_lines(spark):
    passage = invented(70, 60)
    texts = [f"{invented(s, 40)} {passage} {invented(s + 100, 40)}" if s % 4 == 0 else invented(s, 150) for s in range(20)] + [None, ""]
    docs = table(spark, texts)
    found = passage_dedup.repeated_passages(docs)
    rows = found.collect()
    assert {r.doc_id for r in rows} == {4, 8, 12, 16} and {r.first_doc_id for r in rows} == {0}
    for r in rows:
        assert texts[r.doc_id].encode()[r.start : r.end].decode() in passage
    cut = passage_dedup.cut_passages(docs, found)
    assert cut.columns == docs.columns
    for r in cut.collect():
        assert (r.text == texts[r.doc_id]) == (r.doc_id not in (4, 8, 12, 16))
        assert r.n_chars == (None if r.text is None else len(r.text))


def test_repeated_lines_with_an_edited_word_are_found(spark):
    line = invented(71, 23).split()
    edited = " ".join([line[0], "changed", *line[2:]])
    texts = [f"{invented(72, 40)}\n{' '.join(line)}\n{invented(73, 40)}", f"{invented(74, 40)}\n{edited}\n{invented(75, 40)}", invented(76, 90)]
    (found,) = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert (found.doc_id, found.first_doc_id, found.n_words, found.n_docs) == (1, 0, 23, 2)
    assert texts[1].encode()[found.start : found.end].decode() == edited


def test_language_model_is_a_probability_and_beats_word_counts(spark, odd):
    # In these texts a word tells the next one, which counts of single words can't know.
    cycle = invented(9, 40).split()
    docs = table(spark, [" ".join((cycle * 3)[s : s + 60]) for s in range(40)])
    rows = language_model.score_documents(docs, fold(5, 1)).collect()
    held_out = [r for r in rows if r.held_out]
    assert held_out and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    stream = np.frombuffer(b"abc ab \nab \n", np.uint8)
    grams, counts = language_model.added_up(language_model.grams_of(stream), np.ones(len(stream), np.int64))
    for gram in [*grams, np.uint64(0)]:  # after every known context and an unknown one
        after = (gram & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        known = language_model.probabilities(after, language_model.levels_of(grams, counts, range(language_model.ORDER), []))
        assert (known > 0).all() and known.sum() == pytest.approx(1)
    assert language_model.score_documents(odd, fold(5, 1)).count() == odd.count()


def test_language_model_uses_contexts_seen_once(spark):
    texts = [invented(s, 12, "abc") for s in range(12)] + ["Zq zqx  unique", "zqx unique", "", None]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 4 == 1).collect()}
    order, grams, words = language_model.ORDER, {}, {}

    def steps(text):
        line = "\n" * (order - 1) + "".join(w + " " for w in WORD.findall((text or "").lower())) + "\n"
        return [(line[i - order + 1 : i], line[i]) for i in range(order - 1, len(line))]

    for i, text in enumerate(texts):
        if i % 4 != 1:
            for word in [*WORD.findall((text or "").lower()), "\n"]:
                words[word] = words.get(word, 0) + 1
            for context, char in steps(text):
                for k in range(order):
                    seen = grams.setdefault(context[k:], {})
                    seen[char] = seen.get(char, 0) + 1

    def probability(context, char):
        shorter = probability(context[1:], char) if context else 1 / 256
        seen = grams.get(context)
        return (max(seen.get(char, 0) - 0.6, 0) + 0.6 * len(seen) * shorter) / sum(seen.values()) if seen else shorter

    for i, text in enumerate(texts):
        score, spelled, word = 0.0, 1.0, ""
        for context, char in steps(text):
            spelled, word = spelled * probability(context, char), word + char
            if char in " \n":
                share = (words.get(word.rstrip(" "), 0) + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
                share *= 1 if word.rstrip(" ") in words else spelled
                score, spelled, word = score + np.log10(0.6 * share + 0.4 * spelled), 1.0, ""
        assert rows[i].score == pytest.approx(score, rel=1e-3)
        tokens = [*WORD.findall((text or "").lower()), "\n"]
        total, kinds = sum(words.values()), len(words)
        assert rows[i].train_tokens == total and rows[i].n_tokens == len(tokens) and rows[i].n_known == sum(t in words for t in tokens)
        assert rows[i].base_score == pytest.approx(sum(np.log10((words.get(t, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens))


def test_language_model_gives_all_words_together_at_most_the_whole_probability(spark):
    letters = "abcdefgh"
    words = [a + b + c for a in ["", *letters] for b in ["", *letters] for c in letters if a == "" or b]
    docs = table(spark, ["abc abd abc", *words])
    scores = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") > 0).collect()}
    assert 0 < sum(10 ** scores[i] for i in range(1, len(words) + 1)) <= 1


def test_the_automaton_walks_long_streams_in_lanes(monkeypatch):
    rng = np.random.default_rng(8)
    stream = rng.choice(np.frombuffer(b"abcd  \n", np.uint8), 5000)
    grams, counts = language_model.added_up(language_model.grams_of(stream[:2500]), np.ones(2500, np.int64))
    levels = language_model.levels_of(grams, counts, range(language_model.ORDER), [])
    expected = np.log10(language_model.probabilities(language_model.grams_of(stream), levels))
    automaton = language_model.Automaton(*language_model.all_arcs_and_states(levels))
    for lanes in (1, 7, 5000, 9000):
        monkeypatch.setattr(language_model, "_LANES", lanes)
        assert np.allclose(automaton.walk(stream), expected)


def test_language_id_on_held_out_texts(spark, odd):
    letters = {"xx": "abcdef", "yy": "uvwxyz"}
    langs = [("xx", "yy")[s % 2] for s in range(80)]
    docs = table(spark, [invented(s, 30, letters[lang]) for s, lang in enumerate(langs)], langs)
    model = language_id.fit(docs.where("doc_id < 60"))
    for r in language_id.identify(docs, model).where("doc_id >= 60").collect():
        assert r.lang_pred == langs[r.doc_id] and 0 <= r.score <= 1 and not r.rejected
    for r in language_id.identify(odd, model).where("doc_id < 3").collect():
        assert (r.lang_pred, r.rejected) == ("und", True)


def test_language_id_learns_all_texts_beside_many_copies(spark):
    # Invented texts: one of them fills nearly all rows of its language.
    texts = [invented(s, 30, "abcdef") for s in range(20)] + [invented(99, 30, "abcdef")] * 2000
    rows = table(spark, texts, ["xx"] * len(texts)).withColumn("key", F.xxhash64("text"))
    assert language_id._smallest(rows, 100).count() == 21


def test_language_id_keeps_its_sample_out_of_the_calling_process(spark):
    # Invented texts in two invented languages.
    texts = [invented(s, 12, "abcdef" if s % 2 else "uvwxyz") for s in range(800)]
    docs = table(spark, texts, ["xx" if s % 2 else "yy" for s in range(800)])
    tracemalloc.start()
    try:
        model = language_id.fit(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["xx"] * 4 + ["yy"] * 4
    assert peak < 8e6  # the vectors of the sample take 26 MB


def test_quality_classifier_on_held_out_texts(spark, odd):
    texts = [invented(s, 40).upper() + "!!" if s % 3 == 0 else invented(s, 40) for s in range(240)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    rows = [r for r in quality_classifier.classify(docs, labels, fold(4, 2)).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in rows]) > 0.95
    none = labels.where("false")
    assert {r.score for r in quality_classifier.classify(odd, none, fold(4, 2)).collect()} == {0.5}


def test_fingerprints_of_edits(spark, odd):
    texts = [invented(s, 120) for s in range(30)]
    rows = sorted(fingerprint.compare_with_edits(table(spark, texts)).collect())
    assert [r.doc_id for r in rows] == list(range(30))
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        edited = fingerprint.splice(text, following)
        assert r.edited_fingerprint == fingerprint.fingerprint(edited.encode())
        assert r.near_edited > r.near_next
    assert fingerprint.likeness(rows[0].fingerprint, rows[0].fingerprint) == 1.0
    assert fingerprint.compare_with_edits(odd).count() == odd.count()


def test_operators_take_empty_tables(spark, odd):
    none = odd.where("false")
    assert language_model.score_documents(none, fold(5, 1)).count() == 0
    assert fingerprint.compare_with_edits(none).count() == 0
    assert length_histogram.length_histogram(length_histogram.token_counts(none, tokenizer_model("byte_bpe_50k.json"))).count() == 0
    assert quality_classifier.classify(none, none.selectExpr("doc_id", "1 AS quality"), fold(4, 2)).count() == 0


def test_unlike_paragraphs_with_a_common_phrase_rarely_meet():
    """Invented lines of random words, 20 around each of 200 phrases: few pairs may share a band, or they chain into one group."""
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    lines = [f"{words(2)} {phrase} {words(2)}" for phrase in [words(5) for _ in range(200)] for _ in range(20)]
    texts = pa.record_batch([pa.array(lines)], names=["text"])
    found = passage_dedup.Paragraphs(passage_dedup.words_of(texts), 5, passage_dedup.bands_for(80), True)
    met = [(n * (n - 1) // 2).sum() for n in (np.unique(band, return_counts=True)[1] for band in found.bands)]
    assert np.mean(met) < 0.07 * 200 * 190  # one MinHash value would let a ninth of them meet


def test_lines_and_their_parts_share_one_hashing_of_the_words(monkeypatch):
    """Invented texts; the n-gram sets are compared with sets built one by one."""
    calls, hashes = [], passage_dedup.Words.hashes
    monkeypatch.setattr(passage_dedup.Words, "hashes", lambda self: calls.append(1) or hashes(self))
    rng = random.Random(6)
    lines = [[" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 40))) for _ in range(4)] for _ in range(50)]
    texts = pa.record_batch([pa.array(["\n".join(x) for x in lines])], names=["text"])
    _, whole = passage_dedup._both(texts, 5, 2)
    assert len(calls) == 1
    words = [line.split() for text in lines for line in text]
    expected = [len({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}) for w in words]
    assert np.diff(whole.first).tolist() == expected
    assert len(set(whole.key.tolist())) == len({frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words})
