"""Language model scores from smoothed character n-grams, walked as an automaton.

The model predicts the next character (byte) of a text from those before it.  Its n-grams are
smoothed by absolute discounting: an n-gram keeps its count less a discount, and what is taken
off goes to the next shorter context.  Every n-gram of the training texts counts, however rare.

A context seen in training is a state, and an n-gram is an arc from its context to the longest known context
after it.  A state without an arc for the next character fails over to the longest known shorter context, at a cost.  One
pass over a text, from left to right, carries the state and adds up the log-probabilities.

Spelling alone knows too little about frequent words, so a word's probability is a fixed mixture of
what its characters give and of its smoothed share of all words; unknown words split one share by their spelling.

The n-grams and words of a large corpus fit in no task.  Texts are therefore read in blocks; each
block sends the counts of its own n-grams and words to where they are added up, and gets back the
arcs and states that its texts pass.  N-grams are dealt by the three characters before the predicted one, so
an n-gram meets all its longer and shorter contexts; still shorter ones are few and go everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.compact import spread, spread_bytes, squeeze, squeeze_bytes
from dimforge.llm.hash_filter import sections
from dimforge.llm.scratch import stored
from dimforge.llm.words import Words, mix, slices, words_of

ORDER = 6
END = 10
_DISCOUNT = 0.6
_BY_COUNT = 0.6
_BLOCK_WORDS = 1 << 21
_END_HASH = np.uint64(0)
_LAST = np.uint64(255)
_SHORT = 3  # contexts shorter than this go to every task
_LENGTH = np.uint64(8 * ORDER)  # bits above an n-gram's characters tell how long its context is
_START = np.uint64(sum(END << 8 * k for k in range(1, ORDER)))  # the context of a text's first character
_LANES = 1 << 15


def character_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word of each text and a space, then ``END`` for each text; and where every token starts.

    The tokens of a text are its words and its end.
    """
    n_docs = len(words.offsets) - 1
    size = np.ones(len(words.start) + n_docs, np.int64)
    ends = words.first[1:] + np.arange(n_docs)  # places of the ends among the tokens
    is_word = np.ones(len(size), bool)
    is_word[ends] = False
    size[is_word] = words.end - words.start + 1
    starts = np.concatenate([[0], np.cumsum(size)])
    out = np.full(starts[-1], 32, np.uint8)
    letters = np.ones(starts[-1], bool)
    letters[starts[1:] - 1] = False
    out[letters] = words.data[words.inside]
    out[starts[1:][ends] - 1] = END
    return out, starts


def grams_of(stream: np.ndarray) -> np.ndarray:
    """Every character with the ``ORDER`` - 1 before it, packed into an integer.

    The character itself is the lowest byte, and the one right before it the highest.  Before the
    first character of a text stands ``END``, as often as needed.
    """
    padded = np.concatenate([np.full(ORDER - 1, END, np.uint8), stream])
    grams = stream.astype(np.uint64)
    ended = np.zeros(len(stream), bool)
    for k in range(1, ORDER):
        before = padded[ORDER - 1 - k : len(padded) - k]
        ended |= before == END
        grams |= np.where(ended, np.uint8(END), before).astype(np.uint64) << np.uint64(8 * (ORDER - k))
    return grams


def _totals(sorted_keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    at = np.flatnonzero(new)
    return sorted_keys[at], np.add.reduceat(counts, at) if len(at) else counts


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of the ``counts`` of each."""
    order = np.argsort(keys, kind="stable")
    return _totals(keys[order], counts[order])


def _shortened(grams: np.ndarray, length: int) -> np.ndarray:
    """N-grams with only the ``length`` nearest characters of their context."""
    return grams & ~np.uint64((1 << 8 * (ORDER - length)) - 1) | grams & _LAST


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each ``wanted`` value in the sorted ``keys``, -1 if it isn't there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Level:
    """Smoothed n-grams whose contexts have ``length`` characters: ``grams`` with their probabilities, ``contexts`` with what they leave to shorter ones."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, length: int, shorter: list["Level"]):
        self.length = length
        self.grams, times = added_up(_shortened(grams, length), counts)
        self.contexts, total = _totals(self.grams & ~_LAST, times)
        _, followers = _totals(self.grams & ~_LAST, np.ones(len(times), np.int64))
        self.left = _DISCOUNT * followers / np.maximum(total, 1)
        of = _find(self.contexts, self.grams & ~_LAST)
        self.share = (times - _DISCOUNT) / total[of] + self.left[of] * probabilities(self.grams, shorter)


def probabilities(asked: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Probability of the last character of each n-gram ``asked`` for; ``levels`` go from short to long contexts."""
    share = np.full(len(asked), 1 / 256)
    for level in levels:
        wanted = _shortened(asked, level.length)
        context, known = _find(level.contexts, wanted & ~_LAST), _find(level.grams, wanted)
        share = np.where(known >= 0, level.share[known] if len(level.share) else 0, share * np.where(context >= 0, level.left[context] if len(level.left) else 0, 1))
    return share


def levels_of(grams: np.ndarray, counts: np.ndarray, lengths: range, shorter: list[Level]) -> list[Level]:
    """``shorter`` levels and those of ``lengths``, from training n-grams and their counts."""
    levels = list(shorter)
    for length in lengths:
        levels.append(Level(grams, counts, length, levels))
    return levels


def arcs_and_states(asked: np.ndarray, levels: list[Level]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What texts with the n-grams ``asked`` pass in ``levels``: arcs with log10 weights, and states with the log10 cost of failing over.

    For every n-gram that is the arc of its longest known form, and the states before it on the way there.
    """
    arcs, weights, states, costs = [], [], [], []
    for level in reversed(levels):
        size = np.uint64(level.length) << _LENGTH
        wanted = np.unique(_shortened(asked, level.length)) if level.length < ORDER - 1 else asked
        known = _find(level.grams, wanted)
        arcs.append(wanted[known >= 0] | size)
        weights.append(np.log10(level.share[known[known >= 0]]))
        asked = wanted[known < 0]
        context = _find(level.contexts, np.unique(asked & ~_LAST))
        context = context[context >= 0]
        states.append(level.contexts[context] | size)
        costs.append(np.log10(level.left[context]))
    return tuple(np.concatenate(x) for x in (arcs, weights, states, costs))


def all_arcs_and_states(levels: list[Level]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same for everything in ``levels``."""
    sized = lambda keys, level: keys | np.uint64(level.length) << _LENGTH
    return (
        np.concatenate([sized(x.grams, x) for x in levels]), np.log10(np.concatenate([x.share for x in levels])),
        np.concatenate([sized(x.contexts, x) for x in levels]), np.log10(np.concatenate([x.left for x in levels])),
    )


class Automaton:
    """States (known contexts) with weighted arcs for characters, and a failure arc each to the longest known shorter context."""

    def __init__(self, arcs: np.ndarray, weights: np.ndarray, states: np.ndarray, costs: np.ndarray):
        root = np.arange(256, dtype=np.uint64)  # the empty context has an arc for every character
        missing = root[_find(np.sort(arcs), root) < 0]
        lowest = costs[states == 0][0] if (states == 0).any() else 0.0
        arcs, weights = np.concatenate([arcs, missing]), np.concatenate([weights, np.full(len(missing), lowest - np.log10(256))])
        self.states = np.unique(np.concatenate([arcs & ~_LAST, states, np.zeros(1, np.uint64)]))
        self.cost = np.zeros(len(self.states))
        self.cost[np.searchsorted(self.states, states)] = costs
        length = (self.states >> _LENGTH).astype(np.int64)
        self.failure = self.longest(self.states & ((np.uint64(1) << _LENGTH) - np.uint64(1)), length - 1)
        code = (np.searchsorted(self.states, arcs & ~_LAST) << 8) + (arcs & _LAST).astype(np.int64)
        order = np.argsort(code)
        # Most arcs are found by hash at once, the others by a binary search.
        self.hash_shift = np.uint64(64 - max(8, (4 * len(code)).bit_length()))
        self.by_hash = np.zeros(1 << 64 - int(self.hash_shift), np.int32)
        self.by_hash[self._hash(code[order])] = np.arange(len(code))
        arcs, self.code, self.weight = arcs[order], code[order], weights[order]
        reach = np.where(arcs & _LAST == END, ORDER, (arcs >> _LENGTH).astype(np.int64) + 1)  # after an end, all is known of what comes before
        self.target = self.longest(self._after(arcs), np.minimum(reach, ORDER - 1))

    @staticmethod
    def _after(arcs: np.ndarray) -> np.ndarray:
        """The context that the character of each arc and those before it make."""
        last = arcs & _LAST
        before = (arcs & ((np.uint64(1) << _LENGTH) - np.uint64(1))) >> np.uint64(8) & ~_LAST
        return np.where(last == END, _START, before | last << np.uint64(8 * (ORDER - 1)))

    def _hash(self, code: np.ndarray) -> np.ndarray:
        return (code.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.hash_shift

    def longest(self, contexts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The state of the longest known form of each context that has at most so many characters."""
        found = np.zeros(len(contexts), np.int64)
        open_ = np.arange(len(contexts))
        for length in range(ORDER - 1, 0, -1):
            now = open_[lengths[open_] >= length]
            at = _find(self.states, _shortened(contexts[now], length) & ~_LAST | np.uint64(length) << _LENGTH)
            found[now[at >= 0]] = at[at >= 0]
            open_ = np.setdiff1d(open_, now[at >= 0], assume_unique=True)
        return found

    def walk(self, stream: np.ndarray) -> np.ndarray:
        """log10 probability of every character of a ``stream`` of texts.

        Long streams are cut into lanes that walk side by side, each from the state that the characters before it lead to.
        """
        out = np.empty(len(stream))
        steps = max(1, -(-len(stream) // _LANES))
        start = np.arange(0, len(stream), steps)
        before = np.concatenate([np.full(ORDER - 1, END, np.uint8), stream])[start[:, None] + np.arange(ORDER)[None, :-1]]
        context, ended = np.zeros(len(start), np.uint64), np.zeros(len(start), bool)
        for k in range(1, ORDER):
            ended |= before[:, -k] == END
            context |= np.where(ended, np.uint8(END), before[:, -k]).astype(np.uint64) << np.uint64(8 * (ORDER - k))
        state = self.longest(context, np.full(len(start), ORDER - 1))
        for step in range(steps):
            at = start[: np.searchsorted(start, len(stream) - step)] + step
            state, letter = state[: len(at)], stream[at].astype(np.int64)
            arc = self.by_hash[self._hash((state << 8) + letter)]
            hit = self.code[arc] == (state << 8) + letter
            total, open_ = np.where(hit, self.weight[arc], 0), np.flatnonzero(~hit)
            state = np.where(hit, self.target[arc], state)
            while len(open_):
                wanted = (state[open_] << 8) + letter[open_]
                arc = np.minimum(np.searchsorted(self.code, wanted), len(self.code) - 1)
                hit = self.code[arc] == wanted
                total[open_[hit]] += self.weight[arc[hit]]
                state[open_[hit]] = self.target[arc[hit]]
                open_ = open_[~hit]
                total[open_] += self.cost[state[open_]]
                state[open_] = self.failure[state[open_]]
            out[at] = total
        return out


def _by_frequency(times: np.ndarray) -> np.ndarray:
    """Frequent words get small numbers, which compress well."""
    return np.argsort(-times.astype(np.int64), kind="stable")


def _pack(grams: np.ndarray) -> bytes:
    """Sorted n-grams as differences, the low and high halves of all of them side by side."""
    steps = np.diff(grams, prepend=np.uint64(0))
    return squeeze(np.concatenate([steps & np.uint64(0xFFFFFFFF), steps >> np.uint64(32)]).astype("<u4"))


def _unpack(data: bytes) -> np.ndarray:
    low, high = spread(data).astype(np.uint64).reshape(2, -1)
    return np.cumsum(low | high << np.uint64(32), dtype=np.uint64)


def _rounded(values: np.ndarray) -> bytes:
    """32-bit floats with 13 significant bits, which take about half the room."""
    return squeeze((values.astype("<f4").view("<u4") + np.uint32(0x400)) & np.uint32(0xFFFFF800))


def _dealt(grams: np.ndarray, seen: np.ndarray, parts: int) -> dict[str, list]:
    """N-grams and their counts by section, which the three characters before the last one decide."""
    head = grams >> np.uint64(8 * (ORDER - _SHORT))
    section = (mix(head) >> np.uint64(64 - parts)).astype(np.int32)
    order = np.argsort(section, kind="stable")
    at = np.flatnonzero(np.diff(section[order], prepend=-1))
    cut = list(zip(at.tolist(), [*at[1:].tolist(), len(order)]))
    return {"section": section[order][at].tolist(), "gram": [_pack(grams[order[i:j]]) for i, j in cut], "seen": [squeeze(seen[order[i:j]].astype("<u4")) for i, j in cut]}


def _encode_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts: their characters, the words and n-grams in them, and how often each occurs in training texts."""
    parts = sections(texts.sparkSession)

    def run(batches):
        part_id, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def flush():
            ids, held_out, n, hashes, streams, grams, seen = ([h[k] for h in held] for k in range(7))
            n, hashes = np.concatenate(n), np.concatenate(hashes)
            known, code = np.unique(hashes, return_inverse=True)
            training = np.repeat(~np.concatenate(held_out), n)
            times = np.bincount(code, minlength=len(known)).astype("<u4")
            rank = np.empty(len(known), "<u4")
            rank[_by_frequency(times)] = np.arange(len(known))
            grams, seen = added_up(np.concatenate(grams), np.concatenate(seen))
            stream = np.concatenate(streams)
            row = {
                "block": (part_id << 32) + number, "doc_id": sum((i.to_pylist() for i in ids), []), "held_out": np.concatenate(held_out).tolist(), "n": n.tolist(),
                "word": known.view(np.int64), "trained": np.bincount(code[training], minlength=len(known)),
                "times": squeeze(times), "code": squeeze(rank[code]),
                "stream": squeeze_bytes(stream), **_dealt(grams, seen, parts),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        size = 0
        for batch in batches:
            for part in slices(batch):
                words = words_of(part)
                stream, starts = character_stream(words)
                ends = words.first[1:] + np.arange(part.num_rows)
                is_word = np.ones(len(starts) - 1, bool)
                is_word[ends] = False
                hashes = np.full(len(is_word), _END_HASH, np.uint64)
                hashes[is_word] = words.hashes()
                held_out = part.column("held_out").to_numpy(zero_copy_only=False)
                grams, training = grams_of(stream), np.repeat(~held_out, np.diff(starts[ends + 1], prepend=0))
                mine, others = np.sort(grams[training]), np.unique(grams[~training])
                mine, seen = _totals(mine, np.ones(len(mine), np.int64))
                held.append((part.column("doc_id"), held_out, words.counts() + 1, hashes, stream, np.concatenate([mine, others]), np.concatenate([seen, np.zeros(len(others), np.int64)])))
                size += len(hashes)
                if size >= _BLOCK_WORDS:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([
        ("block", pa.int64()), ("doc_id", longs), ("held_out", pa.list_(pa.bool_())), ("n", ints), ("word", longs), ("trained", ints), ("times", pa.binary()), ("code", pa.binary()),
        ("stream", pa.binary()), ("section", ints), ("gram", pa.list_(pa.binary())), ("seen", pa.list_(pa.binary())),
    ])
    return texts.mapInArrow(run, "block long, doc_id array<long>, held_out array<boolean>, n array<int>, word array<long>, trained array<int>, times binary, code binary, stream binary, section array<int>, gram array<binary>, seen array<binary>")


def _short_levels(blocks: DataFrame) -> list[Level]:
    """Levels of contexts of up to two characters: at most 2 ** 24 n-grams of three bytes, and far fewer in any language."""

    def triples(batches):
        for batch in batches:
            for gram, seen in zip(batch.column("gram").to_pylist(), batch.column("seen").to_pylist()):
                keys, counts = added_up(_shortened(np.concatenate([_unpack(g) for g in gram]), _SHORT - 1), np.concatenate([spread(n) for n in seen]).astype(np.int64))
                yield pa.record_batch([pa.array(keys[counts > 0].view(np.int64)), pa.array(counts[counts > 0])], names=["gram", "n"])

    counted = blocks.select("gram", "seen").mapInArrow(triples, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return levels_of(counted["gram"].to_numpy().view(np.uint64), counted["n"].to_numpy(), range(_SHORT), [])


def _passed_arcs(blocks: DataFrame, short: list[Level]) -> DataFrame:
    """For every block, the arcs and states of longer contexts that its texts pass after training on all blocks."""
    shipped = blocks.sparkSession.sparkContext.broadcast(short)

    def answer(table: pa.Table) -> pa.Table:
        grams = [_unpack(g) for g in table["gram"].to_pylist()]
        known, counts = added_up(np.concatenate(grams), np.concatenate([spread(n) for n in table["seen"].to_pylist()]).astype(np.int64))
        levels = levels_of(known[counts > 0], counts[counts > 0], range(_SHORT, ORDER), shipped.value)[_SHORT:]
        rows = []
        for asked in grams:
            arcs, weights, states, costs = arcs_and_states(asked, levels)
            a, s = np.argsort(arcs), np.argsort(states)
            rows.append((_pack(arcs[a]), _rounded(weights[a]), _pack(states[s]), _rounded(costs[s])))
        return pa.table({"block": table["block"], **{name: pa.array(column, pa.binary()) for name, column in zip(_ANSWER, zip(*rows))}})

    asked = blocks.select("block", F.explode(F.arrays_zip("section", "gram", "seen")).alias("x")).select("block", "x.section", "x.gram", "x.seen")
    return asked.groupBy("section").applyInArrow(answer, "block long, " + ", ".join(f"{name} binary" for name in _ANSWER))


_ANSWER = ("arcs", "weights", "states", "costs")


def _spelled_tokens(stream: np.ndarray, automaton: Automaton) -> np.ndarray:
    """log10 probability of each token of a stream by its characters."""
    ends = np.flatnonzero((stream == 32) | (stream == END))  # every token's last character
    return np.add.reduceat(automaton.walk(stream), np.concatenate([[0], ends[:-1] + 1]))


def _word_totals(blocks: DataFrame) -> DataFrame:
    """For every block, the training counts of its words over all blocks, in the order of its word list."""
    parts = sections(blocks.sparkSession)

    def ask(batches):
        for batch in batches:
            for block, word, trained in zip(batch.column("block").to_pylist(), batch.column("word"), batch.column("trained")):
                word, trained = word.values.to_numpy().view(np.uint64), trained.values.to_numpy()
                edges = np.searchsorted(word >> np.uint64(64 - parts), np.arange((1 << parts) + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(edges))
                offsets = pa.array(np.append(edges[full], edges[-1]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (word.view(np.int64), trained)]
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array(np.full(len(full), block)), *lists], names=["section", "block", "word", "trained"])

    def answer(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks()
        _, code = np.unique(words.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(code, weights=table["trained"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        lengths = words.value_lengths().to_numpy()
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(total[code]))
        first = np.arange(len(lengths)) == 0  # totals of the section go with one of its rows
        return pa.table({"block": table["block"], "section": table["section"], "total": lists, "kinds": np.where(first, (total > 0).sum(), 0), "tokens": np.where(first, total.sum(), 0)})

    asked = blocks.select("block", "word", "trained").mapInArrow(ask, "section int, block long, word array<long>, trained array<int>")
    return asked.groupBy("section").applyInArrow(answer, "block long, section int, total array<long>, kinds long, tokens long")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text after learning from those that are not ``held_out``.

    Tokens are the words ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, and one end per text.  Returns for every
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (of word shares alone, smoothed by half a count) and ``score``, both log10
    probabilities.  Null and empty texts consist of their end.  Rows without an id count as held out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    blocks = stored(_encode_blocks(texts), "blocks")
    totals = stored(_word_totals(blocks), "totals")
    short = _short_levels(blocks)
    shipped = texts.sparkSession.sparkContext.broadcast(all_arcs_and_states(short))
    kinds, tokens = totals.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {name: block[name][0] for name in block.column_names}
        n = row["n"].values.to_numpy()
        times, code = spread(row["times"].as_py()), spread(row["code"].as_py())
        stream = spread_bytes(row["stream"].as_py())
        at = np.cumsum(n) - n
        answered = counts.filter(pc.is_valid(counts["total"])).sort_by("section")
        count = answered["total"].combine_chunks().flatten().to_numpy()[_by_frequency(times)]
        passed = counts.filter(pc.is_valid(counts["arcs"]))
        joined = lambda name, read, first: np.concatenate([first, *(read(x) for x in passed[name].to_pylist())])
        floats = lambda data: spread(data, "<f4").astype(float)
        automaton = Automaton(*(joined(name, read, first) for name, read, first in zip(_ANSWER, (_unpack, floats) * 2, shipped.value)))
        spelled = _spelled_tokens(stream, automaton)
        base = np.log10((count + 0.5) / (tokens + 0.5 * (kinds + 1)))
        by_count = base[code] + np.where(count > 0, 0, 1)[code] * spelled  # unknown words split one share
        mixed = np.log10(_BY_COUNT * 10.0**by_count + (1 - _BY_COUNT) * 10.0**spelled)
        return pa.table({
            "doc_id": row["doc_id"].values, "held_out": row["held_out"].values, "n_tokens": n.astype(np.int64), "n_known": np.add.reduceat((count > 0)[code].astype(np.int64), at),
            "train_tokens": np.full(len(n), tokens, np.int64), "base_score": np.add.reduceat(base[code], at), "score": np.add.reduceat(mixed, at),
        })

    answers = totals.select("block", "section", "total").unionByName(_passed_arcs(blocks, short), allowMissingColumns=True)
    return blocks.drop("word", "trained", "section", "gram", "seen").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
