"""All pairs of documents whose word n-gram sets are alike, as connected groups.

Two sets of n-grams with a Jaccard similarity of at least ``t`` must share some of their
first n-grams in any common order; taking rare n-grams first makes such meetings telling.

1. N-grams found in many documents are put into a fixed-size bitmap, and sorted last.
2. Documents with equal sets count as one, and sets of one size with the same first n-grams form a
   prefix group.  Each group sends its first n-grams once to where they are compared.  Groups of like
   size that share enough rare ones, or a frequent one, are candidates; a frequent one links all its
   groups to one of them, so no step lists all pairs.  A group of several sets is its own candidate.
3. Candidates are expanded to their sets, and these are compared exactly, in blocks.
   Blocks return only the links that hold their components together.

Nothing is missed: the order only decides how many candidates there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.hash_filter import frequent_hashes, maybe_in, members, sections
from dimforge.llm.scratch import stored
from dimforge.llm.words import mix, shingles, slices, words_of
from dimforge.operators.components import connected_components

FREQUENT = 32
_SHARED = 3
_BLOCK = 1024
_SURE = 1000
_FLUSH = 1 << 20


def _sets(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index and hash of every distinct n-gram, and the number and key of each text's set."""
    doc, value = shingles(words_of(part), size)
    count = np.bincount(doc, minlength=part.num_rows)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    ends = np.cumsum(count)
    return doc, value, count, mix(total[ends] - total[ends - count] + count.astype(np.uint64)).view(np.int64)


def _needed(count: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set must share with any set alike."""
    return -(-percent * count // 100)


def _prefixes(doc: np.ndarray, value: np.ndarray, count: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each set's first n-grams, whether these are frequent, and the prefix group of each set."""
    often = maybe_in(common, value)
    order = np.lexsort((value, often, doc))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    needed = _needed(count, percent)
    length = count - needed + np.minimum(_SHARED, needed)
    at = order[place < length[doc]]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value[at] ^ np.uint64(0x9E6C63D0876A9A35)), dtype=np.uint64)])
    ends = np.cumsum(length)
    return at, often[at], mix(total[ends] - total[ends - length] + mix(count.astype(np.uint64))).view(np.int64)


def _unseen(keys: np.ndarray, wanted: np.ndarray, sent: set[int]) -> np.ndarray:
    """Flags of the ``wanted`` keys that are not in ``sent``, which takes them in."""
    new = np.zeros(len(keys), bool)
    for k in np.flatnonzero(wanted).tolist():
        before = len(sent)
        sent.add(int(keys[k]))
        new[k] = len(sent) > before
    if len(sent) > _FLUSH:
        sent.clear()
    return new


def _candidates(texts: DataFrame, size: int, percent: int, shipped: Broadcast) -> DataFrame:
    """Links ``a``, ``b`` between prefix groups whose sets may be alike; a group of several sets is linked to itself."""
    parts = sections(texts.sparkSession)

    def send(batches):
        held, size_held = [], 0

        def flush():
            token, group, count, often, member = (np.concatenate(x) for x in zip(*held))
            section = (token >> np.uint64(64 - parts)).astype(np.int32)
            order = np.argsort(section, kind="stable")
            ends = np.cumsum(np.bincount(section, minlength=1 << parts))
            starts = ends - np.bincount(section, minlength=1 << parts)
            full = np.flatnonzero(ends > starts)
            offsets = pa.array(np.concatenate([starts[full], ends[full][-1:]]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (((token << np.uint64(parts)) >> np.uint64(32)).astype(np.uint32).view(np.int32), group, np.where(often, -count, count).astype(np.int32), member)]
            return pa.record_batch([pa.array(full, pa.int32()), *lists], names=["section", "token", "key", "count", "member"])

        sets_sent, groups_sent = set(), set()
        for batch in batches:
            for part in slices(batch):
                doc, value, count, key = _sets(part, size)
                at, often, group = _prefixes(doc, value, count, percent, shipped.value)
                new = _unseen(key, count > 0, sets_sent)
                whole = _unseen(group, new, groups_sent)
                # A set of a group that was sent before sends its first n-gram only, with its own key.
                of = doc[at]
                head = np.diff(of, prepend=-1) != 0
                goes = whole[of] | (head & new[of])
                member = np.where(head, key[of], 0)[goes]
                at, often, of = at[goes], often[goes], of[goes]
                held.append((value[at], group[of], count[of], often, member))
                size_held += len(at)
                if size_held >= _FLUSH:
                    yield flush()
                    held, size_held = [], 0
        if size_held:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        token, key, count, member = (table[c].combine_chunks().flatten().to_numpy() for c in ("token", "key", "count", "member"))
        named = np.flatnonzero(member)
        named = named[np.lexsort((member[named], key[named]))]
        several = named[1:][(key[named[1:]] == key[named[:-1]]) & (member[named[1:]] != member[named[:-1]])]
        links = [(key[several], key[several], np.ones(len(several), np.int64), np.full(len(several), _SURE))]
        order = np.lexsort((key, token))
        token, key, count = token[order], key[order], count[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        token, key, count = token[new], key[new], count[new]
        often, count = count < 0, np.abs(count)
        t, k, n = token[~often], key[~often], count[~often]
        for step in range(1, len(t)):
            same = np.flatnonzero(t[:-step] == t[step:])
            if not len(same):
                break
            x, y = n[same], n[same + step]
            fit = 100 * np.minimum(x, y) >= percent * np.maximum(x, y)
            same = same[fit]
            links.append((k[same], k[same + step], np.minimum(_SHARED, _needed(np.minimum(x, y)[fit], percent)), np.ones(len(same), np.int64)))
        if often.any():  # sizes that may match share one of two neighbouring classes
            t, k, n = (np.tile(x[often], 2) for x in (token, key, count))
            level = np.floor(np.log(n) / -np.log(percent / 100) + 1e-9).astype(np.int64) if percent < 100 else n
            level[len(level) // 2 :] += 1
            order = np.lexsort((k, level, t))
            t, k, level = t[order], k[order], level[order]
            start = np.ones(len(t), bool)
            start[1:] = (t[1:] != t[:-1]) | (level[1:] != level[:-1])
            hub = k[np.maximum.accumulate(np.where(start, np.arange(len(t)), 0))]
            links.append((hub[~start], k[~start], np.ones((~start).sum(), np.int64), np.full((~start).sum(), _SURE)))
        a, b, need, n = (np.concatenate(x) for x in zip(*links))
        a, b = np.minimum(a, b), np.maximum(a, b)
        order = np.lexsort((b, a))
        a, b, need, n = a[order], b[order], need[order], n[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        n = np.add.reduceat(n, at) if len(at) else n
        need = np.minimum.reduceat(need, at) if len(at) else need
        return pa.table({"a": a[at], "b": b[at], "need": need.astype(np.int64), "n": n.astype(np.int64)})

    sent = texts.mapInArrow(send, "section int, token array<int>, key array<long>, count array<int>, member array<long>")
    met = sent.groupBy("section").applyInArrow(meet, "a long, b long, need long, n long")
    return met.groupBy("a", "b").agg(F.min("need").alias("need"), F.sum("n").alias("n")).where("n >= need").select("a", "b")


def spanning_links(keys: np.ndarray, values: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> tuple[list[int], list[int]]:
    """Compare sets exactly; return a link from every set to the smallest key that it reaches."""
    count = np.array([len(v) for v in values])
    row = np.repeat(np.arange(len(values)), count)
    _, column, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    row, column = row[keep], shared[column[keep]]
    common = np.zeros((len(values), len(values)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        present = np.zeros((len(values), width), np.float32)
        present[row[lo:hi], column[lo:hi] - at] = 1
        common += present @ present.T
    alike = 100 * common >= percent * (count[:, None] + count[None, :] - common)
    label = np.arange(len(values))
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(values), bool)
    for start in order:
        if seen[start]:
            continue
        front = np.array([start])
        seen[start] = True
        while len(front):
            label[front] = start
            reached = alike[front].any(0) & ~seen
            seen |= reached
            front = np.flatnonzero(reached)
    other = np.flatnonzero(label != np.arange(len(values)))
    return keys[label[other]].tolist(), keys[other].tolist()


def spanning_links_by_group(groups: DataFrame, percent: int, kind: type = np.uint64) -> DataFrame:
    """Compare the members of each group (``component``, ``key``, ``value``), a pair of blocks at a time.

    ``value`` holds the hashes of a set as ``kind``.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, mine).alias("i"), F.greatest(other, mine).alias("j")))
    dealt = groups.join(sizes.where("n > 1").withColumn("blocks", blocks), "component").withColumn("pair", F.explode(pairs))
    tasks = 1 << sections(groups.sparkSession)
    # Small groups share a task; every pair of blocks of a large one has its own.
    dealt = dealt.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "pair")))

    def compare(table: pa.Table) -> pa.Table:
        group = table["component"].to_numpy()
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order])) + 1
        keys, values, a, b = table["key"].to_numpy(), table["value"], [], []
        for at in np.split(order, edges):
            x, y = spanning_links(keys[at], [np.frombuffer(values[int(k)].as_buffer(), kind) for k in at], percent)
            a += x
            b += y
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.select("task", "component", "key", "value").groupBy("task").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100 of their word n-grams.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id reachable by links,
    the document's own included) for every row.  Words are ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased.
    A text with fewer words than ``size`` has its whole sequence as its one n-gram.  Null texts and
    texts without words have none and are linked with nothing.  Equal texts are always linked, also
    under one doc_id; a null doc_id never becomes a component_id unless its group has no other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    only_text = texts.select("text")
    common = frequent_hashes(only_text, lambda batch: (shingles(words_of(part), size)[1] for part in slices(batch)), FREQUENT)
    shipped = texts.sparkSession.sparkContext.broadcast(common)
    groups = stored(connected_components(_candidates(only_text, size, percent, shipped)), "candidates")
    wanted = texts.sparkSession.sparkContext.broadcast(members(groups.select("node")))

    def describe(batches):
        sent: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                doc, value, count, key = _sets(part, size)
                _, _, group = _prefixes(doc, value, count, percent, shipped.value)
                ends = np.cumsum(count)
                sets = [None] * part.num_rows
                for k in np.flatnonzero(_unseen(key, maybe_in(wanted.value, group.view(np.uint64)) & (count > 0), sent)):
                    sets[k] = value[ends[k] - count[k] : ends[k]].tobytes()
                columns = [part.column("doc_id"), pa.array(count, pa.int64()), pa.array(key), pa.array(group, mask=np.array([s is None for s in sets], bool)), pa.array(sets, pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "key", "prefix_group", "value"])

    described = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, key long, prefix_group long, value binary"), "sets")
    sets = described.where("value IS NOT NULL").join(groups, F.col("prefix_group") == F.col("node")).groupBy("component", "key").agg(F.first("value").alias("value"))
    linked = connected_components(spanning_links_by_group(sets, percent)).withColumnRenamed("component", "lowest_key")
    keyed = described.select("doc_id", "n_shingles", "key").join(linked, F.col("key") == F.col("node"), "left").withColumn("of", F.coalesce("lowest_key", "key"))
    smallest = keyed.where("n_shingles > 0").groupBy("of").agg(F.min("doc_id").alias("smallest"))
    named = keyed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("of")).alias("of")).join(smallest, "of", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
