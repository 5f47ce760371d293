"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root to a node is a rule, a
conjunction of conditions such as ``upper_share > 0.4 AND word_length > 6``.  A logistic
regression with an L1 penalty gives most rules the weight zero.  The rest become one column
expression, so scoring needs nothing but the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.scratch import stored
from dimforge.llm.words import Words, mix, slices, text_buffer

STATISTICS = (
    "log_words", "word_length", "upper_share", "digit_share", "exclamations_per_word", "symbols_per_word",
    "stops_per_word", "repeat_share", "distinct_share", "words_per_line",
)


@dataclass(frozen=True)
class Rule:
    """``weight`` is added to the log odds where every ``(statistic, above, threshold)`` holds."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.conditions:
            out = out & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
        return out


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of good quality as an expression over the statistics."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + F.when(rule.column(), F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def statistics_of(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = Words(data, offsets)
    n, hashes = words.counts(), words.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    keyed = mix(words.doc.astype(np.uint64) + np.uint64(1)) ^ hashes  # equal only for a word repeated in its text
    order = np.argsort(keyed)
    first = np.ones(len(hashes), bool)
    first[order[1:]] = keyed[order[1:]] != keyed[order[:-1]]
    byte = lambda chars: _per_text(np.isin(data, np.frombuffer(chars, np.uint8)), offsets)
    upper = _per_text((data >= 65) & (data <= 90), offsets)
    letters = upper + _per_text((data >= 97) & (data <= 122), offsets)
    digits = _per_text((data >= 48) & (data <= 57), offsets)
    chars = _per_text((data & 0xC0) != 0x80, offsets)
    per_word = np.maximum(n, 1)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.first])
    return [
        np.log1p(n), chars / per_word, upper / np.maximum(letters, 1), digits / np.maximum(chars, 1), byte(b"!") / per_word,
        byte(b"#*$%&|<>") / per_word, byte(b".,;:") / per_word, total(same) / per_word, total(first) / per_word, n / (1 + byte(b"\n")),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                values = statistics_of(*text_buffer(part.column("text")))
                yield pa.record_batch([part.column("doc_id"), *[pa.array(v, pa.float64()) for v in values]], names=["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def _paths(tree: str) -> set[tuple]:
    """The conditions that lead to each node of a tree, from its printed form."""
    found, path = set(), []
    for line in tree.splitlines():
        depth = len(line) - len(line.lstrip())
        if m := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(m[1])], m[2] == ">", float(m[3]))))
            found.add(tuple(c for _, c in path))
    return found


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 16, depth: int = 3, penalty: float = 1e-3, seed: int = 7) -> RuleModel:
    """Learn from rows with the statistics and a ``label`` of 0 or 1.

    At most about ``max_rows`` rows are used, those with the smallest hashes of their statistics.
    Without rows of both labels, every text gets the share of label 1 (a half if there is none).
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double"), *STATISTICS)
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), ())
    key = F.xxhash64(*STATISTICS).cast("double") / 2.0**64 + 0.5
    rows = stored(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.where(key <= max_rows / n)).coalesce(4).select("label", "features", *STATISTICS), "training")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = [Rule(c) for c in sorted(set().union(*(_paths(t.toDebugString) for t in forest.trees)))]
    if not rules:
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), ())
    held = F.array(*[r.column().cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    fitted = lasso.fit(rows.select("label", array_to_vector(held).alias("features")).cache())
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def classify(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """Score every document after learning from the labelled ones that are not ``held_out``.

    ``labels`` has ``doc_id`` and ``quality``; ``held_out`` is an expression over ``doc_id``.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.
    Documents whose id is null are scored too, as held out.
    """
    measured = stored(measure(docs).withColumn("held_out", F.coalesce(held_out, F.lit(True))), "statistics")
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    model = fit(measured.where(~F.col("held_out")).join(known, "doc_id"))
    scored = measured.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
