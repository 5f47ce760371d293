"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs reject whole sources that merely write differently.  Here the spread of every
statistic is summarised per language and source in a quantile sketch; a document is rejected
if a statistic lies far outside its group's middle half.  Sketches merge, so the cutoffs
of groups with few documents lean on those of their language, and of languages with few on those of the corpus.

All steps are column expressions and aggregates.  A text's repeated windows are found within
its own row, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.scratch import stored

_SPACE = "[\\x20\\x09-\\x0D]+"
_NOT_SPACE = "[^\\x20\\x09-\\x0D]"
_WINDOW = 5

#: Statistic -> (spreads allowed above the upper quartile, tolerance added to it).
RULES = {
    "symbols_per_word": (3.0, 0.1),
    "word_length": (3.0, 1.0),
    "duplicate_line_share": (3.0, 0.3),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur more than once; ``windows`` holds a hash per start."""

    def from_sorted(s: Column) -> Column:
        same = lambda j, k: F.coalesce(F.get(s, j)["h"] == F.get(s, k)["h"], F.lit(False))
        repeated = F.filter(F.transform(s, lambda x, j: F.when(same(j, j - 1) | same(j, j + 1), x["i"])), lambda i: i.isNotNull())
        return let(
            F.array_sort(repeated),
            lambda p: F.aggregate(
                F.transform(p, lambda i, j: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, j + 1) - i, F.lit(_WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    positions = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(F.array_sort(positions), from_sorted))


def text_statistics(text: Column) -> Column:
    """A struct of counts over one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    hashes = F.transform(F.filter(F.split(text, _SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.when(F.size(h) >= _WINDOW, F.sequence(F.lit(0), F.size(h) - _WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(_WINDOW)]))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    words = let(hashes, lambda h: F.struct(F.size(h).cast("long").alias("n_words"), let(windows(h), _covered_words).alias("n_repeat_words")))
    lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of every row."""
    counted = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), text_statistics(F.col("text").cast("string")).alias("s"))
    counted = counted.select("doc_id", "lang", "source", "s.words.*", "s.lines.*", "s.word_chars", "s.n_symbols")
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
            "symbols_per_word": F.try_divide("n_symbols", "n_words"),
            "word_length": F.try_divide("word_chars", "n_words"),
            "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        }
    )


def cutoffs(measured: DataFrame, min_docs: int = 200) -> DataFrame:
    """Upper cutoff of each statistic per language and source.

    A group's own cutoff weighs as much as its share of ``min_docs`` documents, and fully from there on; the
    rest is its language's, weighed alike, and the corpus's.  One more document never turns a cutoff over.
    Documents that fail the fixed base rules would only widen the spread, so they are left out.
    """
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RULES]
    )
    groups = stored(sketches, "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RULES]]

    def limits(sketch_table: DataFrame, suffix: str) -> DataFrame:
        quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        bounds = [
            (quartile(name, 0.75) + spreads * (quartile(name, 0.75) - quartile(name, 0.25)) + slack).alias(name + suffix)
            for name, (spreads, slack) in RULES.items()
        ]
        return sketch_table.select(*[c for c in ("lang", "source") if c in sketch_table.columns], F.col("n").alias("n" + suffix), *bounds)

    own, by_lang, overall = limits(groups, "_own"), limits(groups.groupBy("lang").agg(*merged), "_lang"), limits(groups.agg(*merged), "_all")
    table = own.join(by_lang.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(overall))  # one row
    weight = lambda n: F.least(F.lit(1.0), F.col(n) / F.lit(min_docs))
    blend = lambda n, own, wider: weight(n) * own + (1 - weight(n)) * wider
    return table.select(
        F.col("lang").alias("group_lang"),
        F.col("source").alias("group_source"),
        *[
            blend("n_own", F.col(f"{name}_own"), blend("n_lang", F.col(f"{name}_lang"), F.col(f"{name}_all"))).alias(f"max_{name}")
            for name in RULES
        ],
    )


def judge(docs: DataFrame, min_docs: int = 200) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, and the cutoffs applied.  Null texts have no words and fail the base
    rules.  A null language or source is a group like any other.  Repeated rows are judged alike.
    """
    measured = stored(measure(docs), "statistics")
    limits = stored(cutoffs(measured, min_docs), "cutoffs")
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
    within = reduce(lambda a, b: a & b, [F.coalesce(F.col(name) <= F.col(f"max_{name}"), F.lit(True)) for name in RULES])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
        *[f"max_{name}" for name in RULES],
    )
