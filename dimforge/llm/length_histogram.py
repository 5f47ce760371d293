"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are encoded once and aggregated by their number of tokens.  Sums over the
lengths above each one then answer, for any context limit, how many documents are cut,
how many tokens are kept and lost, and where the quantiles lie, without reading the
texts again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dimforge.llm.bpe import encoder
from dimforge.llm.scratch import stored
from dimforge.llm.words import slices

_BLOCK = 1024


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has 0 tokens."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        bpe = encoder(shipped.value)
        for batch in batches:
            for part in slices(batch):
                n = [len(bpe.encode(t.as_py() or "")) for t in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array(n, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "CAST(text AS STRING) text").mapInArrow(run, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit of that many tokens.

    * ``n_docs``: documents of exactly this length;
    * ``n_docs_longer``, ``tokens_longer``: documents above the limit and their tokens;
    * ``tokens_kept``: tokens left if every document is cut at the limit;
    * ``tokens_cut``: tokens lost by that;
    * ``quantile``: share of the documents that are at most this long.

    No documents give no rows.  Lengths are summed first within blocks of neighbouring lengths
    and then over the blocks, so no task ever holds the whole histogram.
    """
    counts = stored(lengths.groupBy(F.col("n_tokens").alias("limit")).agg(F.count(F.lit(1)).alias("n_docs")), "lengths")
    counts = counts.withColumns({"tokens": F.col("limit") * F.col("n_docs"), "block": F.floor(F.col("limit") / _BLOCK)})
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = W.orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)  # a row per 1024 lengths
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(W.orderBy("block").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("all_docs"),
        F.sum("block_tokens").over(W.orderBy("block").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("all_tokens"),
    )
    inside = W.partitionBy("block").orderBy(F.desc("limit")).rowsBetween(W.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("docs_above")
    tokens = F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("tokens_above")
    return (
        counts.join(blocks, "block")
        .select("limit", "n_docs", "all_docs", longer.alias("n_docs_longer"), tokens.alias("tokens_longer"), "all_tokens")
        .select(
            "limit",
            "n_docs",
            "n_docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_docs_longer") * F.col("limit")).alias("tokens_kept"),
            (F.col("tokens_longer") - F.col("n_docs_longer") * F.col("limit")).alias("tokens_cut"),
            (1 - F.col("n_docs_longer") / F.col("all_docs")).alias("quantile"),
        )
    )
