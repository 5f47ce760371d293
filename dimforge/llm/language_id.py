"""Language identification by the nearest of several centroids per language.

A text is a vector of letter n-gram frequencies weighted by rarity and scaled to length one.
The vectors of each language's sample are clustered into a few centroids, since one language
may be written in several ways.  A text gets the language of the centroid with the largest
cosine; it is rejected if that cosine is far below what the centroid's own sample reaches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.scratch import dropped, stored
from dimforge.llm.words import slices, text_buffer

UNDETERMINED = "und"
_DIMENSIONS = 1 << 13
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # only letters tell a language


@dataclass(frozen=True)
class LanguageModel:
    weights: np.ndarray  # rarity of each n-gram bucket
    centroids: np.ndarray  # one column per centroid
    languages: list[str]  # of each centroid
    lowest: np.ndarray  # cosine below which a text is rejected


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte n-grams (1 to 4 long) per text; other characters than letters count as a space."""
    n = len(offsets) - 1
    out = np.zeros((n, _DIMENSIONS), np.float32)
    folded = _FOLD[data]
    for k in range(n):
        text = folded[offsets[k] : offsets[k + 1]].astype(np.uint32)
        if len(text):
            text = text[np.concatenate([[True], (text[1:] != 32) | (text[:-1] != 32)])]
        gram = np.zeros(len(text), np.uint32)
        for size in range(1, 5):
            if len(text) < size:
                break
            gram = (gram[: len(text) - size + 1] << np.uint32(8)) | text[size - 1 :]
            bucket = ((gram + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(19)
            out[k] += np.bincount(bucket, minlength=_DIMENSIONS)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means, started at texts spread evenly from the typical to the odd; fewer centroids if there are fewer texts."""
    order = np.argsort(-(vectors @ _unit(vectors.mean(0, keepdims=True))[0]), kind="stable")
    k = min(k, len(vectors))
    centres = vectors[order[[(2 * c + 1) * len(vectors) // (2 * k) for c in range(k)]]]
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(1)
        centres = _unit(np.array([vectors[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, per_language: int = 1000, centroids: int = 4, margin: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` different texts a language.

    The rows with the smallest hashes of their text are taken, so the sample does not depend on the
    order of the table, and repeated texts add nothing.  Languages are expected to be few.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select(F.col("lang").cast("string"), F.col("text").cast("string"))
    sample = stored(_smallest(rows.withColumn("key", F.xxhash64("text")), per_language), "languages")

    def share_of_texts(table: pa.Table) -> pa.Table:
        vectors = _sample_counts(table)
        return pa.table({"lang": table["lang"][:1], "seen": pa.array([(np.count_nonzero(vectors, axis=0) / len(vectors)).tobytes()], pa.binary())})

    # Texts and their vectors stay in the tasks, a language in each; a few vectors for each language come back.
    seen = [np.frombuffer(r.seen) for r in sorted(sample.groupBy("lang").applyInArrow(share_of_texts, "lang string, seen binary").collect())]
    if not seen:
        dropped(sample)
        return LanguageModel(np.ones(_DIMENSIONS, np.float32), np.zeros((_DIMENSIONS, 0), np.float32), [], np.zeros(0))
    weights = np.log((1 + 1e-3) / (np.mean(seen, axis=0) + 1e-3)).astype(np.float32) + np.float32(0.05)

    def centres_of(table: pa.Table) -> pa.Table:
        vectors = _sample_counts(table)
        vectors *= weights
        for row in vectors:
            row /= max(np.sqrt(row @ row), 1e-12)
        centres = _cluster(vectors, centroids)
        cosines = vectors @ centres.T
        nearest = cosines.argmax(1)
        lowest = [margin * float(cosines[nearest == c, c].min()) if (nearest == c).any() else 0.0 for c in range(len(centres))]
        columns = [pa.array([table["lang"][0].as_py()] * len(centres)), pa.array(range(len(centres)), pa.int32()), pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary()), pa.array(lowest, pa.float64())]
        return pa.table(columns, names=["lang", "number", "centre", "lowest"])

    found = sorted(sample.groupBy("lang").applyInArrow(centres_of, "lang string, number int, centre binary, lowest double").collect())
    dropped(sample)
    centres = np.array([np.frombuffer(r.centre, np.float32) for r in found])
    return LanguageModel(weights, centres.T, [r.lang for r in found], np.array([r.lowest for r in found]))


def _sample_counts(table: pa.Table) -> np.ndarray:
    """``gram_counts`` of the texts of one language, in the order of the texts."""
    texts = sorted(table["text"].to_pylist())
    vectors = np.empty((len(texts), _DIMENSIONS), np.float32)
    for k, text in enumerate(texts):
        vectors[k] = gram_counts(*text_buffer(pa.array([text])))[0]
    return vectors


def _smallest(rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` different texts per language with the smallest keys, by a threshold on the key's range."""
    span = 2.0**64
    counts = {r["lang"]: r["n"] for r in rows.select("lang", "key").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    limit = F.lit(None).cast("double")
    for lang, count in counts.items():
        limit = F.when(F.col("lang") == lang, -span / 2 + span * min(1.0, n / count)).otherwise(limit)
    return rows.where(F.col("key").cast("double") <= limit).groupBy("lang", "key").agg(F.min("text").alias("text")).select("lang", "text")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of every row.

    ``lang_pred`` is ``und`` for a null text and for one without letters; such rows and those too
    far from every centroid are rejected.  Whole texts are read; repeated rows are judged alike.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids of fixed size per language

    def run(batches):
        model = shipped.value
        languages = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                if part.num_rows > 256:
                    parts = [part.slice(k, 256) for k in range(0, part.num_rows, 256)]
                else:
                    parts = [part]
                for some in parts:
                    vectors = gram_counts(*text_buffer(some.column("text"))) * model.weights
                    cosines = _unit(vectors) @ model.centroids
                    best = cosines.argmax(1) if cosines.shape[1] else np.full(some.num_rows, -1)
                    score = np.clip(cosines.max(1), 0, 1) if cosines.shape[1] else np.zeros(some.num_rows)
                    best = np.where(some.column("has_letter").to_numpy(zero_copy_only=False), best, -1)
                    score = np.where(best < 0, 0.0, score)
                    low = np.append(model.lowest, np.inf)[best]
                    yield pa.record_batch(
                        [some.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score, pa.float64()), pa.array(score < low)],
                        names=["doc_id", "lang_pred", "score", "rejected"],
                    )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("text").cast("string").rlike("\\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
