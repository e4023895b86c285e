"""Toxicity scores from positive and unlabelled text.

Confirmed toxic texts are positive examples; all other text is unlabelled, not
clean.  A linear classifier on words and their beginnings, which stand for all
inflected forms, is trained with the non-negative risk estimator: the loss of
unlabelled text as negative, less the share that the class prior says is
positive, and never below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import bytes_of, runs, word_hashes, word_spans

#: Texts learned from: at most this many of each kind.
POSITIVE_TEXTS = 4096
UNLABELLED_TEXTS = 16384
#: Bytes of the beginnings that count as features besides the whole word.
BEGINNINGS = (4, 6, 8)
#: A feature counts if it stands in so many positive texts, and is commoner in
#: them by so many standard deviations.
LEAST_TEXTS = 4
LEAST_GAIN = 5.0

#: Letters and digits in lower case, as random codes; other ASCII parts words.
_CODES = np.zeros(256, np.uint64)
_random = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_CODES[48:58], _CODES[97:123], _CODES[65:91], _CODES[128:] = (
    _random[48:58], _random[97:123], _random[97:123], _random[128:])


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word and word beginning."""
    starts, ends, first = word_spans(data, bounds, _CODES != 0)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    rows, found = [row], [word_hashes(data, starts, ends, _CODES)]
    for n in BEGINNINGS:
        long = ends - starts > n
        rows.append(row[long])
        found.append(word_hashes(data, starts[long], starts[long] + n, _CODES) + np.uint64(n))
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(33)).astype(np.int64)


def _features(batches):
    for batch in batches:
        data, bounds = bytes_of(batch.column("text"))
        out = []
        for low, high in runs(bounds):
            row, word = word_features(data, bounds[low:high + 1])
            pair = np.unique((row << 31) | word)
            ends = np.searchsorted(pair >> 31, np.arange(high - low + 1))
            word = (pair & ((1 << 31) - 1)).astype(np.int32)
            out += [word[ends[i]:ends[i + 1]].tobytes() for i in range(high - low)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("positive"), pa.array(out, pa.binary())],
                                         ["doc_id", "positive", "words"])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 600, rate: float = 0.03, decay: float = 1e-5) -> dict:
    """Weights of the chosen features and the intercept, from the features of texts.

    ``prior`` is the share of positives among unlabelled texts.  With no
    positive text the scores are the prior for every text.
    """
    base = float(np.log(max(prior, 1e-4) / (1 - min(prior, 0.9))))
    if not positive or not unlabelled:
        return {"words": np.zeros(0, np.int64), "weights": np.zeros(0), "bias": base}
    words, in_p = np.unique(np.concatenate(positive), return_counts=True)
    words, in_p = (x[in_p >= LEAST_TEXTS] for x in (words, in_p))
    everywhere = np.concatenate(unlabelled)
    everywhere.sort()
    in_u = np.searchsorted(everywhere, words, "right") - np.searchsorted(everywhere, words)
    del everywhere
    p, u = in_p / len(positive), (in_u + 0.5) / len(unlabelled)
    # Standard deviations by which a feature is commoner in positive text.
    gain = (p - u) / np.sqrt(u / len(positive) + u / len(unlabelled))
    words = words[gain > LEAST_GAIN].astype(np.int64)

    (row_p, at_p), (row_u, at_u) = _known(positive, words), _known(unlabelled, words)
    w = np.zeros(len(words) + 1)
    w[-1] = base
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def scored(row, at, texts):
        """Scores, and how the mean score of the texts changes with each weight."""
        s = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], minlength=texts) + w[-1], -30, 30)))
        slope = s * (1 - s) / texts
        return s.mean(), np.append(np.bincount(at, slope[row], minlength=len(words)), slope.sum())

    for step in range(1, steps + 1):
        # Sigmoid loss: a text's loss as negative is its score, as positive 1 - score.
        (sp, slope_p), (su, slope_u) = scored(row_p, at_p, len(positive)), scored(row_u, at_u, len(unlabelled))
        as_negative = slope_u - prior * slope_p
        gradient = as_negative - prior * slope_p if su >= prior * sp else -as_negative
        gradient[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return {"words": words, "weights": w[:-1], "bias": float(w[-1])}


def _known(texts: list[np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in ``words`` of every feature that is among these."""
    rows, places = [], []
    for k, text in enumerate(texts):  # few of a text's features are known
        at = np.searchsorted(words, text)
        at[at == len(words)] = 0
        at = at[words[at] == text] if len(words) else at[:0]
        rows.append(np.full(len(at), k))
        places.append(at)
    return np.concatenate(rows), np.concatenate(places)


def learn(texts: DataFrame, labels: DataFrame) -> dict:
    """Trains on ``texts`` (``doc_id, text``) and ``labels`` (``doc_id,
    toxic``), which hold only what may be learned from.

    At most ``POSITIVE_TEXTS`` and ``UNLABELLED_TEXTS`` texts are used, chosen
    by a hash of ``doc_id``; the driver holds their distinct features.  Of rows
    that share an id, one is learned from.  The class prior is the share of
    toxic texts among all labelled ones.  Without texts or labels every score
    is the prior.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    toxic, total = marked.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count("*")).first()
    prior = min(0.5, max(0.01, (toxic or 0) / max(1, total)))
    order = F.xxhash64("doc_id")
    positive = (marked.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id")
                .limit(POSITIVE_TEXTS).withColumn("positive", F.lit(True)))
    unlabelled = (texts.select("doc_id").where("doc_id is not null").distinct().orderBy(order, "doc_id")
                  .limit(UNLABELLED_TEXTS).withColumn("positive", F.lit(False)))
    rows = (texts.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(positive.unionByName(unlabelled)), "doc_id").select("doc_id", "positive", "text")
            .mapInArrow(_features, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, positive boolean, words binary")
            .groupBy("doc_id", "positive").agg(F.min("words").alias("words")).orderBy("doc_id", "positive").toArrow())
    words = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("words")]
    is_positive = rows.column("positive").to_pylist()
    return fit([w for w, p in zip(words, is_positive, strict=True) if p],
               [w for w, p in zip(words, is_positive, strict=True) if not p], prior)


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher: likelier toxic) to ``docs``.

    Whole texts are read.  A null or empty text gets the score of a text
    without known words.  Repeated rows score alike, an empty table gives an
    empty result, and an existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]
    schema = docs.select(*kept).withColumn("score", F.lit(0.0)).schema

    def predict(batches):
        words, weights = shared.value["words"], shared.value["weights"]
        # Most features aren't known; their low bits tell so for nearly all.
        known = np.zeros(1 << 16, bool)
        known[words & 0xFFFF] = True
        for batch in batches:
            data, bounds = bytes_of(batch.column("__bytes"))
            total = np.full(batch.num_rows, shared.value["bias"])
            for low, high in runs(bounds):
                row, word = word_features(data, bounds[low:high + 1])
                near = known[word & 0xFFFF]
                row, word = row[near], word[near]
                at = np.searchsorted(words, word)
                at[at == len(words)] = 0
                hit = words[at] == word if len(words) else np.zeros(0, bool)
                if hit.any():
                    pair = np.unique(row[hit] * len(words) + at[hit])
                    total[low:high] += np.bincount(pair // len(words), weights[pair % len(words)], minlength=high - low)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                [*kept, "score"])

    return docs.select(*kept, F.col(text).cast("binary").alias("__bytes")).mapInArrow(predict, schema)
