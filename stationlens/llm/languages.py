"""Language identification with bit-sliced Bloom filters of letter n-grams.

One filter holds an n-gram's languages as a bit mask, so a lookup returns every
language that contains the n-gram.  A text's n-grams vote for all languages in
their masks.  The votes that false positives explain are taken off, and the
language with the most votes left wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import bytes_of, mix, runs

#: Labelled texts learned from: at most this many for each language.
TEXTS_PER_LANGUAGE = 512
#: An n-gram belongs to a language if it makes up this share of its n-grams...
LEAST_SHARE = 2e-5
#: ...and at least this part of the share it has where it is commonest, which
#: keeps out passages in another language.
LEAST_PART = 0.2
WIDTH = 4
HASHES = 2
UNDETERMINED = "und"

#: Letters as lower-case bytes (those over 127 belong to letters beyond
#: A-Z); every other byte counts as a space.
_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def ngram_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of the rows, as numbers, and each one's row.

    Runs of other bytes count as one space; n-grams don't cross rows.
    """
    low, high = int(bounds[0]), int(bounds[-1])
    letters = _LETTERS[data[low:high]]
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    letters, row = letters[keep], row[keep]
    n = max(0, len(letters) - WIDTH + 1)
    code = np.zeros(n, np.uint64)
    for k in range(WIDTH):
        code = (code << np.uint64(8)) | letters[k:k + n]
    same = row[:n] == row[WIDTH - 1:WIDTH - 1 + n]
    return code[same], row[:n][same]


def _count(batches):
    for batch in batches:
        data, bounds = bytes_of(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            totals: dict[int, int] = {}
            for i in np.flatnonzero(langs == lang):
                for a, b in _cuts(bounds[i], bounds[i + 1]):
                    codes, n = np.unique(ngram_codes(data, np.array([a, b]))[0], return_counts=True)
                    for c, m in zip(codes.tolist(), n.tolist(), strict=True):
                        totals[c] = totals.get(c, 0) + m
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(totals), pa.string()),
                "code": pa.array(list(totals), pa.int64()), "n": pa.array(list(totals.values()), pa.int64())})


def _cuts(low: int, high: int, size: int = 1 << 20):
    """Pieces of one long text; n-grams across a cut don't matter for counts."""
    return [(a, min(a + size, high)) for a in range(low, high, size)]


def learn(labelled: DataFrame) -> dict:
    """The filter and the language names, from ``doc_id, text, lang``.

    At most ``TEXTS_PER_LANGUAGE`` texts of each language are read, spread
    over the table by a hash of ``doc_id``.  Only n-grams frequent enough to
    pass ``LEAST_SHARE`` reach the driver, at most 1 / LEAST_SHARE a language.
    """
    order = F.xxhash64("doc_id")
    chosen = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
              .select("doc_id", "lang", order.alias("h"))
              .groupBy("lang", F.pmod("h", F.lit(TEXTS_PER_LANGUAGE)).alias("part"))
              .agg(F.min_by("doc_id", F.struct("h", "doc_id")).alias("doc_id")).select("doc_id", "lang"))
    counts = (labelled.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")
              .mapInArrow(_count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
                .where(F.col("share") >= LEAST_SHARE).select("lang", "code", "share").toArrow())
    names = sorted(set(frequent.column("lang").to_pylist()))
    lang = np.searchsorted(names, np.array(frequent.column("lang").to_pylist(), str)) if names else []
    codes = frequent.column("code").to_numpy().astype(np.uint64)
    # What to say of a text too short for any n-gram: the commonest language.
    rows = {r["lang"]: r["count"] for r in labelled.where(F.col("lang").isin(names)).groupBy("lang").count().collect()}
    prior = np.array([rows[n] for n in names], float) / max(1, sum(rows.values()))
    distinct, at = np.unique(codes, return_inverse=True)
    shares = np.zeros((len(distinct), max(1, len(names))))
    shares[at, lang] = frequent.column("share").to_numpy()
    member = shares >= np.maximum(LEAST_PART * shares.max(axis=1, keepdims=True), 1e-12)
    return {"names": names, "prior": prior, **_filter(distinct, member)}


def _slots(codes: np.ndarray, bits: int) -> list[np.ndarray]:
    h = mix(codes)
    return [((h >> np.uint64(k * 24)) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in range(HASHES)]


def _filter(codes: np.ndarray, member: np.ndarray) -> dict:
    """Bit masks by slot, 64 languages a plane, and each language's rate of
    false positives."""
    bits = min(24, max(12, int(8 * max(1, len(codes))).bit_length()))
    planes = np.zeros((-(-member.shape[1] // 64), 1 << bits), np.uint64)
    for lang in range(member.shape[1]):
        for slot in _slots(codes[member[:, lang]], bits):
            planes[lang // 64, slot] |= np.uint64(1 << (lang % 64))
    filled = np.array([np.mean((planes[k // 64] >> np.uint64(k % 64)) & np.uint64(1))
                       for k in range(member.shape[1])])
    return {"bits": bits, "planes": planes, "false": filled ** HASHES}


def votes(model: dict, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row and language, the n-grams that the language contains,
    corrected for false positives."""
    rows, n_langs = len(bounds) - 1, len(model["names"])
    codes, row = ngram_codes(data, bounds)
    slots = _slots(codes, model["bits"])
    total = np.bincount(row, minlength=rows)
    out = np.zeros((rows, n_langs))
    for plane, table in enumerate(model["planes"]):
        mask = table[slots[0]]
        for slot in slots[1:]:
            mask = mask & table[slot]
        for lang in range(plane * 64, min(n_langs, plane * 64 + 64)):
            hit = ((mask >> np.uint64(lang % 64)) & np.uint64(1)).astype(float)
            out[:, lang] = np.bincount(row, hit, minlength=rows)
    false = model["false"]
    return np.maximum(0, (out - total[:, None] * false) / np.maximum(1 - false, 1e-9))


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the columns of ``docs``.

    ``score`` is the share of the winner among all corrected votes.  A text
    that is null, empty or without a letter gets ``und`` and 0, and so does
    every text when nothing could be learned.  A text too short for an n-gram
    gets the commonest language.  Ties go to the first language by name.  Whole
    texts are read; of the other columns only ``text`` is used, and existing
    columns named like the new ones are replaced.
    """
    model = learn(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    # Only the text goes to Python, and only the result comes back; the other
    # way, a batch of long texts would be in memory three times.
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, letter: pa.Array) -> pa.Array:
        filters = shared.value
        names = np.array([*filters["names"], UNDETERMINED], object)
        data, bounds = bytes_of(texts)
        count = np.zeros((len(texts), len(names) - 1))
        for low, high in runs(bounds):
            if high - low > 1 or bounds[high] - bounds[low] <= 1 << 21:
                count[low:high] = votes(filters, data, bounds[low:high + 1])
            else:
                for cut in _cuts(bounds[low], bounds[high]):
                    count[low] += votes(filters, data, np.array(cut))[0]
        count += 1e-3 * filters["prior"]
        total = count.sum(axis=1)
        known = np.array(letter.to_pylist(), object).astype(bool)
        best = count.argmax(axis=1) if len(names) > 1 else np.zeros(len(count), np.int64)
        known = known & (len(names) > 1)
        score = np.where(known, count.max(axis=1, initial=0) / np.maximum(total, 1e-12), 0.0)
        label = names[np.where(known, best, len(names) - 1)]
        return pa.StructArray.from_arrays([pa.array(label.tolist(), pa.string()), pa.array(score)], ["lang_pred", "score"])

    found = predict(F.col(text).cast("binary"), has_letter(F.col(text)))
    return docs.select(*kept, found.alias("__found")).select(*kept, "__found.lang_pred", "__found.score")


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
