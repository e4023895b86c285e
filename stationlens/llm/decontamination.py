"""Benchmark questions in training text, also with other numbers and names.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of template words are hash-joined with those of the benchmark.  Where
they match, the words behind the placeholders tell exact copies from questions
with new values.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.llm.storage import small, stored

#: Words of a template window, and how many of them must not be placeholders.
WINDOW = 5
LEAST_WORDS = 3
#: Share of an item's windows that a document holds if the item leaked.
LEAST_SHARE = 0.8
#: Words by which matched windows may be displaced, besides an eighth of the
#: item's length.
LEAST_ROOM = 2

NUMBER = r"[0-9][0-9.,:/]*(?<![.,:/])"
UNITS = ("percent|%|km|cm|mm|m|mi|miles?|ft|feet|inch(?:es)?|kg|mg|g|lbs?|oz|l|ml|km/h|mph|s|sec|seconds?|min|"
         "minutes?|h|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|pounds?|€|\\$|°C|°F")
#: A capitalised word after a small letter, so not one that begins a sentence.
NAME = r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}'-]*"
GAP = r"[\s]+"
#: Punctuation at a word's start and end, but not the sign or point of a number.
MARKS = r"[\p{P}`&&[^#@%]]"
#: Letters and spaces are passed over first, since most characters are such.
ENDS = (rf"(?![\p{{L}} ])(?:(?<= |^)(?![-.][\p{{N}}#]){MARKS}+?(?=[^\p{{P}} ]|[#@%]|[-.][\p{{N}}#])"
        rf"|(?<=[^\p{{P}} ]|[#@%]){MARKS}+(?= |$))")


def words_of(text: Column) -> Column:
    """The words of a text, as an array."""
    return F.split(F.trim(F.regexp_replace(text, GAP, " ")), " ")


def template(text: Column) -> Column:
    """The text with placeholders: # for a number, ~ for a unit after one, @
    for a name.  Words keep their places; punctuation at their ends goes."""
    text = F.trim(F.regexp_replace(text, GAP, " "))
    text = F.regexp_replace(text, NUMBER, "#")
    text = F.regexp_replace(text, rf"#( ?)(?:{UNITS})(?![\p{{L}}\p{{N}}])", "#$1~")
    text = F.regexp_replace(text, NAME, "@")
    return plain(text)


def plain(text: Column) -> Column:
    """The text in small letters, without punctuation at the ends of words."""
    return F.lower(F.regexp_replace(text, ENDS, ""))


def _split(texts: DataFrame, key: str) -> DataFrame:
    """``key, marks, words``: the words of the template and of the text."""
    return texts.select(key, F.split(template(F.col("text")), " ").alias("marks"), words_of(F.col("text")).alias("words"))


def _places(words: Column | str, width: Column) -> Column:
    """Where windows of ``width`` words begin, from 1."""
    last = F.size(words) - width + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, item_at, width, window`` of the benchmark: template windows
    (width 0), or for items without any that tells enough, windows of the words
    themselves, as long as the item if that is short."""
    def telling(words, width, pattern):
        return F.filter(_places(words, width), lambda at: F.size(
            F.filter(F.slice(words, at, width), lambda w: w.rlike(pattern))) >= LEAST_WORDS)

    width = F.least(F.lit(WINDOW), F.size("words"))
    found = (_split(items, "item_id").withColumn("words", F.transform("words", plain))
             .withColumn("places", telling("marks", F.lit(WINDOW), "[^#~@]"))
             .withColumn("width", F.when(F.size("places") > 0, 0).otherwise(width))
             .withColumn("places", F.when(F.col("width") == 0, F.col("places"))
                         .otherwise(telling("words", width, r"\p{L}"))))
    return (found.select("*", F.explode("places").alias("at"))
            .select("item_id", (F.col("at") - 1).alias("item_at"), "width",
                    F.when(F.col("width") == 0, F.xxhash64(F.slice("marks", F.col("at"), WINDOW)))
                    .otherwise(F.xxhash64(F.slice("words", F.col("at"), F.col("width")))).alias("window")).distinct())


def _doc_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """``doc_id, at, window``: the template windows of documents, and those of
    ``widths`` words themselves.

    What stands before a question can make its first word look like a name or
    a unit, so a window that begins with one also counts with the word itself.
    """
    def windows(places, window):
        return F.transform(places, lambda at: F.struct((at - 1).alias("at"), window(at).alias("window")))

    places = _places("marks", F.lit(WINDOW))
    first = F.filter(places, lambda at: F.get("marks", at - 1).isin("@", "~"))
    found = [windows(places, lambda at: F.xxhash64(F.slice("marks", at, WINDOW))),
             windows(first, lambda at: F.xxhash64(F.concat(F.array(plain(F.get("words", at - 1))),
                                                           F.slice("marks", at + 1, WINDOW - 1))))]
    split = _split(docs, "doc_id")
    if widths:
        split = split.withColumn("plain", F.transform("words", plain))
    found += [windows(_places("plain", F.lit(n)), lambda at, n=n: F.xxhash64(F.slice("plain", at, n))) for n in widths]
    return split.select("doc_id", F.explode(F.concat(*found)).alias("w")).select("doc_id", "w.at", "w.window")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: a row for each document and item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    other columns don't matter.  Returns ``doc_id, item_id, share`` (of the
    item's windows) and ``exact`` (false if numbers, units or names differ).
    The windows must stand in the document as they do in the item; the same
    phrases scattered over a text are no leak.

    Items with fewer than ``WINDOW`` words, or with hardly any words besides
    placeholders, are only found with their own values.  Those with fewer than
    ``LEAST_WORDS`` words that have a letter can't be told from chance and
    aren't reported.  Null and empty texts match nothing, and so do rows with a
    null id.  Rows that share an id count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    asked = stored(_item_windows(items), "leak-windows")
    widths = sorted(r.width for r in asked.where("width > 0").select("width").distinct().collect())
    total = asked.groupBy("item_id").agg(F.countDistinct("item_at").alias("total"))

    # Most windows match nothing, so only few rows leave this join.
    hits = stored(_doc_windows(docs, widths).join(small(asked), "window")
                  .select("doc_id", "item_id", "at", "item_at").distinct(), "leak-hits")
    # Only windows count together that lie as far apart as in the item, but for
    # a few words put in or left out.  So each joins two neighbouring lanes.
    room = F.floor(F.col("total") / 8) + LEAST_ROOM
    lane = F.floor((F.col("at") - F.col("item_at")) / room)
    likely = stored(hits.join(small(total), "item_id").withColumn("lane", F.explode(F.array(lane, lane + 1)))
                    .groupBy("doc_id", "item_id", "total", "lane").agg(F.countDistinct("item_at").alias("n"))
                    .where(F.col("n") >= LEAST_SHARE * F.col("total"))
                    .groupBy("doc_id", "item_id", "total").agg(F.max(F.struct("n", "lane")).alias("best"))
                    .select("doc_id", "item_id", "total", "best.n", "best.lane"), "leak-candidates")

    # The words behind the placeholders, from the texts of these documents.
    chosen = stored(likely.select("doc_id").distinct(), "leak-documents")
    doc_words = docs.join(small(chosen), "doc_id").select("doc_id", words_of(F.col("text")).alias("doc_words"))
    item_words = _split(items, "item_id").withColumnRenamed("words", "item_words")
    same = F.forall(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: (
        ~F.coalesce(F.get("marks", F.col("item_at") + k).rlike("[#~@]"), F.lit(False))
        | plain(F.get("item_words", F.col("item_at") + k)).eqNullSafe(plain(F.get("doc_words", F.col("at") + k)))))
    # Values only tell whether a copy is exact.  Equal values of a question can
    # become different ones, so they needn't change alike.
    return (hits.join(likely, ["doc_id", "item_id"]).where((F.col("lane") - lane).isin(0, 1)).join(item_words, "item_id").join(doc_words, "doc_id")
            .groupBy("doc_id", "item_id", "item_at", "n", "total").agg(F.max(same).alias("same"))
            .groupBy("doc_id", "item_id", "n", "total").agg(F.min("same").alias("exact"))
            .select("doc_id", "item_id", (F.col("n") / F.col("total")).alias("share"), "exact"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(small(leaked), "doc_id", "left_anti").select(docs.columns)
