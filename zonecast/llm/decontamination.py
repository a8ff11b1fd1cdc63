"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is leaked where ten consecutive words of it stand in a
document (an item with fewer words: all of them).  Every such window is a set
of words that a document must contain whole, so one word is a sufficient
prefix: the window's rarest word over all documents.  The join

* orders the words of each window by their count in the documents;
* looks up every document word among the prefixes;
* rules out places where the window would start before the document or end
  after it (positional and length bounds);
* compares what is left with the window, word by word.

Texts stay where they are read: only the places found are shuffled.  Prefixes
are broadcast in blocks of a fixed number of windows, so a benchmark of any
size is searched whole, in more passes.

Words are runs of ASCII letters and digits and of any character beyond ASCII;
only A to Z are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.tables import saved
from zonecast.sources.tables import read_table

WINDOW = 10
#: Windows per broadcast; ten words of 100 bytes each keep a block below 100 MB, usual words below 20 MB.
BLOCK = 100_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column | str) -> Column:
    """The lower-cased words of a text; separators at either end leave an empty word there."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower()), _SEPARATOR)


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, words) of every window of ``size`` words of the items (item_id, text)."""
    words = items.select("item_id", F.array_remove(split_words("text"), "").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), size).alias("words")
    )


def with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Every distinct window with its rarest word in ``docs`` (``prefix``) and that word's place (``offset``).

    Windows with a word that no document has cannot occur and are left out.
    """
    distinct = windows.select("words").distinct()
    vocabulary = saved(distinct.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    counts = docs.select(F.explode(split_words("text")).alias("word")).join(vocabulary, "word").groupBy("word").count()
    placed = distinct.select("words", F.posexplode("words").alias("offset", "word")).join(counts, "word", "left")
    rarest = F.min_by(F.struct("word", "offset"), F.struct("count", "offset")).alias("rarest")
    found = placed.groupBy("words").agg(rarest, F.count_if(F.col("count").isNull()).alias("unknown")).where("unknown = 0")
    return found.select("words", F.col("rarest.word").alias("prefix"), F.col("rarest.offset").alias("offset"))


def places(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Where the windows of ``prefixes`` stand in ``docs``: (doc_id, n_words, start, end, words).

    ``start`` and ``end`` count words, the end excluded.  Every document also
    gives a row without a place, so that documents without any are kept.
    """
    # A separator in front of the text leaves an empty word, which shifts all places alike.
    text = docs.select("doc_id", split_words("text").alias("text_words"))
    first, last, size = F.get("text_words", F.lit(0)), F.element_at("text_words", -1), F.size("text_words")
    blank = (first == "").cast("int") + ((last == "") & (size > 1)).cast("int")
    each = text.select("doc_id", "text_words", (size - blank).cast("long").alias("n_words"), F.posexplode("text_words").alias("at", "word"))
    joined = each.join(F.broadcast(prefixes), F.col("word") == F.col("prefix"), "left")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("words") <= size)
    found = F.when(fits, F.slice("text_words", start + 1, F.size("words")) == F.col("words")).otherwise(F.lit(False))
    return joined.withColumn("found", found).where("found OR at = 0").select(
        "doc_id",
        "n_words",
        F.when(F.col("found"), start).alias("start"),
        F.when(F.col("found"), start + F.size("words")).alias("end"),
        F.when(F.col("found"), F.col("words")).alias("words"),
    )


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """All leaked windows: their places in ``docs`` (see ``places``) and the items they belong to (item_id, words)."""
    windows = saved(item_windows(items, size), "windows")
    prefixes = saved(with_prefix(windows, docs), "prefixes")
    blocks = max(1, -(-prefixes.count() // BLOCK))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    found = places(docs, prefixes.where(block == 0))
    for k in range(1, blocks):
        found = found.unionByName(places(docs, prefixes.where(block == k)))
    return saved(found, "places"), windows


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every document of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any place of a window of ``items``
    (item_id, text), ``item_ids`` are the distinct items found, as sorted
    strings.  Null and empty texts have no words.  Rows of documents with one
    id are reported once and should carry the same text.  Documents without
    an id are one document.  Items without an id are found but not listed.
    Other columns are ignored.
    """
    found, windows = find_items(docs, items, size)
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", before), F.lit(0))
    spans = found.select("doc_id", "n_words", F.when(F.col("start").isNotNull(), fresh).alias("fresh"))
    hits = spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.coalesce(F.sum("fresh"), F.lit(0)).cast("long").alias("n_hit")
    )
    leaked = found.where("start IS NOT NULL").select("doc_id", "words").distinct().join(windows, "words")
    listed = leaked.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    listed = listed.withColumnRenamed("doc_id", "leaked_id")
    return hits.join(listed, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("item_ids", none).alias("item_ids")
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and items in common with the benchmark."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
