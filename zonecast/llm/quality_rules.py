"""Quality rules: repeated and boilerplate text, with built-in functions only.

The base rule looks at one text: too few words, or too many words in repeated
five-word windows.  The second rule looks across documents: lines are
normalised and hashed, and a line that many different texts of one host carry
is boilerplate.  Boilerplate lines are removed, and a document that keeps too
little of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import saved
from zonecast.llm.text import SEPARATOR
from zonecast.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
#: Largest share of words in repeated windows, in per cent.
MAX_REPEATED = 20
#: A boilerplate line is in at least so many different texts of a host, and in this share of them.
LINE_TEXTS, LINE_SHARE = 20, 0.02
#: A document is depleted if boilerplate removal leaves less than this share of its words.
MIN_LEFT = 0.3


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATOR), lambda w: w != "")


def with_repeated_words(texts: DataFrame) -> DataFrame:
    """``texts`` (words, ...) with n_repeat_words, the words inside windows that the text has twice or more.

    Each step is a projection of its own, so that no array is computed once per element.
    """
    last = F.size("words") - WINDOW
    hashed = texts.withColumn(
        "windows",
        F.when(last >= 1, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))),
    ).withColumn("n_words", F.size("words").cast("long")).drop("words")
    # Most texts repeat no window; they need no sorting.
    some = hashed.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
    placed = some.withColumn("windows", F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = placed.withColumn(
        "windows",
        F.filter("windows", lambda x, k: F.coalesce(F.get("windows", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("windows", k + 1)["h"] == x["h"], F.lit(False))),
    )
    starts = again.withColumn("windows", F.array_sort(F.transform("windows", lambda x: x["i"])))
    covered = F.transform("windows", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("windows", k + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("windows")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, content (the text's hash) and the base rule's measures."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select("doc_id", "text", lines.alias("lines")).select(
        "doc_id",
        F.xxhash64(text).alias("content"),
        words_of(text).alias("words"),
        F.char_length(F.regexp_replace(text, SEPARATOR, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return with_repeated_words(parts).select("doc_id", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def lines_of(docs: DataFrame) -> DataFrame:
    """Distinct normalised lines: doc_id, content, host, line (hash), n (words in all its copies)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.xxhash64(text).alias("content"), F.xxhash64(F.coalesce("source", F.lit(""))).alias("host"), F.explode(F.split(text, "\n")).alias("l")
    )
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("l"), r"[0-9]+", "0"), r"[\s\p{Punct}]+", " "))
    return (
        rows.select("doc_id", "content", "host", F.xxhash64(plain).alias("line"), F.size(words_of(F.col("l"))).alias("n"))
        .where("n > 0")
    )


def boilerplate_share(docs: DataFrame) -> DataFrame:
    """(doc_id, content, left_share): the share of words that is left without the host's boilerplate lines.

    Copies of one text count once for a line, so that a document isn't
    rejected for having been copied.
    """
    lines = saved(lines_of(docs), "lines")
    texts = lines.select("host", "content", "line").distinct()
    sizes = texts.groupBy("host").agg(F.count_distinct("content").alias("texts"))
    common = (
        texts.groupBy("host", "line").agg(F.count("*").alias("times")).where(F.col("times") >= LINE_TEXTS)
        .join(sizes, "host").where(F.col("times") >= LINE_SHARE * F.col("texts")).select("host", "line", F.lit(True).alias("common"))
    )
    return (
        lines.join(common, ["host", "line"], "left").groupBy("doc_id", "content")
        .agg((F.sum(F.when(F.col("common").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("left_share"))
    )


def judge(docs: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text, source) with base_failed, left_share and kept.

    A null text has no words and fails; documents without a source share one host.
    """
    left = boilerplate_share(docs).toDF("l_id", "l_content", "left_share")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = text_measures(docs)
    joined = measured.join(left, measured.doc_id.eqNullSafe(left.l_id) & (measured.content == left.l_content), "left")
    return joined.select(
        *[c for c in measured.columns if c != "content"],
        failed.alias("base_failed"),
        (~failed & (F.coalesce("left_share", F.lit(0.0)) >= MIN_LEFT)).alias("kept"),
        "left_share",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge(read_table(spark, folder, "documents"))
