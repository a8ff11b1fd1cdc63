"""SimHash fingerprints of whole texts and the search for near ones.

The hash of every distinct word votes on each of the 128 bits, and a bit is
set if most words set it.  Texts that share many words agree in most bits.  A
word votes once however often it occurs, so that a frequent separator or
article can't decide the fingerprint alone.  Two bit counters are packed into
one 64-bit sum, so the votes of a text are 64 plain sums.

Near fingerprints are found through block tables: of ``BLOCKS`` blocks, one
has at most ``radius // BLOCKS`` of the differing bits.  Each block is looked up
with every choice of so many bits flipped, so an equi-join finds all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.tables import saved
from zonecast.llm.text import SEPARATOR
from zonecast.sources.tables import read_table

BITS = 128
#: Unequal texts that share 80 % of their five-word windows differ in up to 20 bits (median 9), unrelated ones in 30 or more.
RADIUS = 20
BLOCKS = 7
_PAIR = (1 << 32) | 1  # one counter for bit i, one for bit i + 32


def terms(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and a hash for every distinct word."""
    words = F.array_distinct(F.filter(F.split(text, SEPARATOR), lambda w: w != ""))
    return texts.select(*keys, F.explode_outer(F.transform(words, lambda w: F.xxhash64(w))).alias("_high"))


def vote(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with high and low, the fingerprint's two halves, for every distinct value of ``keys``.

    A text without words has no votes and so the fingerprint 0.
    """
    cast = terms(texts, keys, text).select("*", F.xxhash64("_high").alias("_low"))
    sums = [
        F.sum(F.shiftright(half, i).bitwiseAND(F.lit(_PAIR))).alias(f"{half}{i}") for half in ("_high", "_low") for i in range(32)
    ]
    counted = cast.groupBy(*keys).agg(F.count("_high").alias("_n"), *sums)

    def half(name: str) -> Column:
        bits = []
        for i in range(32):
            both = F.col(f"{name}{i}")
            lower, upper = both.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(both, 32)
            bits += [F.when(n * 2 > F.col("_n"), F.lit(1 << at if at < 63 else -(1 << 63))).otherwise(F.lit(0)) for n, at in ((lower, i), (upper, i + 32))]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return counted.select(*keys, half("_high").alias("high"), half("_low").alias("low"))


def shown(high: Column, low: Column) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _blocks(high: Column, low: Column) -> list[tuple[Column, int]]:
    """``BLOCKS`` numbers that together hold all bits of high and low, and their widths."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    out = []
    for a, b in zip(edges, edges[1:]):
        if a >= 64:
            bits = F.shiftrightunsigned(high, a - 64)
        elif b <= 64:
            bits = F.shiftrightunsigned(low, a)
        else:
            bits = F.shiftrightunsigned(low, a).bitwiseOR(F.shiftleft(high, 64 - a))
        out.append((bits.bitwiseAND(F.lit((1 << (b - a)) - 1)), b - a))
    return out


def _tables(high: Column, low: Column) -> Column:
    """One (table, width, block) for each block."""
    return F.array(*[F.struct(F.lit(i).alias("table"), F.lit(w).alias("width"), b.alias("block")) for i, (b, w) in enumerate(_blocks(high, low))])


def _flipped(looked: DataFrame, flips: int) -> DataFrame:
    """``looked`` (q_high, q_low, table, width, block) with every choice of up to ``flips`` bits of the block flipped."""
    rows = looked.withColumn("from", F.lit(0))
    for _ in range(flips):
        rows = rows.withColumn("at", F.explode(F.sequence("from", "width")))
        # The bit at the block's width lies outside of it and stands for no flip.
        bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), F.col(at))
        rows = rows.withColumn("block", F.col("block").bitwiseXOR(bit("at")).bitwiseAND(bit("width") - 1))
        rows = rows.withColumn("from", F.least(F.col("at") + 1, F.col("width"))).drop("at")
    return rows.drop("from", "width")


def count_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(high, low, n_near) for every distinct fingerprint of ``queries`` (high, low).

    n_near is the number of rows of ``prints`` (high, low) whose fingerprint
    differs from it in at most ``radius`` bits, equal ones included.  Equal
    fingerprints are counted first, so copies never multiply in the join.
    """
    flips = radius // BLOCKS
    tables = _tables(F.col("high"), F.col("low"))
    stored = prints.groupBy("high", "low").agg(F.count("*").alias("n")).select("high", "low", "n", F.inline(tables)).drop("width")
    # Each query becomes many rows below, so even a few queries are dealt over all tasks.
    asked = queries.select("high", "low").distinct().repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "high", "low")
    looked = _flipped(asked.select(F.col("high").alias("q_high"), F.col("low").alias("q_low"), F.inline(tables)), flips)
    ours, theirs = (F.col("high"), F.col("low")), (F.col("q_high"), F.col("q_low"))
    # Several tables may find a pair; it counts in the first one.
    differing = _blocks(*(a.bitwiseXOR(b) for a, b in zip(ours, theirs)))
    first = F.coalesce(*[F.when(F.bit_count(bits) <= flips, i) for i, (bits, _) in enumerate(differing)])
    # The planner takes the flipped rows for as few as the fingerprints they come from and would broadcast them.
    found = stored.join(looked.hint("merge"), ["table", "block"]).where((distance(ours, theirs) <= radius) & (first == F.col("table")))
    return found.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("n").alias("n_near"))


def with_next(docs: DataFrame, rows_per_range: int = 400, most_ranges: int = 10_000) -> DataFrame:
    """``docs`` (doc_id, text) with next_text, the text of the next document by doc_id.

    The last document is followed by the first.  Rows without an id come first
    and equal ids are ordered by their text.  Documents are dealt into ranges
    of ids; the first document of each range is copied to the end of the range
    before it, so one shuffle brings all neighbours together.  Columns: range,
    place (the document's place in its range), copied, doc_id, text, next_text.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = rows.count()
    wanted = max(1, min(most_ranges, count // rows_per_range))
    shares = [i / wanted for i in range(wanted)]
    cuts = rows.select(place.alias("p")).agg(F.min("p"), F.percentile_approx("p", shares, 20 * wanted + 1000)).first()
    firsts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    bounds = F.split(F.lit(",".join(map(str, firsts)) or "0"), ",").cast("array<bigint>")
    halving = F.array(*[F.lit(1 << i) for i in reversed(range(len(firsts).bit_length()))]) if firsts else F.array(F.lit(1))
    within = F.aggregate(
        halving, F.lit(0), lambda at, step: F.when((at + step <= len(firsts)) & (F.get(bounds, at + step - 1) <= F.col("p")), at + step).otherwise(at)
    )
    dealt = rows.withColumn("p", place).withColumn("range", within)
    copy = F.when(
        F.get(bounds, F.col("range") - 1) == F.col("p"),
        F.struct(F.when(F.col("range") == 1, len(firsts)).otherwise(F.col("range") - 1).alias("range"), F.lit(True).alias("copied")),
    )
    own = F.struct(F.col("range"), F.lit(False).alias("copied"))
    dealt = dealt.select("doc_id", "text", "p", F.inline(F.filter(F.array(own, copy), lambda x: x.isNotNull())))
    order = Window.partitionBy("range").orderBy("copied", "p", "text")
    return dealt.select(
        "range", F.row_number().over(order).alias("place"), "copied", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def edit_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How fingerprints of ``docs`` (doc_id, text) react to an edit: one row per document.

    The edited text has its last half replaced by the beginning of the next
    document.  near_edited and near_next are the shares of equal bits with the
    edited text's and the next document's fingerprint.  n_near is the number of
    documents within ``radius`` bits, for ids divisible by 20 and else null.  A
    null text counts as empty.
    """
    half = F.shiftright("n_chars", 1).cast("int")
    rows = with_next(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    keys = ["range", "place", "copied", "doc_id", "n_chars", "edited_sha", "edit"]
    both = rows.withColumn("edited", edited).withColumn("edited_sha", F.unhex(F.sha2(F.col("edited").cast("binary"), 256)))
    versions = F.array(*[F.struct(F.lit(edit).alias("edit"), F.col(name).alias("version")) for edit, name in ((False, "text"), (True, "edited"))])
    voted = vote(both.select(*keys[:-1], F.inline(versions)), keys, "version")
    one = lambda name, edit: F.max(F.when(F.col("edit") == edit, F.col(name)))
    joined = voted.groupBy(*keys[:-1]).agg(
        one("high", False).alias("high"), one("low", False).alias("low"), one("high", True).alias("e_high"), one("low", True).alias("e_low")
    )
    order = Window.partitionBy("range").orderBy("place")
    ready = joined.select("*", F.lead("high").over(order).alias("n_high"), F.lead("low").over(order).alias("n_low")).where("NOT copied")
    ready = saved(ready.drop("range", "place", "copied"), "fingerprints")
    asked = ready.where(F.pmod("doc_id", F.lit(20)) == 0)
    near = count_near(ready, asked, radius)
    own, changed, following = ((F.col(f"{x}high"), F.col(f"{x}low")) for x in ("", "e_", "n_"))
    columns = [
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_sha")).alias("edited_sha256"),
        shown(*own).alias("fingerprint"),
        shown(*changed).alias("edited_fingerprint"),
        (1 - distance(own, changed) / BITS).alias("near_edited"),
        (1 - distance(own, following) / BITS).alias("near_next"),
    ]
    answered = asked.join(near, ["high", "low"]).select(*columns, "n_near")
    others = ready.where(~F.coalesce(F.pmod("doc_id", F.lit(20)) == 0, F.lit(False)))
    return answered.unionByName(others.select(*columns, F.lit(None).cast("long").alias("n_near")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how stable they are under a large edit."""
    return edit_fingerprints(read_table(spark, folder, "documents"))
