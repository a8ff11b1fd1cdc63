"""Near-duplicate documents by BagMinHash signatures, banding and verification.

A text is the multiset of its five-word shingles.  Every shingle runs Poisson
processes over the discrete levels of its count: one process for each of the
level ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, whose points carry a
level, so that two texts share exactly the points up to the smaller count.
The earliest point in each register is the signature, and two signatures agree
in a register with the probability of the weighted Jaccard similarity.

Signatures are cut into bands.  Documents with an equal band are candidates,
and candidates are verified by the exact overlap of their shingles:

* equal texts are one class from the start, so copies never multiply;
* in a first step each document is compared with a few leaders of its bands
  only, which joins the large groups;
* then pairs in a common band that are not in one class yet are compared,
  unless short sketches of their signatures or the parities of their shingle
  counts rule out a link.

So all candidate links between different classes are checked, while a group
of thousands of close copies costs a few comparisons per document.  Only
texts that have a candidate are shuffled, compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.filters import member_filter, without
from zonecast.llm.tables import saved
from zonecast.llm.text import hash_words, join_hashes, mix, slices, split_words, text_of
from zonecast.operators.components import connected_components
from zonecast.session import use_small_batches
from zonecast.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share one of the bands with probability 0.9997.
BANDS, ROWS = 44, 8
#: Registers are also kept in four bits each.  Of 352 such registers, texts of similarity 0.8 differ in 66 on
#: average and in more than 94 with a probability near 1e-4, as rarely as they miss all bands.
MAX_DIFFERENT = 94
#: Shingles are dealt over this many bits; a bit tells whether a text has an odd number of them there.
PARITY_BITS = 1024
#: Text signed at once: a shingle takes some 200 bytes while its points are drawn.
SIGNED_BYTES = 1 << 20


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text: text number, hash and count, by text.

    A text with fewer words than a shingle is one shingle as a whole; a text
    without words has none.
    """
    words, offsets = split_words(texts)
    hashes, counts = hash_words(words), np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = join_hashes(hashes, size)
    whole = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    tails = np.array([join_hashes(hashes[offsets[i] : offsets[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
    owner, runs = np.concatenate([owner[whole], short]), np.concatenate([runs[whole], tails])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])])) if len(runs) else order
    return owner[first], runs[first], np.diff(np.append(first, len(runs)))


def signatures(owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """BagMinHash: the time of the earliest point in every register, for every text.

    Points of a process arrive at exponential distances; all processes take
    their next steps together, until no point can be the earliest any more.
    """
    ranges = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else np.zeros(0, np.int64)
    process = np.repeat(np.arange(len(keys)), ranges)
    nth = np.arange(len(process)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(nth > 0, 2.0 ** (nth - 1), 0.0)
    width = np.where(nth > 0, 2.0 ** (nth - 1), 1.0)
    text, most = owner[process], counts[process]
    seed = mix(keys[process] + nth.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    time = np.zeros(len(process))
    earliest = np.full((rows, registers), np.inf)
    flat, unit = earliest.ravel(), 2.0**-53
    done, steps, golden = 0, 1, 0x9E3779B97F4A7C15
    while len(seed):
        # The few texts with few shingles need many points; they take them in larger steps.
        # A point depends on its process and number only, so a signature is the same in any company.
        bits = np.stack([mix(seed + np.uint64(golden * k % 2**64)) for k in range(done + 1, done + steps + 1)], axis=1)
        done += steps
        gaps = -np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * unit) / width[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        other = mix(bits ^ np.uint64(0xD6E8FEB86659FD93))
        register = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        level = low[:, None] + width[:, None] * (other >> np.uint64(32)).astype(float) * 2.0**-32
        there = level < most[:, None]
        np.minimum.at(flat, (text[:, None] * registers + register)[there], times[there])
        time = times[:, -1]
        going = time < earliest.max(axis=1)[text]
        seed, time, text, most, low, width = (v[going] for v in (seed, time, text, most, low, width))
        steps = min(64, max(1, 200_000 // max(1, len(seed))))
    return earliest


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band; the rounding hides last-digit differences between machines."""
    values = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signature), bands, signature.shape[1] // bands)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], len(signature), axis=0)
    for k in range(values.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return keys


def sketches(signature: np.ndarray) -> np.ndarray:
    """Four bits per register, packed into 64-bit integers."""
    short = (mix(signature.astype(np.float32).view(np.uint32).astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
    return np.ascontiguousarray(short[:, ::2] << 4 | short[:, 1::2]).view(np.int64)


def parities(owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """For every text, PARITY_BITS bits in 64-bit integers.

    Each shingle that one text has more often than another flips one bit, so
    two texts never differ in more bits than in shingles.
    """
    words = PARITY_BITS // 64
    bits = np.zeros(rows * words, np.uint64)
    odd = counts % 2 == 1
    place = mix(keys[odd]) % np.uint64(PARITY_BITS)
    np.bitwise_xor.at(bits, owner[odd] * words + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits.reshape(rows, words).view(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets (sorted keys, counts)."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    common = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum()
    return common / (a[1].sum() + b[1].sum() - common)


def _signed(docs: DataFrame) -> DataFrame:
    """(id, content, total, bands, sketch, parity) of every document with a word; ``total`` counts its shingles."""

    def run(batches):
        for part in slices(batches, size=SIGNED_BYTES):
            owner, keys, counts = shingles(part.column("text"))
            # Equal multisets have equal signatures and similarity 1: their sum names the class of exact copies.
            names = np.zeros((part.num_rows, 2), np.uint64)
            for k, seed in enumerate((1, 2)):
                np.add.at(names[:, k], owner, mix(keys + np.uint64(seed)) * counts.astype(np.uint64))
            filled = np.unique(owner)
            nth = np.searchsorted(filled, owner)
            signature = signatures(nth, keys, counts, len(filled), BANDS * ROWS)
            lists = []
            for values in (band_keys(signature), sketches(signature), parities(nth, keys, counts, len(filled))):
                ends = np.arange(len(filled) + 1, dtype=np.int32) * values.shape[1]
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64))))
            content = pa.array([n.tobytes() for n in names[filled]], pa.binary())
            total = pa.array(np.bincount(owner, counts, part.num_rows)[filled].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(filled)), content, total, *lists],
                ["id", "content", "total", "bands", "sketch", "parity"],
            )

    return docs.mapInArrow(run, "id long, content binary, total long, bands array<long>, sketch array<long>, parity array<long>")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts in ``docs`` (id, text) are similar enough."""
    pairs = saved(pairs.distinct(), "pairs")
    wanted = member_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def pack(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            part = batch.filter(pa.array(wanted.value.contains(batch.column("id").to_numpy(zero_copy_only=False))))
            packed = pa.array([packer.compress(t.encode()) for t in text_of(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), packed], ["id", "packed"])

    packed = docs.mapInArrow(pack, "id long, packed binary")

    def compare(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                distinct = list({t for c in ("a_text", "b_text") for t in part.column(c).to_pylist()})
                number = {t: i for i, t in enumerate(distinct)}
                owner, keys, counts = shingles(pa.array([unpacker.decompress(t).decode() for t in distinct], pa.large_string()))
                ends = np.searchsorted(owner, np.arange(len(distinct) + 1))
                bags = [(keys[i:j], counts[i:j]) for i, j in zip(ends[:-1], ends[1:])]
                both = zip(part.column("a_text").to_pylist(), part.column("b_text").to_pylist())
                near = pa.array([overlap(bags[number[a]], bags[number[b]]) >= SIMILARITY for a, b in both], pa.bool_())
                yield part.select(["a", "b"]).filter(near)

    with_a = pairs.join(packed.toDF("a", "a_text"), "a")
    return saved(with_a.join(packed.toDF("b", "b_text"), "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long"), "links")


def near_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size) of every distinct doc_id of ``docs`` (doc_id, text).

    Documents are in one class if a chain of links connects them; linked are
    equal texts and texts whose shingles overlap by SIMILARITY or more.  The
    class id is the smallest doc_id of the class.  Null, empty and blank texts
    are classes of their own.  Rows without an id are left out.  Repeated ids
    should carry the same text; the class then counts them once.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    signed = saved(_signed(rows), "signatures")
    first = signed.groupBy("content").agg(F.min("id").alias("first"))
    copies = saved(signed.select("id", "content").join(first, "content").select("id", "first").distinct(), "copies")
    # One member of each group of equal texts goes on.
    single = signed.join(copies.where("id = first").select("id"), "id", "left_semi")
    members = single.select("id", F.explode("bands").alias("band"))
    mixed = F.xxhash64("id")
    leaders = members.groupBy("band").agg(
        F.min("id").alias("x"), F.max("id").alias("y"), F.min_by("id", mixed).alias("z")
    ).where("x < y")
    shared = saved(members.join(leaders, "band"), "bands")
    stars = shared.select("id", F.explode(F.array_distinct(F.array("x", "y", "z"))).alias("leader")).where("id <> leader")
    links = _verified(rows, stars.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")))
    label = connected_components(links).toDF("id", "label")
    placed = shared.select("band", "id").join(label, "id", "left").select("band", "id", F.coalesce("label", "id").alias("label"))
    # Bands whose members are all in one class have nothing left to compare.
    open_bands = placed.groupBy("band").agg((F.min("label") < F.max("label")).alias("open")).where("open").select("band")
    words = BANDS * ROWS // 16
    sketch = single.select(
        "id", "total", *[F.get("sketch", F.lit(k)).alias(f"s{k}") for k in range(words)],
        *[F.get("parity", F.lit(k)).alias(f"p{k}") for k in range(PARITY_BITS // 64)],
    )
    placed = saved(placed.join(open_bands, "band", "left_semi").join(sketch, "id"), "open-bands")
    left, right = placed.alias("l"), placed.alias("r")
    apart = F.lit(0)
    for k in range(words):
        other = F.col(f"l.s{k}").bitwiseXOR(F.col(f"r.s{k}"))
        half = other.bitwiseOR(F.shiftrightunsigned(other, 1))
        apart += F.bit_count(half.bitwiseOR(F.shiftrightunsigned(half, 2)).bitwiseAND(F.lit(0x1111111111111111)))
    alike = (F.col("l.band") == F.col("r.band")) & (F.col("l.id") < F.col("r.id")) & (F.col("l.label") != F.col("r.label")) & (apart <= MAX_DIFFERENT)
    # Texts can't have more in common than the shorter one has.
    alike &= F.least("l.total", "r.total") >= SIMILARITY * F.greatest("l.total", "r.total") - 1e-6
    # Similarity s needs a difference of at most (1 - s) / (1 + s) of all shingles of both.
    odd = sum((F.bit_count(F.col(f"l.p{k}").bitwiseXOR(F.col(f"r.p{k}"))) for k in range(PARITY_BITS // 64)), F.lit(0))
    alike &= odd * (1 + SIMILARITY) <= (F.col("l.total") + F.col("r.total")) * (1 - SIMILARITY) + 1e-6
    rest = left.join(right, alike).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    tried = stars.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    more = _verified(rows, rest.distinct().join(tried, ["a", "b"], "left_anti"))
    equal = copies.where("id <> first").toDF("a", "b")
    merged = connected_components(links.unionByName(more).unionByName(equal)).toDF("doc_id", "label")
    sizes = merged.groupBy("label").agg(F.count("*").alias("size"))
    found = merged.join(sizes, "label").select("doc_id", F.col("label").alias("class_id"), F.col("size").alias("class_size"))
    ids = docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
    return ids.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size")
    )


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document with the smallest id stays."""
    classes = near_classes(docs)
    return without(docs, saved(classes.where("doc_id <> class_id").select("doc_id"), "duplicates"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_classes(read_table(spark, folder, "documents"))
