"""Remove passages that an earlier document, or the same one, already has.

A window of SIZE consecutive words is repeated if the same words also start
earlier: in a document with a smaller id or further up in the same document.
Every word inside a repeated window is removed.

Hashing every window would move more data than the texts themselves, so
shorter runs are hashed at difference-cover positions only: for any two
positions there is an offset below PERIOD that takes both onto the cover.
Equal windows therefore share an aligned anchor.  Only texts with an anchor
that occurs twice are looked at again, and there all windows around the
anchors are compared exactly as far as their 64-bit hashes tell.

Equal texts are told by their digest before that; later copies go as a whole.

Some passages are in a large part of all documents.  Each task therefore sorts
its hashes in blocks first: only the first place of a hash in a block has to
meet those of other blocks, and the later places are spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from zonecast.llm.filters import member_filter, parted
from zonecast.llm.tables import saved
from zonecast.llm.text import hash_words, join_hashes, slices, split_words, text_of
from zonecast.session import use_small_batches
from zonecast.sources.tables import read_table

SIZE = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = SIZE - PERIOD + 1
#: Hashes that a task sorts at once, 20 bytes each.
BLOCK = 500_000
PLACES = "key long, id long, at int, later boolean, copied boolean"


def _places(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The distinct (key, id, at) of ``parts``, sorted in blocks.

    ``later`` marks all but the first place of a key in its block, ``copied`` all places of a key with several.
    """

    def block(held):
        key, owner, at = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((at, owner, key))
        key, owner, at = key[order], owner[order], at[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        new = first | np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1])])
        key, owner, at, first = key[new], owner[new], at[new], first[new]
        copied = ~(first & np.append(first[1:], True))
        batch = pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(owner), pa.array(at.astype(np.int32)), pa.array(~first), pa.array(copied)],
            ["key", "id", "at", "later", "copied"],
        )
        for begin in range(0, batch.num_rows, 50_000):
            yield batch.slice(begin, 50_000)

    held, rows = [], 0
    for part in parts:
        if len(part[0]):
            held.append(part)
            rows += len(part[0])
        if rows >= BLOCK:
            yield from block(held)
            held, rows = [], 0
    if held:
        yield from block(held)


def _same_key() -> WindowSpec:
    """The places of a key that are first in their block; the later ones are spread by their ids."""
    return Window.partitionBy("key", F.when(F.col("later"), F.col("id")))


def _content(words: list[bytes]) -> tuple[bytes, int]:
    """The digest of a text's words, and its first 64 bits as a short name."""
    found = hashlib.sha256(b" ".join(words)).digest()
    return found, int.from_bytes(found[:8], "little", signed=True)


def _summaries(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, whole, content): the digest of the text's words and its short name."""

    def run(batches):
        for part in slices(batches):
            words = [t.encode().split() for t in text_of(part.column("text"))]
            whole, content = zip(*map(_content, words))
            columns = [part.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(whole, pa.binary()), pa.array(content, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "whole", "content"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, whole binary, content long")


def _anchors(docs: DataFrame) -> DataFrame:
    """The places of every run of ANCHOR words that starts on the cover; the id is the text's short name."""
    covered = np.isin(np.arange(PERIOD), COVER)

    def places(batches):
        for part in slices(batches):
            words, offsets = split_words(part.column("text"))
            content = np.array([_content(t.encode().split())[1] for t in text_of(part.column("text"))], np.int64)
            runs = join_hashes(hash_words(words), ANCHOR)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))[: len(runs)]
            at = np.arange(len(runs)) - offsets[owner]
            here = covered[at % PERIOD] & (np.arange(len(runs)) + ANCHOR <= offsets[owner + 1])
            yield runs[here], content[owner[here]], at[here]

    return docs.select("text").mapInArrow(lambda batches: _places(places(batches)), PLACES)


def _touched(docs: DataFrame, summaries: DataFrame) -> DataFrame:
    """(doc_id, packed, spots): the first copies of texts with repeated anchors, and where those are."""
    spot = F.xxhash64("id", "at")
    repeated = _anchors(docs).withColumn("spot", spot).select(
        F.col("id").alias("content"), "at", (F.col("copied") | (F.min("spot").over(_same_key()) < F.max("spot").over(_same_key()))).alias("again")
    ).where("again")
    spots = repeated.groupBy("content").agg(F.collect_set("at").alias("spots"))
    first = summaries.groupBy("content").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    spots = saved(spots.join(first, "content").select("doc_id", "spots"), "anchors")
    wanted = member_filter(spots.select("doc_id"))

    def pack(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            part = batch.filter(pa.array(wanted.value.contains(batch.column("doc_id").to_numpy(zero_copy_only=False))))
            packed = pa.array([packer.compress(t.encode()) for t in text_of(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "packed"])

    packed = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(pack, "doc_id long, packed binary")
    return saved(packed.join(spots, "doc_id"), "touched")


def _repeated_starts(touched: DataFrame) -> DataFrame:
    """(doc_id, starts): where repeated windows start."""

    def places(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                words, offsets = split_words(pa.array([unpacker.decompress(t).decode() for t in part.column("packed").to_pylist()], pa.large_string()))
                runs = join_hashes(hash_words(words), SIZE)
                spots = part.column("spots")
                owner = np.repeat(np.arange(part.num_rows), np.diff(spots.offsets.to_numpy()))
                near = np.zeros(len(words) + 1, np.int32)
                place = offsets[owner] + spots.flatten().to_numpy(zero_copy_only=False)
                np.add.at(near, np.maximum(place - PERIOD + 1, offsets[owner]), 1)
                np.add.at(near, place + 1, -1)
                text = np.repeat(np.arange(part.num_rows), np.diff(offsets))[: len(runs)]
                here = np.flatnonzero((np.cumsum(near)[: len(runs)] > 0) & (np.arange(len(runs)) + SIZE <= offsets[text + 1]))
                yield runs[here], part.column("doc_id").to_numpy(zero_copy_only=False)[text[here]], here - offsets[text[here]]

    windows = touched.mapInArrow(lambda batches: _places(places(batches)), PLACES)
    order = F.dense_rank().over(_same_key().orderBy("id", "at"))
    return (
        windows.select(F.col("id").alias("doc_id"), "at", "later", order.alias("nth")).where("later OR nth > 1")
        .groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
    )


def shortened(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left of the documents of ``docs`` (doc_id, text).

    The first table has (doc_id, n_words, whole, copy) for every row: the
    number of words, the digest of all words, and whether the text is a later
    copy with at least SIZE words, of which nothing is left.  The second has
    (doc_id, n_removed, text, digest) for the other documents that lose words:
    the text without them, with its white space, and the digest of its words.
    Documents in neither case stay as they are.

    Null texts have no words.  Rows without an id are neither compared nor
    changed.  Rows that repeat an id should repeat its text and count once.
    """
    use_small_batches(docs.sparkSession)
    summaries = saved(_summaries(docs), "summaries")
    first = summaries.groupBy("content").agg(F.min("doc_id").alias("first"))
    copy = F.coalesce((F.col("n_words") >= SIZE) & (F.col("doc_id") > F.col("first")), F.lit(False))
    every = summaries.join(first, "content").select("doc_id", "n_words", "whole", copy.alias("copy"))
    touched = _touched(docs, summaries)

    def cut(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(begin, 500).to_pylist():
                    rows.append({"doc_id": row["doc_id"], **_without(unpacker.decompress(row["packed"]), np.array(row["starts"]))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()), ("digest", pa.binary())])
    changed = touched.join(_repeated_starts(touched), "doc_id").select("doc_id", "packed", "starts")
    changed = changed.mapInArrow(cut, "doc_id long, n_removed long, text string, digest binary")
    return every, changed.dropDuplicates(["doc_id"])


def _without(text: bytes, starts: np.ndarray) -> dict:
    """The text without the words of the windows at ``starts``; what follows a removed word goes with it."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    depth = np.zeros(len(begins) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + SIZE, -1)
    gone = np.cumsum(depth)[:-1] > 0
    kept = data[np.repeat(np.concatenate([[True], ~gone]), np.diff(np.concatenate([[0], begins, [len(data)]])))].tobytes()
    return {"n_removed": int(gone.sum()), "text": kept.decode(), "digest": hashlib.sha256(b" ".join(kept.split())).digest()}


def removal_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every row of ``docs``; the digest is that of the kept words, one blank apart."""
    every, changed = shortened(docs)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return every.join(changed.select("doc_id", "n_removed", "digest"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), nothing).otherwise(F.lower(F.hex(F.coalesce("digest", "whole")))).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of text, and without documents that keep no word.

    All columns stay; n_chars, if there is one, follows the new text.  Only
    documents that change are shuffled.
    """
    every, changed = shortened(docs)
    edits = saved(
        every.where("copy").select("doc_id", F.lit(None).cast("string").alias("text"))
        .unionByName(changed.select("doc_id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text")).alias("text"))).distinct(),
        "edits",
    ).toDF("e_id", "e_text")
    rows, others = parted(docs, edits.select("e_id"))
    joined = rows.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(edits, F.col("id") == F.col("e_id"), "left")
    text = F.when(F.col("e_id").isNull(), F.col("row.text")).otherwise(F.col("e_text"))
    edited = joined.where("e_id IS NULL OR e_text IS NOT NULL").select("row.*", text.alias("_new_text"))
    new = {"text": F.col("_new_text"), "n_chars": F.char_length("_new_text").cast("long")}
    return others.unionByName(edited.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns]))


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeated passages, and the digest of the rest."""
    return removal_digests(read_table(spark, folder, "documents"))
