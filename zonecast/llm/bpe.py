"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Texts are cut in front of a blank that follows a non-blank character, which is
always a token boundary of a byte-level tokenizer.  Words repeat a lot, so
each worker keeps a table of the distinct words it has met over all its tasks,
encodes a word when it is new and joins the ids back by position.
Decoding joins ids to the byte pieces of the vocabulary.  Documents never
leave their task: no word occurrence is shuffled.

The tokenizer file is read where the job is started and shipped to the tasks,
so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.text import slices
from zonecast.session import use_small_batches
from zonecast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A blank after another white-space character (Unicode White_Space and the separators 1C to 1F).
_IRREGULAR = "[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}] "
_CUT = re.compile(r"(?<=\S)(?= )")
#: A word table that has grown beyond this size starts anew, so workers need no more memory on larger inputs.
TABLE_BYTES = 32 << 20


def _piece_bytes(spec: str) -> list[bytes]:
    """The bytes of every token id: byte-level pieces write each byte as one printable character."""
    data = json.loads(spec)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    vocab = data["model"]["vocab"]
    pieces = [b""] * (1 + max([*vocab.values(), *added]))
    for piece, i in vocab.items():
        pieces[i] = added.get(i) or bytes(byte_of[c] for c in piece)
    for i, content in added.items():
        pieces[i] = content
    return pieces


class WordTable:
    """The token ids of distinct words, each encoded the first time it is asked for."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _encode(self, words: pa.Array) -> pa.Array:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where ``ids`` has the ids of every word, valid until the next call."""
        if self.words.nbytes + self.ids.nbytes > TABLE_BYTES:
            self._clear()
        places = pc.index_in(words, value_set=self.words)
        new, before = words.filter(pc.is_null(places)).unique(), len(self.words)
        coded = [self._encode(new.slice(i, 10_000)) for i in range(0, len(new), 10_000)]
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, *coded])
        return pc.coalesce(places, pc.add(pc.index_in(words, value_set=new), before)).to_numpy(zero_copy_only=False)


class SharedTable:
    """A broadcast tokenizer: its word table serves all tasks that a Python worker runs, and goes with the broadcast."""

    def __init__(self, spec: str):
        self.spec = spec

    def __reduce__(self):
        return SharedTable, (self.spec,)

    @cached_property
    def table(self) -> WordTable:
        return WordTable(self.spec)


def _encode_slice(texts: pa.Array, table: WordTable) -> pa.Array:
    """The ids of every text."""
    parts = pc.split_pattern(texts, " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A text's first word has no blank before it; texts with irregular white space are cut by rule.
    irregular = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
    firsts = parts.flatten().take(pa.array(offsets[:-1])).to_pylist()
    known, bare, rows, counts = len(coded.dictionary), [], [], np.diff(offsets)
    for i, first in enumerate(firsts):
        own = _CUT.split(texts[i].as_py()) if irregular[i] else [first]
        rows.append(np.arange(known + len(bare), known + len(bare) + len(own)))
        bare += own
        if irregular[i]:
            counts[i] = len(own)
        else:
            rows.append(codes[offsets[i] + 1 : offsets[i + 1]])
    spaced = pc.binary_join_element_wise(pa.scalar(" "), coded.dictionary, pa.scalar(""))
    places = table.places(pa.concat_arrays([spaced, pa.array(bare, pa.string())]))
    taken = table.ids.take(pa.array(places[np.concatenate(rows)]))
    ends = taken.offsets.to_numpy()[np.concatenate([[0], np.cumsum(counts)])]
    return pa.ListArray.from_arrays(pa.array(ends), taken.values)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text); ids is the whole text's array of token ids.

    A null text counts as the empty text, whose array is empty.  Strings of the
    tokenizer's added tokens become those tokens.  Rows are handled one by one:
    repeated ids and extra columns do no harm.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in json.loads(spec)["added_tokens"]):
        raise ValueError("added tokens with white space are not supported")
    use_small_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(SharedTable(spec))

    def run(batches):
        table = shipped.value.table
        for part in slices(batches):
            texts = pc.fill_null(part.column("text").cast(pa.string()), "")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _encode_slice(texts, table)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with column text: the ids joined to the vocabulary's pieces.

    A null or empty array gives the empty text; bytes that are no UTF-8 become U+FFFD.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shipped = tokens.sparkSession.sparkContext.broadcast(_piece_bytes(f.read()))

    def run(batches):
        pieces = pa.array(shipped.value, pa.binary())
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                column = part.column("ids")
                sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                joined = pieces.take(column.flatten())
                lengths = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
                raw = memoryview(joined.buffers()[2] or b"")
                texts = [str(raw[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    coded = decode(encode(docs, tokenizer_file), tokenizer_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, to compare tokenizer runs without storing the ids."""
    return token_digests(read_table(spark, folder, "documents"), default_tokenizer())
