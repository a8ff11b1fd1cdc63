"""Prepare a document corpus for training: five stages from raw documents to token ids.

1. language identification: documents without a recognisable language go;
2. near-duplicates: one document of each class stays;
3. substring deduplication: passages that an earlier document has are cut out;
4. mixing: documents are sampled towards the target shares of source, language and topic;
5. encoding: every text that is left becomes token ids, which are decoded again as a check.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables.  ``run`` writes every stage's result as Parquet
below the shared checkpoint folder and reads it back, so a lost executor never
sends the job back past one stage.

Null and blank texts have no language and go in the first stage.  Repeated
rows share an id and a text, so they stay or go together.  Other columns stay
until the last stage.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import bpe, language, mixing, near_dedup, substrings
from zonecast.llm.tables import saved
from zonecast.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.with_language(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return substrings.without_repeats(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.sample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded_sha256) of every document; the digest is that of the text the ids spell."""
    tokenizer = bpe.default_tokenizer()
    # Written in between, as tasks that encode and decode in one go hold two Python workers each.
    decoded = bpe.decode(saved(bpe.encode(docs, tokenizer), "ids"), tokenizer)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix to targets", mix_to_targets),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
