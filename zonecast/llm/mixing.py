"""Mix documents to target weights by source, language and topic.

Documents are sampled by the cell (source, language, topic) they are in, so
that the expected tokens of the sample have the target shares of every source,
language and topic.  Iterative proportional fitting finds the probabilities:
they are raked to one marginal after the other, never beyond 1, because a
sample cannot hold more of a cell than there is.  The sample is as large as the
targets allow.  Tiny sources that would have to give more than they have are
taken whole, as long as no more than SHORT of the sample is missing for it.

Texts are reduced to cells by one aggregate, with one row for each source.  A
sweep fits the sources exactly, each by itself where its row lies, and brings
back only the sums per language and topic, which are few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import saved
from zonecast.llm.text import SEPARATOR
from zonecast.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: A marginal's target shares are its shares raised to this power: 1 keeps them, 0 makes them equal.
FLATTEN = 0.9
TOLERANCE = 1e-3
SHORT = 5e-3
#: Targets that contradict each other would shrink the sample without end.  It stops at this part of the size
#: that each marginal allows by itself, with the shares as near to the targets as they get there.
SMALLEST = 0.1


def topic_of(text: Column) -> Column:
    """A coarse topic from the marks that a text carries."""
    return (
        F.when(text.contains("icense") | text.contains("opyright"), "licensing")
        .when(text.contains("@"), "contact")
        .when(text.contains(" | "), "tables")
        .otherwise("prose")
    )


def cell_of(docs: DataFrame) -> dict[str, Column]:
    """The cell of a row: null sources and languages form a class of their own, the empty string."""
    text = F.coalesce(docs.text, F.lit(""))
    return {"source": F.coalesce(docs.source, F.lit("")), "lang": F.coalesce(docs.lang, F.lit("")), "topic": topic_of(text)}


def tokens_of(text: Column) -> Column:
    """Number of words, one at least so that empty texts have a weight."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATOR), lambda w: w != "")
    return F.greatest(F.size(words), F.lit(1)).cast("long")


def target_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    shares = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = shares.agg(F.sum("raised")).first()[0] or 1.0
    return shares.select(column, (F.col("raised") / total).alias("target"))


def fit_source(tokens: np.ndarray, wanted: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Probabilities min(1, a * factors), with each row's ``a`` such that its expected tokens are ``wanted``.

    ``tokens`` has a row per source and a column per class.  The expectation
    grows with ``a`` in straight lines between the points where a class reaches
    1, so the right line is looked up and solved.
    """
    order = np.argsort(-factors)
    order = order[factors[order] > 0]
    if not len(order):
        return np.zeros(tokens.shape)
    sorted_tokens, rates = tokens[:, order], factors[order]
    whole = np.cumsum(sorted_tokens, axis=1) - sorted_tokens
    growing = np.cumsum((sorted_tokens * rates)[:, ::-1], axis=1)[:, ::-1]
    reached = whole + growing / rates
    line = np.minimum((reached < wanted[:, None]).sum(axis=1), len(order) - 1)
    rows = np.arange(len(tokens))
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.maximum(wanted - whole[rows, line], 0) / growing[rows, line]
    # Without tokens left to grow, or to make up a rounding error, the source is taken whole.
    full = (reached[:, -1] <= wanted * (1 + 1e-9)) | ~np.isfinite(scale)
    return np.where(full[:, None], (factors > 0).astype(float), np.minimum(1.0, scale[:, None] * factors))


def fit_classes(expected: np.ndarray, langs: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Factors by language and topic that bring a table of expected tokens to both marginals."""
    factors = np.ones(expected.shape)
    for _ in range(100):
        for axis, target in ((1, langs), (0, topics)):
            now = (expected * factors).sum(axis=axis)
            by = np.where(now > 0, target / np.where(now > 0, now, 1), 1.0)
            factors = factors * (by[:, None] if axis else by)
    return factors


def largest_sample(values: list[tuple[float, float]], short: float = SHORT) -> float:
    """The largest sample that ``values`` (tokens there, target share) can fill but for a share of ``short``."""
    there, target = np.array(sorted((v for v in values if v[1] > 0), key=lambda v: v[0] / v[1]), float).reshape(-1, 2).T
    if not len(there):
        return 0.0
    # Up to each value's own limit, those before it give all they have and leave the rest of their targets open.
    given, asked = np.cumsum(there) - there, np.cumsum(target) - target
    limits = there / target
    line = np.flatnonzero(asked - given / limits <= short)[-1]
    # Beyond that limit the value itself falls short, too, until the missing share is reached.
    given, asked = given[line] + there[line], asked[line] + target[line]
    return max(limits[line], given / (asked - short)) if asked > short and line + 1 < len(there) else limits[line]


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with the probability that gives the expected tokens the target shares.

    ``targets`` has a table (column, target) for each marginal; values without
    a target are not sampled.  Languages and topics are gathered, sources are not.
    """
    wanted = {c: dict(map(tuple, targets[c].collect())) for c in ("lang", "topic")}
    sums = {c: dict(map(tuple, cells.groupBy(c).agg(F.sum("tokens")).collect())) for c in wanted}
    names = {c: sorted(sums[c]) for c in wanted}
    shares = {c: np.array([float(wanted[c].get(n) or 0) for n in names[c]]) for c in wanted}
    shares = {c: v / (v.sum() or 1) for c, v in shares.items()}
    shape = len(names["lang"]), len(names["topic"])
    index = lambda c: F.array_position(F.array(*[F.lit(n) for n in names[c]]), F.col(c)) - 1
    number = (index("lang") * shape[1] + index("topic")).cast("int")
    rows = cells.groupBy("source").agg(F.collect_list(F.struct(number.alias("k"), F.col("tokens").cast("double").alias("n"))).alias("cells"))
    rows = saved(
        rows.join(targets["source"], "source", "left").select("source", "cells.k", "cells.n", F.coalesce("target", F.lit(0.0)).cast("double").alias("target")),
        "sources",
    )
    # Sources of about the same limit are put together, so that few rows are gathered.
    there = F.aggregate("n", F.lit(0.0), lambda total, n: total + n)
    alike = F.round(F.log(there / F.col("target")), 3)
    grouped = rows.where("target > 0").groupBy(alike).agg(F.sum(there), F.sum("target")).collect()
    sizes = [largest_sample([(sums[c][n], t) for n, t in zip(names[c], shares[c])]) for c in names]
    size = limit = float(min([largest_sample([(r[1], r[2]) for r in grouped]), *sizes]))
    # Targets of languages and topics that are short of tokens can't be met and aren't waited for.
    within = {c: (shares[c] > 0) & (size * shares[c] <= np.array([sums[c][n] for n in names[c]], float)) for c in names}

    def probabilities(batch: pa.RecordBatch, factors: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = batch.column("k")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        at = lists.flatten().to_numpy()
        tokens = np.zeros((batch.num_rows, factors.size))
        tokens[owner, at] = batch.column("n").flatten().to_numpy()
        return owner, at, fit_source(tokens, size * batch.column("target").to_numpy(), factors.ravel())

    def expected(factors: np.ndarray, size: float) -> np.ndarray:
        def run(batches):
            total = np.zeros(factors.size)
            for batch in batches:
                owner, at, chance = probabilities(batch, factors, size)
                np.add.at(total, at, chance[owner, at] * batch.column("n").flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(factors.size)), pa.array(total)], ["k", "n"])

        out = np.zeros(factors.size)
        for k, n in rows.mapInArrow(run, "k long, n double").groupBy("k").agg(F.sum("n")).collect():
            out[k] = n
        return out.reshape(shape)

    factors, before = np.ones(shape), float("inf")
    while size:
        found = expected(factors, size)
        off = max(
            np.abs(found.sum(axis=axis)[within[c]] / (found.sum() * shares[c][within[c]]) - 1).max(initial=0) for c, axis in (("lang", 1), ("topic", 0))
        )
        if off <= tolerance:
            break
        if off >= 0.9 * before:
            if size * 0.7 < SMALLEST * limit:
                break
            size, before = size * 0.7, float("inf")
            continue
        before = off
        factors = factors * fit_classes(found, found.sum() * shares["lang"], found.sum() * shares["topic"])
        factors = factors / factors.max()

    def told(batches):
        for batch in batches:
            owner, at, chance = probabilities(batch, factors, size)
            source = batch.column("source").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [source, pa.array(np.array(names["lang"], object)[at // shape[1]], pa.string()), pa.array(np.array(names["topic"], object)[at % shape[1]], pa.string()),
                 pa.array(batch.column("n").flatten().to_numpy().astype(np.int64)), pa.array(chance[owner, at])],
                [*MARGINS, "tokens", "probability"],
            )

    return rows.mapInArrow(told, "source string, lang string, topic string, tokens long, probability double")


def cell_probabilities(docs: DataFrame, flatten: float = FLATTEN, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(source, lang, topic, tokens, weight, probability) of every cell of ``docs``.

    ``targets`` may give a table (column, target) of wanted shares for any
    marginal; the others get their present shares raised to the power
    ``flatten``.  The weight is the cell's share in the sample relative to its
    share in ``docs``.
    """
    counted = docs.select(*[c.alias(name) for name, c in cell_of(docs).items()], tokens_of(docs.text).alias("tokens"))
    cells = saved(counted.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    given = targets or {}
    raked = saved(rake(cells, {c: given[c] if c in given else target_shares(cells, c, flatten) for c in MARGINS}), "mixture")
    kept = raked.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0] or 1.0
    return raked.withColumn("weight", F.col("probability") / kept).select(*MARGINS, "tokens", "weight", "probability")


def drawn(key: Column, seed: int = 1) -> Column:
    """A reproducible number from 0 to 1 for a document."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def weigh(docs: DataFrame, flatten: float = FLATTEN, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, weight, probability, sampled) of every row of ``docs``.

    ``docs`` has doc_id, text, source and lang.  The draw depends on the id
    only, so repeated rows stay or go together.
    """
    cells = cell_probabilities(docs, flatten, targets).drop("tokens")
    placed = docs.select("doc_id", *[c.alias(name) for name, c in cell_of(docs).items()])
    return placed.join(cells, list(MARGINS)).select(
        "doc_id", *MARGINS, "weight", "probability", (drawn(F.col("doc_id")) < F.col("probability")).alias("sampled")
    )


def sample(docs: DataFrame, flatten: float = FLATTEN, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns."""
    cells = cell_probabilities(docs, flatten, targets).select(*MARGINS, "probability")
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in cell_of(docs).items()])
    return rows.join(cells, list(MARGINS)).where(drawn(F.col("row.doc_id")) < F.col("probability")).select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weights and decisions for all documents."""
    return weigh(read_table(spark, folder, "documents"))
