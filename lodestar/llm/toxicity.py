"""Score texts for toxicity with two class-conditional Kneser-Ney models.

Both models predict the next byte of a word from up to four bytes before it, one
as toxic texts write and one as ordinary texts do. Spark counts the sequences of
all labelled texts by class. What a class has rarely or never seen is smoothed by
backoff counts that both classes share, so new endings of a known expression are
still recognised. Each word gets the difference of its two log-likelihoods, divided
by its length; a text is as toxic as its most suspicious words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import PORTIONS, read_documents, staged, staged_in_portions
from lodestar.llm.words import slices, text_bytes
from lodestar.session import shuffles_freed

#: Bytes of the longest sequences counted.
ORDER = 5
#: What Kneser-Ney smoothing takes off every count.
DISCOUNT = 0.75
#: So many of a text's words decide on its score.
TOP_WORDS = 2
#: Scores from here on mean toxic.
THRESHOLD = 0.7
#: Steps in which suspicions are counted for each 1.0, to place the threshold.
LEVELS = 1000
#: Labels of a portion of texts, up to so many, are sent to every task. With more, labels and texts are shuffled.
SENT_LABELS = 2_000_000

_LETTERS = np.arange(256, dtype=np.int64)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known sequences, and of backing off from known contexts."""

    sequences: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    cut: float = 1.0
    slope: float = 4.0


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte: its sequence within its word and whether it is part of a word; then the texts' offsets."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    opening = np.zeros(len(data) + 1, dtype=bool)
    opening[offsets] = True
    inside = letters != 0
    found, reaches = letters.copy(), inside.copy()
    for back in range(1, min(ORDER, len(data))):
        # Go one byte further back, unless that leaves the word or the text.
        reaches[back:] &= inside[:-back] & ~opening[1 : len(data) - back + 1]
        reaches[:back] = False
        found[back:] |= np.where(reaches[back:], letters[:-back], 0) << (8 * back)
    return found, inside, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found, inside, offsets = _sequences(part.column("text"))
            toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), np.diff(offsets))
            for label in (0, 1):
                sequence, n = np.unique(found[inside & (toxic == label)], return_counts=True)
                none = np.zeros(len(n), dtype=np.int64)
                yield pa.record_batch(
                    {"sequence": sequence, "ordinary": none if label else n, "toxic": n if label else none}
                )


def _shared_backoff(sequences: np.ndarray) -> np.ndarray:
    """For each sequence: the chance of its last byte after the shorter context, by the number of distinct continuations."""
    levels, longer = [], sequences
    for size in range(ORDER - 1, 0, -1):
        longer, n = np.unique(longer & ((1 << 8 * size) - 1), return_counts=True)
        levels.append((size, longer, n))
    known, chance = np.zeros(1, dtype=np.int64), np.full(1, 1 / 256)
    for size, found, n in reversed(levels):
        _, group = np.unique(found >> 8, return_inverse=True)
        total, kinds = np.bincount(group, n), np.bincount(group)
        shorter = chance[np.searchsorted(known, found & ((1 << 8 * (size - 1)) - 1))]
        known, chance = found, (n - DISCOUNT + DISCOUNT * kinds[group] * shorter) / total[group]
    return chance[np.searchsorted(known, sequences & ((1 << 8 * (ORDER - 1)) - 1))]


def _fit(sequences: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    contexts, group = np.unique(sequences >> 8, return_inverse=True)
    shared = _shared_backoff(sequences)
    logs, backoffs = [], []
    for n in (toxic, ordinary):
        total, kinds = np.bincount(group, n, len(contexts)), np.bincount(group, n > 0, len(contexts))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[group] + backoff[group] * shared))
        backoffs.append(np.log(backoff))
    return ToxicityModel(sequences, logs[0] - logs[1], contexts, backoffs[0] - backoffs[1])


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(known := keys[at] == wanted, values[at], 0.0), known


def suspicion(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """For each text: the mean length-normalised log-likelihood ratio of its most suspicious words, 0 at least."""
    result = np.zeros(len(texts))
    found, inside, offsets = _sequences(texts)
    if not len(model.sequences) or not inside.any():
        return result
    ratios = np.zeros(len(found))
    at = np.flatnonzero(inside)
    ratios[at], known = _lookup(model.sequences, model.ratios, found[at])
    at = at[~known]
    ratios[at] = _lookup(model.contexts, model.backoffs, found[at] >> 8)[0]
    first = inside & np.concatenate([[True], ~inside[:-1]])
    first[offsets[:-1][offsets[:-1] < len(found)]] = True
    start = np.flatnonzero(first & inside)
    last = np.searchsorted(np.flatnonzero(inside), np.append(start, len(found)))
    length = np.diff(last)
    score = np.add.reduceat(ratios[inside], last[:-1]) / length
    text = np.searchsorted(offsets, start, side="right") - 1
    text, score = text[score > 0], score[score > 0]
    order = np.lexsort((-score, text))
    text, score = text[order], score[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = rank < TOP_WORDS
    return np.bincount(text[top], score[top], len(texts)) / TOP_WORDS


def toxicity_of(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Each text's score, 0 to 1; the cut between the classes lies at THRESHOLD."""
    distance = model.slope * (suspicion(model, texts) - model.cut)
    return 1 / (1 + np.exp(-np.clip(distance + math.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = toxicity_of(model, part.column("text"))
                yield pa.record_batch({"id": part.column("id"), "score": pa.array(score, pa.float64())})

    return run


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score below THRESHOLD, all columns unchanged; those without a text stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(toxicity_of(model, part.column(text_col)) < THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def _learn(rows: DataFrame) -> ToxicityModel:
    """A model of all these texts, its threshold still to be placed."""
    counts = rows.select("text", "toxic").mapInArrow(_count, "sequence long, ordinary long, toxic long")
    every = counts.groupBy("sequence").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    sequence, ordinary, toxic = (every.column(c).to_numpy() for c in ("sequence", "ordinary", "toxic"))
    if not ordinary.sum() or not toxic.sum():
        nothing = np.zeros(0)
        return ToxicityModel(nothing.astype(np.int64), nothing, nothing.astype(np.int64), nothing)
    order = np.argsort(sequence)
    return _fit(sequence[order], ordinary[order], toxic[order])


def _levels(rows: DataFrame, model: ToxicityModel) -> pa.Table:
    """How many texts of each class reach each level of suspicion, with the level's least and greatest value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                value = pa.array(suspicion(model, part.column("text")), pa.float64())
                yield pa.record_batch({"value": value, "toxic": part.column("toxic")})

    judged = rows.select("text", "toxic").mapInArrow(run, "value double, toxic int")
    level = F.floor(F.col("value") * LEVELS).alias("level")
    return judged.groupBy(level).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("value").alias("least"), F.max("value").alias("most")
    ).toArrow()


def _place_threshold(model: ToxicityModel, levels: pa.Table) -> None:
    """Put the cut between the classes where it separates them best, in the middle of the gap."""
    levels = levels.group_by("level").aggregate([("n", "sum"), ("toxic", "sum"), ("least", "min"), ("most", "max")])
    levels = levels.sort_by([("level", "descending")])
    n, toxic, least, most = (levels.column(c).to_numpy() for c in ("n_sum", "toxic_sum", "least_min", "most_max"))
    if 0 < toxic.sum() < n.sum():
        best = int((2 * np.cumsum(toxic) / (np.cumsum(n) + toxic.sum())).argmax())
        model.cut = float(least[best] + (most[best + 1] if best + 1 < len(most) else 0)) / 2


def _examples(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The texts to learn from, each in one of two halves; copies of a text are in the same half."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    return rows.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))


def _fit_examples(rows: DataFrame) -> ToxicityModel:
    """A model of stored examples, which are read several times."""
    judged = []
    with shuffles_freed(rows.sparkSession):
        for half in (0, 1):
            teacher = _learn(rows.where(F.col("half") != half))
            if len(teacher.sequences):
                judged.append(_levels(rows.where(F.col("half") == half), teacher))
        model = _learn(rows)
    if judged:
        _place_threshold(model, pa.concat_tables(judged))
    return model


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0; rows without a text or a label are left out.

    All of these texts are counted, and all of them place the threshold: each half is
    judged by what the other half teaches, so no text is judged by itself. Copies of a
    text are in the same half. Without any toxic or any ordinary text the model finds
    nothing suspicious. The model keeps every sequence that occurs, however rare, so it
    has to fit in memory: its size follows the number of different sequences, not that
    of the texts.
    """
    with shuffles_freed(labelled.sparkSession):
        rows = staged(_examples(labelled, text_col, label_col))
    return _fit_examples(rows)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``score``, 0 to 1, of every row; null and empty texts score low like harmless ones."""
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, score double"
    return docs.mapInArrow(_score(model), kinds).withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents that aren't held out."""
    labels = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    if labels.count() <= PORTIONS * SENT_LABELS:
        # The texts stay where they are, which spares the disk a copy of them.
        labels = F.broadcast(labels)
    texts = documents.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    return _fit_examples(staged_in_portions(texts, "doc_id", lambda part: _examples(part.join(labels, "doc_id"))))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labelled ones that aren't held out."""
    documents = read_documents(spark, sf_dir)
    model = learn_from_labels(documents, read_documents(spark, sf_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
