"""Identify the language of texts by prediction by partial matching.

Every language has a tree of byte contexts of up to ``ORDER`` bytes. A byte that a
context has seen costs as many bits as its share of that context's counts says;
otherwise an escape is paid and the next shorter context is asked. The counts are
frozen after learning, so the cost of each byte is looked up, and a text belongs
to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import read_documents
from lodestar.llm.toxicity import held_out
from lodestar.llm.words import slices, text_bytes

#: Bytes of the longest contexts.
ORDER = 2
#: The most frequent bytes have a symbol each; all others share one.
SYMBOLS = 128
#: Learning draws about so many different texts of each language at most.
TEXTS_PER_LANGUAGE = 2_000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Bits that each language pays for a symbol after two others: bits[first, second, symbol, language]."""

    languages: list[str]
    symbol_of: np.ndarray
    bits: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            triple = _triples(data.astype(np.int64), offsets)
            language = part.column("language").to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            names, index = np.unique(language.astype(str), return_inverse=True)
            found, n = np.unique(index[owner] << 24 | triple, return_counts=True)
            yield pa.record_batch({"language": pa.array(names[found >> 24]), "triple": found & 0xFFFFFF, "n": n})


def _triples(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each symbol with the two before it; a text starts as if after two spaces."""
    one, two = np.full_like(symbols, 32), np.full_like(symbols, 32)
    one[1:], two[2:] = symbols[:-1], symbols[:-2]
    start = offsets[:-1][np.diff(offsets) > 0]
    one[start] = two[start] = 32
    start = offsets[:-1][np.diff(offsets) > 1]
    two[start + 1] = 32
    return two << 16 | one << 8 | symbols


def _bits(counts: np.ndarray) -> np.ndarray:
    """The bits of every symbol in every context, from one language's counts of [first, second, symbol]."""
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = n.sum(-1, keepdims=True), (n > 0).sum(-1, keepdims=True)
        # Escapes are as likely as the context has kinds of symbols; an unseen context always escapes.
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        shorter = np.where(n > 0, n / np.maximum(total + kinds, 1), escape * shorter)
    return -np.log2(shorter)


def fit_languages(documents: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn every language that has a text; rows without text or language are left out.

    Copies of a text count once in its language, so they neither crowd out others nor
    change the chance of being drawn.
    """
    rows = documents.select(F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language"))
    rows = rows.where("text is not null and text != '' and language is not null")
    texts = rows.select("language", F.xxhash64("text").alias("digest")).distinct().groupBy("language").count()
    share = F.least(F.lit(1.0), TEXTS_PER_LANGUAGE / F.col("count")).alias("share")
    # There are few languages, and one may have most of the rows: send the shares, not the texts.
    drawn = rows.join(F.broadcast(texts.select("language", share)), "language")
    drawn = drawn.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = drawn.select("text", "language").distinct().mapInArrow(_count, "language string, triple long, n long")
    found = counts.groupBy("language", "triple").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["language"].unique())
    triple, n = found["triple"].to_numpy(dtype=np.int64), found["n"].to_numpy()
    frequent = np.bincount(triple & 0xFF, n, 256).argsort(kind="stable")[::-1][: SYMBOLS - 1]
    symbol_of = np.zeros(256, dtype=np.int64)
    symbol_of[frequent] = np.arange(1, len(frequent) + 1)
    first, second, symbol = (symbol_of[triple >> shift & 0xFF] for shift in (16, 8, 0))
    bits = np.zeros((SYMBOLS, SYMBOLS, SYMBOLS, len(languages)), dtype=np.float32)
    for k, language in enumerate(languages):
        own = (found["language"] == language).to_numpy()
        counts_of = np.zeros((SYMBOLS,) * 3)
        np.add.at(counts_of, (first[own], second[own], symbol[own]), n[own])
        bits[..., k] = _bits(counts_of)
    return LanguageModel(languages, symbol_of, bits)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        bits = known.bits.reshape(SYMBOLS**3, -1)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                data, offsets = text_bytes(texts)
                triple = _triples(data.astype(np.int64), offsets)
                first, second, symbol = (known.symbol_of[triple >> shift & 0xFF] for shift in (16, 8, 0))
                cost = np.zeros((part.num_rows, len(known.languages)))
                filled = np.flatnonzero(np.diff(offsets))
                if len(filled) and known.languages:
                    each = bits[(first * SYMBOLS + second) * SYMBOLS + symbol]
                    cost[filled] = np.add.reduceat(each, offsets[filled], axis=0, dtype=np.float64)
                names, scores = [], []
                for text, own in zip(texts, cost, strict=True):
                    if not known.languages or not _has_letter(text.as_py()):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(own.argmin())
                    names.append(known.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(own[best] - own, -1000)).sum()))
                yield pa.record_batch({"id": part.column("id"), "language": pa.array(names, pa.string()), "score": scores})

    return run


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``language`` and ``score`` of every row.

    The score is the chance of the language if all were equally likely before. A
    null text, or one without any letter, is ``und`` with score 0, and so is every
    text when the model knows no language.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, language string, score double"
    return docs.mapInArrow(_predict(sent), kinds).withColumnRenamed("id", id_col)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document by its text, learnt from documents that aren't held out."""
    documents = read_documents(spark, sf_dir)
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = identify_languages(documents, model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
