"""Count tokens once for each distinct content and remember the counts.

A cache table holds a count for each pair of content digest and tokenizer digest.
Contents found there are not encoded again; each distinct content that is missing
is encoded once and appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import SPACES, read_documents
from lodestar.llm.words import slices
from lodestar.session import new_work_dir

#: Texts with more tokens than this don't fit the context of the model to be trained.
TOKEN_LIMIT = 2048
#: A task remembers the counts of so many words at most, then starts afresh.
REMEMBERED_WORDS = 1_000_000


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space as one space and none at its ends."""
    return F.trim(F.regexp_replace(text, SPACES, " "))


def _encoder(kind: str, vocabulary: bytes) -> Callable[[list[str]], list[int]]:
    """A function that gives the number of tokens of each text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _count(kind: str, vocabulary: bytes, by_word: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _encoder(kind, vocabulary)
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                if by_word:
                    split = [text.encode().split() for text in texts]
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                    new = list(set().union(*split).difference(known))
                    known.update(zip(new, count([word.decode() for word in new]), strict=True))
                    totals = [sum(map(known.__getitem__, words)) for words in split]
                else:
                    totals = count(texts)
                yield pa.record_batch({"digest": part.column("digest"), "n_tokens": pa.array(totals, pa.int64())})

    return run


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    cache: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    drops_spaces: bool = False,
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; a null text counts as empty.

    tokenizer_file: a .json file of the tokenizers library or a .model file of
    sentencepiece, on the machine that starts the job. cache: a folder that all
    executors reach; it is created if missing, and may serve many vocabularies.
    drops_spaces: the vocabulary ignores white space and never joins words across
    it. Texts that differ in white space only are then the same content, and a
    task encodes a word that it has seen before no second time.
    """
    vocabulary = Path(tokenizer_file).read_bytes()
    version = hashlib.sha256(vocabulary).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    content = one_space(F.col("text")) if drops_spaces else F.col("text")
    digests = docs.select(
        "id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.unhex(F.md5(content)).alias("digest"),
        F.xxhash64("id", "text").alias("row"),
    )
    spark = documents.sparkSession
    kinds = "digest binary, version string, n_tokens long"
    spark.createDataFrame([], kinds).write.mode("append").parquet(cache)
    counted = spark.read.schema(kinds).parquet(cache).where(F.col("version") == version)
    # One row stands for all copies of a content, so its text alone is sent to be encoded.
    missing = digests.groupBy("digest").agg(F.min("row").alias("row")).join(counted, "digest", "left_anti")
    texts = docs.withColumn("row", F.xxhash64("id", "text")).join(missing, "row").select("digest", "text")
    found = texts.mapInArrow(_count(Path(tokenizer_file).suffix, vocabulary, drops_spaces), "digest binary, n_tokens long")
    found = found.select("digest", F.lit(version).alias("version"), "n_tokens")
    found.write.mode("append").parquet(cache)
    # Runs at the same time may have counted the same content: the counts are equal.
    counted = spark.read.schema(kinds).parquet(cache).where(F.col("version") == version)
    counted = counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counted, "digest", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the context.

    tokenizer_dir holds word_bpe_49k.json and defaults to the environment's
    TOKENIZER_DIR; without a cache folder the run starts an own one.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(
        read_documents(spark, sf_dir), vocabulary, cache or new_work_dir(spark, "token-counts"), drops_spaces=True
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
