"""Encode texts into byte-pair tokens and decode them, for vocabularies given as ranks of byte strings.

A task doesn't encode text by text. It collects the different words of all its texts that
it has not met before and replays the vocabulary's merges over them together: an index
leads from each mergeable pair to the places where it stands, pairs are merged in the
order of their ranks, and a merge updates only the pairs with its two neighbours. The
texts are then put together from the tokens of their words.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import read_documents
from lodestar.llm.words import slices

#: How GPT-2 splits a text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task remembers the tokens of so many words at most, then starts afresh.
REMEMBERED_WORDS = 500_000
#: Bytes of different words whose merges are replayed together; a longer word is handled alone.
REPLAY_BYTES = 1 << 20
#: Tokens that are decoded at once.
DECODED_TOKENS = 1 << 22


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a token in Base64 and its rank."""
    lines = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of each word as 32-bit numbers in a row.

    Within a word, the pair of the lowest rank is merged first, and the leftmost one
    of equals. Words don't affect each other, so all of them go through the ranks together.
    """
    data = b"".join(words)
    size = len(data)
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    begins = np.zeros(size + 1, dtype=np.uint8)
    begins[0] = begins[ends] = 1
    # Of the token that begins at a place: its end, the begin of the one before, its rank and that of it with the next.
    after, before = array("q", range(1, size + 1)), array("q", range(-1, size))
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.int32)
    token = array("i", single[codes].tobytes())
    seen, which = np.unique(codes[:-1] << 8 | codes[1:], return_inverse=True)
    pairs = np.array([ranks.get(bytes(divmod(code, 256)), -1) for code in seen.tolist()], dtype=np.int32)
    joined = np.append(np.where(begins[1:size] == 1, -1, pairs[which]), -1).astype(np.int32)
    order = np.argsort(joined, kind="stable")
    order = order[np.searchsorted(joined[order], 0) :]
    found, first = np.unique(joined[order], return_index=True)
    index = {rank: places.tolist() for rank, places in zip(found.tolist(), np.split(order, first[1:]), strict=bool(len(found)))}
    pair, first_of_word, waiting = array("i", joined.tobytes()), begins.tobytes(), found.tolist()

    def note(place: int, end: int) -> int:
        rank = pair[place] = ranks.get(data[place:end], -1)
        if rank >= 0:
            if rank not in index:
                index[rank] = []
                heapq.heappush(waiting, rank)
            index[rank].append(place)
        return rank

    while waiting:
        rank = heapq.heappop(waiting)
        places = index.pop(rank)
        places.sort()
        rest = iter(places)
        for place in rest:
            if pair[place] != rank:
                continue  # A neighbour took one of the two.
            middle = after[place]
            end = after[place] = after[middle]
            token[place], token[middle], pair[middle] = rank, -1, -1
            lower = False
            if first_of_word[end]:
                pair[place] = -1
            else:
                before[end] = place
                lower = 0 <= note(place, after[end]) <= rank
            if not first_of_word[place]:
                lower |= 0 <= note(before[place], end) <= rank
            if lower:
                # The new pair comes before the others of this rank, at least in its own word.
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].extend(rest)
    left = np.frombuffer(token, dtype=np.int32)
    alive = left >= 0
    bounds = np.concatenate([[0], np.cumsum(alive)[ends - 1]]) * 4 if size else np.zeros(len(words) + 1, dtype=np.int64)
    ids, bounds = left[alive].tobytes(), bounds.tolist()
    return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


def _encode_words(words: Iterator[str], ranks: dict[bytes, int]) -> Iterator[tuple[str, bytes]]:
    """Each word with its tokens; a word that is a token itself needs no merges."""
    block, size = {}, 0
    for word in words:
        raw = word.encode()
        if raw in ranks:
            yield word, ranks[raw].to_bytes(4, "little")
            continue
        if size and size + len(raw) > REPLAY_BYTES:
            yield from zip(block, replay_merges(list(block.values()), ranks), strict=True)
            block, size = {}, 0
        block[word] = raw
        size += len(raw)
    if block:
        yield from zip(block, replay_merges(list(block.values()), ranks), strict=True)


@cache
def _class_of(pattern: str) -> tuple[str, frozenset[str]]:
    """A character class as tiktoken sees it, in ranges, and the characters that the regex module sees otherwise.

    The two libraries follow different versions of Unicode.
    """
    import regex
    import tiktoken

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    matches = tiktoken.Encoding("bytes", pat_str=f"{pattern}+", mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
    ours = set(bytes(matches).decode())
    points = np.array(sorted(map(ord, ours)))
    ranges = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    text = "".join(f"\\U{r[0]:08X}-\\U{r[-1]:08X}" for r in ranges)
    return text, frozenset(ours.symmetric_difference(regex.findall(pattern, every)))


def _splitter(pattern: str):
    """A function that splits a text into words exactly as tiktoken does."""
    import regex

    quick, exact, unlike = regex.compile(pattern), pattern, frozenset()
    for name in (r"\p{L}", r"\p{N}"):
        if name in pattern:
            ranges, others = _class_of(name)
            unlike |= others
            # Inside brackets the ranges stand as they are; elsewhere they need their own.
            exact = regex.sub(r"(\[[^\]]*)" + regex.escape(name), lambda m, r=ranges: m[1] + r, exact)
            exact = exact.replace(name, f"[{ranges}]")
    exact = regex.compile(exact)
    return lambda text: (quick if text.isascii() or unlike.isdisjoint(text) else exact).findall(text)


def _encode(vocabulary: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, split = read_ranks(vocabulary), _splitter(pattern)
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in slices(batch):
                texts = [split(text or "") for text in part.column("text").to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update(_encode_words(set().union(*texts).difference(known), ranks))
                tokens = [b"".join(map(known.__getitem__, words)) for words in texts]
                bounds = np.cumsum([0, *map(len, tokens)]) // 4
                ids = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(tokens))])
                yield pa.record_batch({"id": part.column("id"), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)})

    return run


def encode_texts(
    documents: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and the tokens ``ids`` of every text, as tiktoken's ``encode_ordinary`` gives them.

    ranks_file: a .tiktoken file on the machine that starts the job. Strings that
    look like special tokens are ordinary text. Null and empty texts have no
    tokens; repeated rows give equal rows. Further input columns are not returned,
    so their names don't matter. Memory grows with the longest single text only.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>"
    return docs.mapInArrow(_encode(Path(ranks_file).read_bytes(), pattern), kinds).withColumnRenamed("id", id_col)


def _decode(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary)
        # What is no token stands for nothing, as does the last entry.
        entries = [b""] * (max(ranks.values(), default=-1) + 2)
        for token, rank in ranks.items():
            entries[rank] = token
        table = pa.array(entries, pa.large_binary())
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            offsets = lists.offsets.to_numpy().astype(np.int64)
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[start] + DECODED_TOKENS, side="right")) - 1
                end = min(max(end, start + 1), batch.num_rows)
                ids = lists.values[offsets[start] : offsets[end]].fill_null(-1).to_numpy()
                ids = np.where((ids < 0) | (ids >= len(entries)), len(entries) - 1, ids)
                pieces = table.take(pa.array(ids))
                at = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[offsets[start : end + 1] - offsets[start]]
                raw = pa.Array.from_buffers(pa.binary(), end - start, [None, pa.py_buffer(at.astype(np.int32)), pieces.buffers()[2]])
                yield pa.record_batch({"id": batch.column("id")[start:end], "raw": raw})
                start = end

    return run


def decode_ids(tokens: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Return the id and the UTF-8 bytes ``raw`` that the tokens of each row stand for.

    The id may be a struct, to carry more than one column along. Rows without tokens
    and null rows give no bytes, nor do numbers that the vocabulary lacks. Tokens cut
    out of a text may begin or end within a character, so the result is binary.
    """
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, raw binary"
    return rows.mapInArrow(_decode(Path(ranks_file).read_bytes()), kinds).withColumnRenamed("id", id_col)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of them and of the text decoded from them.

    tokenizer_dir holds byte_bpe_multi_50k.tiktoken and defaults to the environment's TOKENIZER_DIR.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_documents(spark, sf_dir), ranks_file)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    row = F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"))
    return decode_ids(encoded.select(row.alias("row"), "ids"), ranks_file, id_col="row").select(
        "row.*", F.sha2("raw", 256).alias("decoded_sha256")
    )
