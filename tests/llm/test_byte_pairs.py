"""Byte-pair tokens against the tiktoken library, and back to the text, on small made-up texts."""

import os
import random

import pytest
import tiktoken

from lodestar.llm import byte_pairs
from lodestar.llm.byte_pairs import decode_ids, encode_texts, read_ranks, replay_merges


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    alphabets = ["abcdefghij .,'", "éèüß Дождь ", "日本語 한국어 ", "0123456789 abc", " \n\t\r\x0b\x1c\x85　a", "".join(map(chr, range(1, 0x250)))]
    made = [None, "", " ", "a", "<|endoftext|>", "don't we'll  x", "aaaa" * 3000, " " * 5000, "ab" * 4000 + "\n" * 90, "é 👩‍👩‍👧 🏳️‍🌈"]
    # Characters that came into Unicode only lately.
    made += ["xᲉy Ƛ1", "\U0001e5d0\U0001e5f1 a", "a\U00032000\U000323b0 b", "1\U00011de0 2"]
    made += ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(1, 300))) for _ in range(300)]
    points = [*range(1, 0xD800), *range(0xE000, 0x33500)]
    made += ["".join(map(chr, draw.choices(points, k=400))) for _ in range(40)]
    return made


def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts, ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>, id string")
    encoded = encode_texts(rows.repartition(3), ranks_file)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r["doc_id"]: bytes(r["raw"]).decode() for r in decode_ids(encoded, ranks_file).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_merges_follow_ranks_also_where_a_later_pair_ranks_lower():
    # A merge of "bc" makes "abc" possible, which ranks before the "bc" further on.
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 400, b"abc": 300, b"bcb": 350, b"aa": 500, b"aaa": 501, b"aabc": 299}
    draw = random.Random(2)
    words = [bytes(draw.choices(b"aabc", k=draw.randint(1, 25))) for _ in range(400)]

    def plain(word):
        parts = [word[i : i + 1] for i in range(len(word))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return b"".join(ranks[p].to_bytes(4, "little") for p in parts)

    assert replay_merges(words, ranks) == [plain(w) for w in words]
    assert replay_merges([], ranks) == []


def test_odd_tokens_and_no_rows(spark, ranks_file):
    rows = spark.createDataFrame([(1, [64, None, -5, 10**9]), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r["doc_id"]: bytes(r["raw"]) for r in decode_ids(rows, ranks_file).collect()}
    with open(ranks_file, "rb") as file:
        token = {v: k for k, v in read_ranks(file.read()).items()}[64]
    assert found == {1: token, 2: b"", 3: b""}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(empty, ranks_file), ranks_file).count() == 0
