"""Each corpus operator against a plain version of itself, on small made-up texts with odd rows."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.llm import (
    decontamination,
    fingerprints,
    language_id,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    substring_dedup,
    token_counts,
    toxicity,
)
from lodestar.llm.components import connected_components

KINDS = "doc_id long, text string, lang string, source string, n_chars long, name string, key int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, near copies, shared passages, runs of one word, and odd ones."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeéßxyz", k=draw.randint(1, 6))) for _ in range(300)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 160))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=50))
    made += [f"{a}\n{passage}\t{b}" for a, b in zip(made[:8], made[8:16], strict=True)]
    made += made[:5]
    for text in made[20:30]:
        w = text.split()
        w[len(w) // 2] = "changed"
        made.append(" ".join(w))
    made += ["same " * 80, "same " * 36, "one", "ONE", "", "  \n ", None, None, "x" * 5000, " ".join(vocabulary * 20)]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "n", 1) for i, t in texts]
    return spark.createDataFrame(rows, KINDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KINDS)


def test_repeated_passages_equal_a_comparison_of_all_windows(documents, texts):
    size, seen, expected = 35, Counter(), {}
    for _, text in texts:
        w = words(text)
        seen.update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    for i, text in texts:
        w = words(text)
        gone = {k for a in range(len(w) - size + 1) if seen[tuple(w[a : a + size])] > 1 for k in range(a, a + size)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = substring_dedup.remove_repeated_passages(documents).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 500


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_a_comparison_of_all_pairs(documents, texts, size, percent):
    sets = {}
    for i, text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = ngram_join.group_similar(documents, size=size, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_token_counts_match_the_library_and_are_remembered(documents, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, cache = tokenizers.Tokenizer.from_file(file), str(tmp_path / "cache")
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}
    for _ in range(2):
        found = token_counts.count_tokens(documents, file, cache, drops_spaces=True).collect()
        assert {r[0]: (r[1], r[2]) for r in found} == expected
        kept = documents.sparkSession.read.parquet(cache)
        assert kept.count() == len({" ".join(words(t)) for _, t in texts})


def test_models_tell_classes_apart(spark):
    draw = random.Random(3)
    made = []
    for i in range(300):
        language = ("aa", "bb")[i % 2]
        w = ["".join(draw.choices("aeiount" if language == "aa" else "kprstzu", k=5)) for _ in range(30)]
        toxic = int(i % 3 == 0)
        if toxic:
            # Made-up words that stand for abuse in this test.
            w[5] = w[20] = "grmbl" + draw.choice(["x", "yy", "zed"])
        made.append((i, " ".join(w), language, toxic))
    rows = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(rows.where("doc_id < 200"))
    scored = toxicity.score_toxicity(rows, model).join(rows, "doc_id").where("doc_id >= 200")
    assert scored.where((F.col("score") >= toxicity.THRESHOLD) != (F.col("toxic") == 1)).count() == 0
    assert toxicity.drop_toxic(rows, model).where("doc_id >= 200 and toxic = 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (4, "tatane uni")], "doc_id long, text string")
    assert [r["score"] < 0.5 for r in toxicity.score_toxicity(odd, model).collect()] == [True] * 4

    languages = language_id.fit_languages(rows.where("doc_id < 200"))
    found = language_id.identify_languages(rows, languages).join(rows, "doc_id")
    assert found.where("language != lang").count() == 0
    found = language_id.identify_languages(odd, languages).orderBy("doc_id").collect()
    assert [r["language"] for r in found] == ["und", "und", "und", "aa"]


def test_rare_toxic_sequences_are_kept_among_millions(spark):
    # Made-up words: each ordinary one stands twice in its text, each toxic one only once.
    word = "lower(conv(hex(xxhash64(id)), 16, 36))"
    ordinary = spark.range(500_000).selectExpr(f"concat({word}, ' ', {word}) as text", "0 as toxic")
    toxic = spark.range(-50, 0).selectExpr(f"{word} as text", "1 as toxic").cache()
    model = toxicity.fit_toxicity(ordinary.union(toxic))
    found, inside, _ = toxicity._sequences(toxic.toArrow().column("text").combine_chunks())
    assert inside.sum() > 300 and set(found[inside].tolist()) <= set(model.sequences.tolist())


def test_languages_of_few_different_texts_are_learnt(spark):
    # Many copies of two texts in one language, and more different texts than are drawn in the other.
    copies = spark.range(20_000).selectExpr("if(id % 2 = 0, 'anata onu tina', 'tano einu atti') as text", "'aa' as lang")
    others = spark.range(5_000).selectExpr("concat('krz pskt zrk ', translate(id, '0123456789', 'kprstzubdg')) as text", "'bb' as lang")
    model = language_id.fit_languages(copies.union(others))
    assert model.languages == ["aa", "bb"]
    found = language_id.identify_languages(spark.createDataFrame([(1, "tina anata"), (2, "pskt krz")], "doc_id long, text string"), model)
    assert {r["doc_id"]: r["language"] for r in found.collect()} == {1: "aa", 2: "bb"}


def test_mix_reaches_targets(documents, texts):
    mixed = mixing.mix_sources(documents).select("doc_id", "source", "size", "source_size", "target", "places").collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == {i: len(words(t)) for i, t in texts}
    taken, target, largest = Counter(), {}, Counter()
    for r in mixed:
        assert len(r["places"]) <= mixing.MOST_COPIES
        taken[r["source"]] += r["size"] * len(r["places"])
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["target"] <= 3 * r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mixed))
    # Documents are taken whole, so the largest one of a source limits how close it comes.
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    again = mixing.mix_sources(documents.repartition(5)).select("doc_id", "places").collect()
    assert {r["doc_id"]: r["places"] for r in again} == {r["doc_id"]: r["places"] for r in mixed}


def test_line_blocks_give_the_text_again_and_repeats_go(spark, documents, texts):
    blocks = documents.select("doc_id", F.transform(line_dedup.line_blocks(F.col("text")), lambda b: b["text"]).alias("b"))
    assert {r["doc_id"]: "\n".join(r["b"]) for r in blocks.collect()} == {i: t or "" for i, t in texts}
    shared = "\n".join(f"shared line {i}" for i in range(20))
    rows = [(1, f"first a\nfirst b\n{shared}"), (2, f"second a\nsecond b\nsecond c\n{shared}"), (3, "own a\nown b"), (4, None)]
    found = line_dedup.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [found[i]["text"] for i in (0, 2, 3)] == [rows[0][1], rows[2][1], None]
    assert found[1]["n_removed_lines"] >= 12 and found[1]["text"].startswith("second a\nsecond b")


def test_every_repeated_run_of_lines_goes(spark):
    draw = random.Random(5)
    own = lambda i: [f"line {i} {k}" for k in range(draw.randint(1, 6))]
    runs = [[f"run {r} {k}" for k in range(2 + r % 4)] for r in range(12)]
    made = [(i, own(i) + runs[i % 12] + [f"line {i} after"] + draw.choice(runs)) for i in range(40)]
    made += [(40, ["a", "a", "a", "a"]), (41, ["run 0 0"]), (42, made[3][1])]
    seen, expected = set(), {}
    for i, lines in made:
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            gone |= {k, k + 1} if pair in seen else set()
            seen.add(pair)
        expected[i] = (len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone))
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in made], "doc_id long, text string").repartition(3)
    found = line_dedup.remove_repeated_blocks(rows, least_letters=0).select("doc_id", "n_lines", "n_removed_lines", "text").collect()
    # Within one text, places count in order as well, so one "a" of the four stays.
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_code_keeps_its_structure(spark):
    # Two made-up functions with nothing in common but brackets and blank lines, then a copy of one's body.
    one = "def first():\n    return {\n        'a': [\n            1,\n        ]\n    }\n\n\nfirst()"
    two = "def second():\n    return {\n        'b': [\n            2,\n        ]\n    }\n\n\nsecond()"
    body = "\n".join(f"    total_{i} = compute_part({i})" for i in range(6))
    rows = [(1, one), (2, two), (3, f"def x():\n{body}\n\n"), (4, f"def y():\n{body}\n\n"), (5, "\n" * 50), (6, "\n" * 50)]
    found = line_dedup.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(rows) | {4: "def y():"}


def test_empty_texts_of_a_full_source_are_taken_three_times_at_most(spark):
    rows = [(i, "" if i < 40 else "some words", "a") for i in range(60)] + [(100 + i, "many words here " * 30, "b") for i in range(60)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.groupBy("source").agg(F.max(F.size("places")).alias("n")).where("source = 'a'").first()["n"] == 3


def test_licence_notices(spark):
    rows = [(1, "code\nReleased under the MIT License."), (2, "This work is licensed under the GNU general public license, version 3"), (3, "a licence"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "MIT"), (2, "GPL-3.0")]


def test_whole_licences_and_notices_within_lines(spark):
    known = dict(licenses.TEXTS)
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0"} <= set(known)
    made = [(name, f"Some program\n\nCopyright somebody\n\n{text}\nand code after it") for name, text in known.items()]
    header = next(t for name, t in licenses.TEMPLATES if name == "GPL-2.0" and "redistribute" in t).split()
    wrapped = "\n#\n".join("# " + " ".join(header[i : i + 9]) for i in range(0, len(header), 9))
    made.append(("GPL-2.0", f"#!/bin/sh\n{wrapped}\n#\necho done"))
    made.append(("MIT", "a long line of words that say much before it is released under the MIT license. And " + "more words " * 9))
    made.append((None, "you can use and copy the software under the terms of a contract " * 30))
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(made)], "doc_id long, text string")
    found = {}
    for r in licenses.find_licenses(rows.union(rows.limit(3))).collect():
        found.setdefault(r["doc_id"], []).append(r["license"])
    assert found == {i: [name] for i, (name, _) in enumerate(made) if name}


def test_fingerprints_follow_edits(documents, texts):
    found = {r["doc_id"]: r for r in fingerprints.with_next_halves(documents).collect()}
    order = sorted(texts, reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        assert found[i]["edited"] == text[: len(text) - half] + (following or "")[:half]
    by_text = {}
    for i, text in texts:
        assert by_text.setdefault(text or "", found[i]["own"]) == found[i]["own"]
    alike = lambda a, b: sum(x == y for x, y in zip(found[a]["own"], found[b]["own"], strict=True))
    assert alike(20, 73) > alike(20, 21)


def test_fingerprints_of_longer_and_shorter_copies_stay_alike(spark):
    draw = random.Random(11)
    rows = []
    for i in range(20):
        w = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(2500)]
        rows.append((" ".join(w[:2000]), " ".join(w), " ".join(w[:1000])))
    own, longer, half = (fingerprints.fingerprint(F.col(c)) for c in ("own", "longer", "half"))
    pairs = spark.createDataFrame(rows, "own string, longer string, half string").select(own.alias("own"), longer.alias("longer"), half.alias("half"))
    found = pairs.agg(F.avg(fingerprints.likeness(F.col("own"), F.col("longer"))), F.avg(fingerprints.likeness(F.col("own"), F.col("half")))).first()
    # Both k-mers of a component must be shared: the square of the shared part.
    assert found[0] == pytest.approx(0.8**2, abs=0.05) and found[1] == pytest.approx(0.5**2, abs=0.05)


def test_benchmark_items_are_found(spark, documents, texts):
    long = next(t for i, t in texts if len(words(t)) > 60)
    items = [(1, " ".join(words(long)[10:40])), (2, "nothing of this stands anywhere in the texts"), (3, ""), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i for i, t in texts if " ".join(words(long)[10:40]) in " ".join(words(t))}
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert {r["doc_id"] for r in found if r["item_id"] == 1} >= expected and {r["item_id"] for r in found} == {1}
    assert decontamination.drop_contaminated(documents, benchmark.where("item_id > 2")).count() == len(texts)


def test_empty_tables(spark, empty, tmp_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        substring_dedup.remove_repeated_passages(empty),
        ngram_join.group_similar(empty),
        line_dedup.remove_repeated_blocks(empty),
        licenses.find_licenses(empty),
        fingerprints.with_next_halves(empty),
        mixing.mix_sources(empty),
        decontamination.find_benchmark_items(empty, benchmark),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))),
        language_id.identify_languages(empty, language_id.fit_languages(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
