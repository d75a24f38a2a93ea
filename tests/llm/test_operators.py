"""The corpus operators against brute-force statements of what they compute.

All texts, credentials and labels here are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tidings.llm import (bpe, components, decontamination, language_id, line_dedup, neighbours, quality, samples, secrets,
                         simhash, suffix_dedup, toxicity)
from tidings.llm.text_blocks import TextBlock

DOCUMENTS = "doc_id long, text string, score string, spans string"
SYLLABLES = {"en": ["the", "ing", "wh", "er"], "fr": ["eau", "oi", "é", "que"]}


def documents(spark, texts):
    """Documents with columns whose names some operators also produce."""
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCUMENTS)


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t", "x", "É é", "word " * 30_000, "same text", "same text"]


def test_every_operator_takes_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, label int")
    benchmark = spark.createDataFrame([(1, "x"), (None, None)], "item_id long, text string")
    for texts in (ODD_TEXTS, []):
        docs = documents(spark, texts)
        n = len(texts)
        assert quality.score_quality(docs, quality.fit_quality(docs, labels, "label")).filter("score BETWEEN 0 AND 1").count() == n
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, "label")).filter("score BETWEEN 0 AND 1").count() == n
        assert language_id.identify_languages(docs, None).filter("lang_pred = 'und'").count() == n
        assert decontamination.find_contamination(docs, benchmark).filter("contaminated").count() == min(n, 1)
        assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == n
        assert line_dedup.remove_repeated_passages(docs).columns == [*docs.columns, "removed_lines"]
        assert secrets.find_secrets(docs).filter("size(spans) = 0").count() == n
        assert simhash.keep_first_of_groups(docs, 4, 4).columns == docs.columns
        assert bpe.encode_texts(docs, bpe.read_definition()).count() == n
        assert suffix_dedup.remove_repeated_strings(docs).count() == n


@pytest.mark.parametrize("broadcast_bytes", [0, decontamination.BROADCAST_BYTES])
def test_contamination_marks_every_word_of_occurring_windows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    vocabulary = ["a", "b", "c", "É", "D"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40))) for _ in range(60)] + [None, "a-b,C d"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 4, 4, 7, 9])]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: split.findall((t or "").translate(lower))
    expected = {}
    for d, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for i, item in items:
            target = words(item)
            for a in range(max(1, len(target) - 3)):
                window = target[a:a + 4]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(i))
        expected[d] = (len(own), len(hit), sorted(found))
    rows = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), words=4).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_repeated_passages_are_removed_but_for_the_first(spark):
    shared = [f"shared line {i}" for i in range(12)]
    texts = ["\n".join([f"own {d}", *shared, f"end {d}"]) for d in range(4)] + ["alone", "a\n\n\nb", None]
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["removed_lines"] == 0
    for d in range(1, 4):
        left = rows[d]["text"].split("\n")
        assert len(left) == 14 - rows[d]["removed_lines"] and rows[d]["removed_lines"] >= 6
        assert f"own {d}" in left and f"end {d}" in left
    assert [rows[d]["text"] for d in (4, 5, 6)] == ["alone", "a\n\n\nb", None]


def test_most_repeated_lines_go_and_one_copy_of_each_stays(spark):
    rng = random.Random(9)
    passages = [[f"passage {p} line {i}" for i in range(rng.randrange(3, 9))] for p in range(12)]
    texts = []
    for d in range(80):
        own = [f"own {d} {i}" for i in range(6)]
        at = rng.randrange(7)
        texts.append([*own[:at], *rng.choice(passages), *own[at:]])
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(documents(spark, map("\n".join, texts))).collect()}
    left = {d: row["text"].split("\n") for d, row in rows.items()}
    assert {line for text in texts for line in text} == {line for text in left.values() for line in text}
    assert all([t for t in texts[d] if t.startswith("own")] == [t for t in left[d] if t.startswith("own")] for d in left)
    assert all(len(texts[d]) - len(left[d]) == rows[d]["removed_lines"] for d in left)
    repeated = sum(t.startswith("passage") for text in texts for t in text) - sum(map(len, passages))
    assert sum(row["removed_lines"] for row in rows.values()) >= 0.8 * repeated


@pytest.mark.parametrize("lines", [2, 3, 4])
def test_short_passages_in_two_texts_go_whole(spark, lines):
    passages = [[f"passage {p} line {i}" for i in range(lines)] for p in range(30)]
    texts = [[f"before {d} {p}", *passage, f"after {d} {p}"] for d in range(2) for p, passage in enumerate(passages)]
    rows = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.remove_repeated_passages(documents(spark, map("\n".join, texts))).collect()}
    assert [rows[d] for d in range(30)] == texts[:30]
    assert [rows[30 + p] for p in range(30)] == [[f"before 1 {p}", f"after 1 {p}"] for p in range(30)]


def test_only_whole_chunks_that_occur_elsewhere_are_removed(spark):
    rng = random.Random(4)
    lines = ["", "first words of it", "second words of it", "third words of it", "ä bc de fg", *[f"some line of text {i}" for i in range(12)]]
    texts = [[rng.choice(lines) for _ in range(rng.randrange(1, 12))] for _ in range(80)]
    rows = line_dedup.remove_repeated_passages(documents(spark, map("\n".join, texts))).orderBy("doc_id").collect()
    left = [r["text"].split("\n") if r["removed_lines"] < len(t) else [] for r, t in zip(rows, texts)]
    assert sum(r["removed_lines"] for r in rows) > 10
    pairs = lambda texts: {pair for text in texts for pair in itertools.pairwise(text)}
    assert {line for text in texts for line in text} == {line for text in left for line in text}
    for row, text, rest in zip(rows, texts, left):
        assert len(text) - len(rest) == row["removed_lines"]
        others = collections.Counter(pair for other in texts for pair in itertools.pairwise(other))
        # A line can only go if a pair with it occurs more than once.
        gone = collections.Counter(text) - collections.Counter(rest)
        assert all(any(others[p] > 1 for p in pairs([text]) if line in p) for line in gone)


def test_code_overlaps_and_blank_lines_stay(spark):
    code = ["int a() {\n  if (x) {\n    y();\n  }\n}", "int b() {\n  for (;;) {\n    z();\n  }\n}\n", "int c() {\n  while (q) {\n    w();\n  }\n}"]
    one, two, three = ("one line with words", "two lines with words", "three lines with words")
    overlaps = [f"{one}\n{two}", f"{two}\n{three}", f"{one}\n{two}\n{three}"]
    gaps = ["a first paragraph\n\n\na second one\n\n\na third one\n\n\nand a last one"]
    texts = code + overlaps + gaps
    rows = line_dedup.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts


def test_secret_spans_count_code_points_and_skip_words(spark):
    text = "é token: 'abcdefghijkl' password=short 😀 AKIA" + "Z" * 14 + " " + "0af" * 8 + " thequickbrownfoxjumpsoverthelazydog q8Zr2LmX0vTn5KsY7bWd"
    row = secrets.find_secrets(documents(spark, [text])).first()
    found = {(secrets.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in row["spans"]}
    assert found == {("assign", "token: 'abcdefghijkl"), ("access", "AKIA" + "Z" * 14), ("hex", "0af" * 8),
                     ("entropy", "q8Zr2LmX0vTn5KsY7bWd")}


def test_random_keys_are_found_without_digits_and_beside_labels(spark):
    # All keys here are made up for the test.
    key = "q8Zr2LmX0vTn5KsY7bWd"
    secret = ["qGZrKLmXJvTnPKsYHbWd", f"example_key={key}", f"2024-05-01_{key}", f"docs/example/{key}", f"12345678_{key}"]
    plain = ["getElementsByClassNameFromDocument", "thequickbrownfoxjumpsoverthelazydog", "MAXIMUM_NUMBER_OF_CONNECTIONS", "-" * 40,
             "2024-05-01T12-34-56-789012345Z", "2024-05-01-notes-about-the-garden", "k7RqLmX0vTn5/KsY7bWdEXAMPLEKEY",
             "123e4567-e89b-12d3-a456-426614174000", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]
    rows = secrets.find_secrets(documents(spark, secret + plain)).orderBy("doc_id").collect()
    entropy = secrets.KINDS.index("entropy")
    found = [[(s["start"], s["end"]) for s in r["spans"] if s["kind"] == entropy] for r in rows]
    assert found == [[(0, len(t))] for t in secret] + [[] for _ in plain]


def test_sliding_entropy_equals_its_definition(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef0123", k=k)) for k in (5, 20, 21, 60)]

    def entropy(window):
        return -sum(window.count(c) / len(window) * math.log2(window.count(c) / len(window)) for c in set(window))

    rows = documents(spark, texts).select(secrets.highest_entropy(F.col("text"))).collect()
    expected = [max((entropy(t[i:i + 20]) for i in range(len(t) - 19)), default=0) for t in texts]
    assert [r[0] for r in rows] == pytest.approx(expected)


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choices("abcdefé ", k=n))
    passages = [noise(k) for k in (150, 199, 200, 201, 230, 300, 450, 900)]
    texts = [noise(rng.randrange(300)) + rng.choice(passages) + noise(rng.randrange(200)) + rng.choice(passages)[rng.randrange(50):]
             for _ in range(40)] + [None, "", "a" * 1000, "ab" * 300, passages[5], passages[5], passages[7][10:400]]
    texts += ["".join(c if rng.random() > 0.004 else "Z" for c in text) for text in texts[:20]]
    data = [(t or "").encode() for t in texts]
    starts = collections.Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for row in suffix_dedup.remove_repeated_strings(documents(spark, texts)).collect():
        own = data[row["doc_id"]]
        gone = bytearray(len(own))
        for i in range(len(own) - 199):
            if starts[own[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(own), sum(gone), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_spans"] == len(bytes(gone).replace(b"\0", b" ").split())


def test_merged_runs_are_in_order_with_their_common_prefixes():
    rng = random.Random(8)
    runs = [sorted("".join(rng.choices("ab", k=rng.randrange(1, 9))).encode() for _ in range(rng.randrange(1, 30))) for _ in range(5)]
    before, merged = b"", []
    for run, place, shared in suffix_dedup.merge_runs([suffix_dedup.front_code(r) for r in runs]):
        assert shared == suffix_dedup.common_prefix(before, before := runs[run][place], 0)
        merged.append(before)
    assert merged == sorted(s for r in runs for s in r)


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = sentence(rng, "en", 120).split()
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 60, 6)] + [sentence(rng, "fr", 9) for _ in range(20)] + ["", None]

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = sorted(simhash.group_near_duplicates(documents(spark, texts), 4, 4).collect())
    assert [(r["fingerprint"] % 2**64, r["component_id"]) for r in rows] == list(zip(prints, group))


@pytest.mark.parametrize("agreeing", [2, 3, 5])
def test_every_grid_finds_the_same_near_pairs(spark, monkeypatch, agreeing):
    monkeypatch.setattr(simhash, "agreeing_blocks", lambda fingerprints, distance: agreeing)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for base in sorted(prints):
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), flips)) for flips in range(1, 7)}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    assert {(r["u"], r["v"]) for r in found.collect()} == expected


def test_grid_gets_finer_as_fingerprints_grow():
    cells = [simhash.agreeing_blocks(10**n, 4) for n in range(12)]
    assert cells == sorted(cells) and cells[0] == 2 and cells[-1] > 4


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("pairs", [1, 5000, 4_000_000])
def test_matches_of_many_queries_at_a_time_equal_brute_force(monkeypatch, pairs):
    monkeypatch.setattr(neighbours, "BLOCK_PAIRS", pairs)
    random = np.random.default_rng(3)
    rows = random.normal(size=(1500, 12))
    rows[200:600] = rows[0]
    ids = random.permutation(5000)[:1500]
    found = neighbours.best_matches(rows[:300], ids[:300], rows, ids, 4)
    unit = rows / np.sqrt((rows * rows).sum(axis=1))[:, None]
    cosines = np.round(unit[:300] @ unit.T, 12)
    expected = []
    for query in range(300):
        order = [row for row in np.lexsort((ids, -cosines[query])) if row != query][:4]
        expected += [(ids[query], ids[row]) for row in order]
    assert list(zip(found["query_id"], found["vec_id"])) == expected


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 24)).round(3)
    vectors[5] = vectors[6] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id < 20 OR vec_id >= 900"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(20):
        scores = unit @ unit[query]
        scores[query] = -2
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 90 and not [r for r in found if r["query_id"] >= 900]
    assert [r["vec_id"] for r in sorted(found) if r["query_id"] == 0][:2] == [5, 6]


def test_buckets_scored_in_blocks_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(300)], "vec_id long, embedding array<double>")
    whole = neighbours.nearest_neighbours(table, table, 3).collect()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    assert sorted(neighbours.nearest_neighbours(table, table, 3).collect()) == sorted(whole)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i == j) for j in range(8)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(table, table, 5).count() == 12


def test_token_ids_and_decoded_text_equal_the_library(spark):
    texts = ["", None, "It's 12 cats!", "a<|endoftext|>b", "İstanbul ΣΑΣ", "é \x1c x", "日本 語", "qzjx" * 900, "½²ª don'T"]
    library = Tokenizer.from_str(bpe.read_definition())
    for row in bpe.encode_texts(documents(spark, texts), bpe.read_definition()).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_random_unicode_gets_the_ids_of_the_library(spark):
    rng = random.Random(10)
    texts = [f"ab{chr(c)}cd {chr(c)}" for c in range(1, 0x250)]
    pick = lambda: chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x250, 0x3000), rng.randrange(0xE000, 0x11000), rng.randrange(32, 127)]))
    texts += ["".join(pick() for _ in range(rng.randrange(30))) for _ in range(1500)]
    library = Tokenizer.from_str(bpe.read_definition())
    for row in bpe.encode_texts(documents(spark, texts), bpe.read_definition()).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, ascii(texts[row["doc_id"]])


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang, 15), lang) for i, lang in enumerate(["en", "fr"] * 60)] + [(900, "123 !", None), (901, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.fit_languages(docs.where("doc_id % 3 != 0"))
    for context in (b"the", b"wha", b"q\xc3\xa9", b"\xff\0 ", b"  t"):
        runs = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.allclose(trees.shares(runs).sum(axis=0), 1) and (trees.shares(runs) > 0).all()
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, trees).collect()}
    assert all(found[i] == lang for i, _, lang in rows[:120]) and found[900] == found[901] == "und"


def byte_counts(lang, text):
    data = b"   " + text.encode()
    return [(lang, int.from_bytes(data[i:i + 4]), 1) for i in range(len(data) - 3)]


def test_code_lengths_are_those_of_single_bytes():
    trees = language_id.build_trees(byte_counts("en", "the cat sat on the mat") + byte_counts("fr", "le chat est l\u00e0"))
    texts = ["The cat", None, "", "x", "The cat", "ch\u00e2t " * 50, "\0\uffff", "the"]
    lengths = trees.lengths(TextBlock(pa.array(texts)))
    for text, found in zip(texts, lengths):
        runs = np.array([run for _, run, _ in byte_counts("", (text or "").lower())], np.int64)
        assert np.allclose(found, -np.log2(trees.shares(runs)).sum(axis=0))
    assert trees.lengths(TextBlock(pa.array([None, ""], pa.string()))).tolist() == [[0, 0], [0, 0]]


def test_distinct_runs_are_found_without_sorting_copies_of_the_text():
    trees = language_id.build_trees(byte_counts("en", "the cat sat on the mat"))
    block = TextBlock(pa.array(["The cat sat on the mat, 12 times or more. "] * 5000))
    tracemalloc.start()
    trees.lengths(block)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 45 * len(block.data)


def labelled(rng, mark):
    """Every other text has the mark after every fifth word, and label 1."""
    texts = [(f" {mark} " if i % 2 else " ").join(sentence(rng, "en", 5) for _ in range(8)) for i in range(240)]
    return texts, [(i, i % 2) for i in range(240)]


def test_samples_stay_bounded_when_keys_repeat(spark):
    docs = documents(spark, ["a", "b", None, "d", "e"]).union(documents(spark, ["z"] * 2)).union(documents(spark, ["a"]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)] * 3 + [(None, 1), (3, None)], "doc_id long, label int")
    found = samples.labelled_sample(docs, labels, "label", 2).collect()
    assert collections.Counter(r["label"] for r in found) == {0: 2, 1: 2}
    assert len({r["key"] for r in found}) == 4 and all(r["label"] == r["key"] % 2 for r in found)


@pytest.mark.parametrize("operator", [(quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_classifiers_predict_held_out_labels(spark, operator):
    fit, score = operator
    texts, labels = labelled(random.Random(6), "blockhead you")
    docs = documents(spark, texts)
    model = fit(docs, spark.createDataFrame([r for r in labels if r[0] % 3], "doc_id long, label int"), "label")
    held = score(docs.where("doc_id % 3 = 0"), model).collect()
    right = sum((r["score"] >= 0.3) == bool(r["doc_id"] % 2) for r in held)
    assert right >= 0.9 * len(held)


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.read.parquet(f"{tables}/documents.parquet")
    after = corpus_pipeline.run(spark, tables)
    assert set(before.columns) < set(after.columns) and 0 < after.count() < before.count()
    assert after.groupBy("doc_id").count().where("count > 1").count() == 0
