"""Operators on documents against brute force, on rows made up for the test."""

import os
import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from revsense.llm import components, contamination, fingerprints, mixing, near_duplicates, token_files
from revsense.workspace import new_folder


def _docs(seed=1):
    """Prose with exact copies, edited copies, large groups of them, nulls, short and repeated texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    for text in made[:12]:
        for edits in (0, 1, 1, 2, 3):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            made.append(" ".join(words))
    for text in (" ".join(rng.choices(vocabulary, k=n)) for n in (60, 90, 140)):
        for _ in range(50):  # changed at the same few places, often alike
            words = text.split()
            for at in rng.sample(range(5, 55, 9), rng.randint(1, 5)):
                words[at + rng.randrange(2)] = rng.choice(["x", "y"])
            made.append(" ".join(words))
    whole = rng.choices(vocabulary, k=204)  # one word changed, beside extracts that hold every part of it
    made += [" ".join(x) for x in (whole, [*whole[:100], "x", *whole[101:]], whole[:154], whole[-154:])]
    made += [None, "", " \n", "W1 w2", "w1 W2", "w1", "a a a a a a a a"]
    return list(enumerate(made))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component long")


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_brute_force(spark, percent):
    rows = _docs()
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    found = near_duplicates.components(_frame(spark, rows), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates.components(_frame(spark, rows).limit(0)).count() == 0


def test_sketches_are_asked_for_less_at_lower_similarity():
    assert [near_duplicates.sketch_shared(p) for p in (85, 80)] == [40, 35]


def test_pipeline_drops_copies_at_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(0, " ".join(words)), (1, " ".join([*words[:50], "x", *words[51:70], "y", *words[71:]])), (2, "other text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, _frame(spark, rows), "")  # 90 of 110 shingles are shared
    assert {r["doc_id"] for r in kept.collect()} == {0, 2}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long")
    found = components.connected(spark.range(0, 42), links).collect()
    assert {r["id"]: r["component"] for r in found} == {0: 0, 41: 41} | {i: 1 for i in range(1, 41)}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice(["", "x", "É"]) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([14, 10, 3, 1, 12])] + [(5, None), (6, "--"), (1, "a, b")]
    docs = []
    for i in range(30):
        text = words(rng.randint(0, 40))
        if i % 3 == 0:
            text[2:2] = (items[i % 5][1] or "").upper().replace("É", "É").split()
        docs.append((i, (" " if i % 2 else "") + ", ".join(text)))
    docs += [(30, None), (31, "...")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {(i, tuple(w[j : j + 10])) for i, t in items if (w := find(t)) for j in range(max(1, len(w) - 9))}
    expected = {}
    for i, text in docs:
        w = find(text)
        at = [(k, j, len(p)) for k, p in phrases for j in range(len(w)) if tuple(w[j : j + len(p)]) == p]
        hit = {x for _, j, n in at for x in range(j, j + n)}
        expected[i] = (len(w), len(hit), sorted({str(k) for k, _, _ in at}))
    found = contamination.contaminated(_frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == expected


def test_proximity_matches_allow_words_between(spark):
    docs = _frame(spark, [(1, "red x blue"), (2, "red x x x x x blue"), (3, "red blue")])
    items = spark.createDataFrame([(7, "red blue")], "item_id int, text string")
    assert {r["doc_id"] for r in contamination.near_matches(docs, items, slack=2).collect()} == {1, 3}


def test_proximity_matches_allow_a_word_that_no_document_has(spark):
    docs = _frame(spark, [(1, "see red blue green old"), (2, "red"), (3, "other")])
    items = spark.createDataFrame([(7, "red blue green new"), (8, "red new")], "item_id int, text string")
    assert [tuple(r) for r in contamination.near_matches(docs, items).collect()] == [(7, 1, 1)]


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    one = text(300)
    rows = [(0, one), (1, "moved " * 7 + one), (2, text(300)), (3, None), (4, ""), (5, one), (6, "é"), (7, "a" * 5000)]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(_frame(spark, rows)).collect()}
    assert found[0] == found[5] and found[3] == found[4] == "" and found[6] and found[7]
    pairs = spark.createDataFrame([(found[0], found[i]) for i in (1, 2, 3, 5)], "a string, b string")
    moved, other, none, same = [r[0] for r in pairs.select(fingerprints.likeness(pairs["a"], pairs["b"])).collect()]
    assert moved > 0.8 and other < 0.1 and none == 0 and same == 1


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    docs = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "b", None])) for i in range(600)] + [(600, None, "b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix(frame, weights=(8.0, 1.0, 1.0)).collect()
    assert sorted(map(tuple, mixing.mix(frame, weights=(8.0, 1.0, 1.0)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    assert targets["a"] == 2 * next(r["source_size"] for r in rows if r["source"] == "a")
    for source, target in targets.items():
        taken = sum(r["size"] * r["times"] for r in rows if r["source"] == source)
        assert abs(taken - target) <= 60 and all(0 <= r["times"] <= 2 for r in rows)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", "a   b", " x ", "x\n y", "x \n\n y  ", "tab\t z", "\0 nul", "it's <|endoftext|> no", "naïve été   z", ""]
    rows = [*_docs(), *enumerate(odd, 1000), (1000, "again")]
    folder = new_folder(spark, "test-tokens")
    token_files.write(_frame(spark, rows), folder, path)
    tokenizer, before = Tokenizer.from_file(path), 0
    found = token_files.read(spark, folder).orderBy("start").collect()
    texts = {}
    for i, text in rows:
        texts.setdefault(i, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    assert len(found) == len(rows) and [r["doc_id"] for r in found] == sorted(i for i, _ in rows)
    for r in found:
        assert r["start"] == before and r["tokens"] in texts[r["doc_id"]] and r["n_tokens"] == len(r["tokens"])
        before += r["n_tokens"]
