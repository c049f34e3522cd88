"""Near duplicates, repeated passages and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from navpanel.llm import jaccard, passages
from navpanel.llm.components import components
from navpanel.llm.jaccard import jaccard_groups, without_near_duplicates
from navpanel.llm.passages import _BestBetween, best_chains, repeated_passages, without_repeated_passages
from navpanel.llm.shared import BATCH, scratch

SCHEMA = "doc_id long, text string, n_shingles string, source_id string"


def _documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts], SCHEMA)


def _words(chance, n, size=400):
    return [f"w{chance.randrange(size)}é" for _ in range(n)]


def _groups(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        size = min(words, len(found))
        sets[i] = {tuple(found[j : j + size]) for j in range(len(found) - size + 1)} if found else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        common, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * either:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    chance = random.Random(words)
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, "É"), (6, "é")]
    shared = _words(chance, 30)
    for group in range(12):
        base = _words(chance, chance.choice([5, 30, 200]))
        for _ in range(chance.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(len(copy))] = f"changed{chance.random()}"
            texts.append((len(texts), " ".join(copy + (shared if group % 3 == 0 else []))))
    found = jaccard_groups(_documents(spark, texts), words, percent).collect()
    assert {tuple(row) for row in found} == _groups(texts, words, percent)
    assert len(found) == len(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(_words(random.Random(1), 60))
    documents = _documents(spark, [(7, text), (3, text), (5, text + " more"), (9, "other"), (4, None)])
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 9}


def test_empty_tables(spark):
    empty = _documents(spark, [(1, "a")]).limit(0)
    assert jaccard_groups(empty).count() == 0
    assert repeated_passages(empty).count() == 0


def _stored_rows(module, monkeypatch):
    """Rows of every intermediate table that the module stores from now on."""
    rows, store = {}, module.stored

    def counted(df, label, **options):
        found = store(df, label, **options)
        rows[label] = found.count()
        return found

    monkeypatch.setattr(module, "stored", counted)
    return rows


def test_shingles_are_kept_only_for_sets_that_may_be_similar(spark, monkeypatch):
    chance = random.Random(5)
    common = _words(chance, 174, 10**6)
    rows = _stored_rows(jaccard, monkeypatch)
    texts = [(i, " ".join(_words(chance, 36, 10**6) + common)) for i in range(6)]
    found = jaccard_groups(_documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i for i in range(6)}
    assert rows["leader-pairs"] > 0 and rows["compared-sets"] == 0


def test_seeds_of_one_text_alone_are_not_stored(spark, monkeypatch):
    chance = random.Random(6)
    rows = _stored_rows(passages, monkeypatch)
    assert repeated_passages(_documents(spark, [(i, " ".join(_words(chance, 300, 10**6))) for i in range(6)])).count() == 0
    assert rows["seeds"] == 0


def test_first_texts_of_a_passage_are_not_looked_up_again(spark, monkeypatch):
    chance = random.Random(7)
    passage = _words(chance, 300, 10**9)
    rows = _stored_rows(passages, monkeypatch)
    texts = [(i, " ".join(_words(chance, 60, 10**9) + passage + _words(chance, 60, 10**9))) for i in (1, 2)]
    assert [(r["doc_id"], r["n_words"]) for r in repeated_passages(_documents(spark, texts)).collect()] == [(2, 300)]
    assert rows["runs-outside-chains"] < 2 * passages.NEAR  # at most those that reach over the passage's ends


def test_workers_get_small_batches_of_long_texts(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH)
    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 10000) text")
    with scratch(spark):
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(BATCH) == before


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_a_chain_moves_forward_in_both_texts():
    here, there = np.array([0, 10, 20, 30, 40]), np.array([100, 110, 5, 130, 140])
    assert best_chains(here, there, 7.0) == [[0, 1, 3, 4]]


def test_a_long_passage_does_not_hide_the_next_one(spark):
    chance = random.Random(5)
    long, short = _words(chance, 500, 10**9), _words(chance, 80, 10**9)
    texts = [(i, " ".join(long + _words(chance, 100, 10**9) + short)) for i in (1, 2)]
    found = repeated_passages(_documents(spark, texts)).orderBy("start").collect()
    assert [(r["doc_id"], r["source_id"], r["n_words"]) for r in found] == [(2, 1, 500), (2, 1, 80)]


def test_a_passage_whose_fragments_stand_in_earlier_texts(spark):
    chance = random.Random(6)
    passage = _words(chance, 60, 10**9)
    around = lambda: _words(chance, 40, 10**9)
    fragments = [(i + 1, " ".join(around() + passage[i * 10 : i * 10 + 20] + around())) for i in range(5)]
    before, after = around(), around()
    documents = _documents(spark, [*fragments, (8, " ".join(around() + passage + around())), (9, " ".join(before + passage + after))])
    found = repeated_passages(documents).collect()
    assert [(r["doc_id"], r["source_id"], r["n_words"]) for r in found] == [(9, 8, 60)]
    kept = {r["doc_id"]: r["text"] for r in without_repeated_passages(documents).collect()}
    assert kept[9].split() == before + after


def test_passages_are_found_and_cut_at_word_ends(spark):
    chance = random.Random(3)
    passage = _words(chance, 70, 10**9)
    fuzzy = passage[:30] + ["andere"] + passage[31:]
    around = lambda: _words(chance, 90, 10**9)
    before, after = around(), around()
    texts = [(1, " ".join(around() + passage + around())), (2, " ".join(before + passage + after)),
             (3, " ".join(around() + fuzzy + around())), (4, " ".join(around())), (5, " ".join(passage)), (6, None), (7, "")]
    documents = _documents(spark, texts)
    found = {r["doc_id"]: r for r in repeated_passages(documents).collect()}
    assert {i: r["source_id"] for i, r in found.items()} == {2: 1, 3: 1, 5: 1}
    assert {i: r["n_words"] for i, r in found.items()} == {2: 70, 3: 70, 5: 70}
    assert texts[1][1].encode()[found[2]["start"] : found[2]["end"]].decode() == " ".join(passage)
    cut = without_repeated_passages(documents)
    assert cut.columns == documents.columns
    kept = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert kept[2].split() == before + after
    assert (kept[1], kept[4], kept[5], kept[6], kept[7]) == (texts[0][1], texts[3][1], "", None, "")


def test_copies_of_long_texts_leave_valid_text(spark):
    chance = random.Random(4)
    long = " ".join("é" * chance.randint(1, 300) for _ in range(3)) + " " + " ".join(_words(chance, 300, 10**9)) + " " + "ü" * 900
    kept = without_repeated_passages(_documents(spark, [(1, long), (2, long)])).collect()
    assert all(r["text"].encode("utf-8") is not None for r in kept)


def test_a_changed_passage_is_found_behind_its_fragments(spark):
    chance = random.Random(8)
    passage, around = _words(chance, 80, 10**9), lambda: _words(chance, 40, 10**9)
    fragments = [(i + 1, " ".join(around() + passage[i * 11 : i * 11 + 14] + around())) for i in range(7)]
    changed = passage[:40] + ["other"] + passage[41:]
    documents = _documents(spark, [*fragments, (8, " ".join(around() + passage + around())), (9, " ".join(around() + changed + around()))])
    assert (9, 8, 80) in {(r["doc_id"], r["source_id"], r["n_words"]) for r in repeated_passages(documents).collect()}


def test_passages_of_very_long_words(spark):
    chance = random.Random(9)
    passage = [f"{chance.random():.17f}"[2:] * 4 for _ in range(70)]
    documents = _documents(spark, [(i, " ".join(_words(chance, 30, 10**9) + passage + _words(chance, 30, 10**9))) for i in (1, 2)])
    assert [(r["doc_id"], r["n_words"]) for r in repeated_passages(documents).collect()] == [(2, 70)]


def test_cutting_keeps_columns_of_any_name(spark):
    text = " ".join(_words(random.Random(2), 60))
    documents = spark.createDataFrame([(i, text, i, "x", "y") for i in (1, 2)], "doc_id int, text string, cuts int, cut_doc string, `a.b` string")
    assert {tuple(r) for r in without_repeated_passages(documents).collect()} == {(1, text, 1, "x", "y"), (2, "", 2, "x", "y")}


def test_best_between_equals_a_search_of_all():
    chance, size = random.Random(3), 37
    tree, items = _BestBetween(size), {}
    for i in range(3000):
        place = chance.randrange(1, size + 1)
        items[place] = _BestBetween.NONE if chance.random() < 0.3 else (chance.random(), i)
        tree.put(place, items[place])
        low, high = chance.randrange(1, size + 1), chance.randrange(size + 1)
        assert tree.best(low, high) == max([v for p, v in items.items() if low <= p <= high], default=_BestBetween.NONE)
