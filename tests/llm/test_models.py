"""Language, toxicity, page texts and nearest neighbours: held-out accuracy and edge cases."""

import random

import numpy as np

from navpanel.llm import html_text, language, neighbours, toxicity


def test_languages_of_unseen_texts(spark):
    chance = random.Random(1)
    syllables = {"aa": ["the", "ing", "er"], "bb": ["der", "ung", "ß"], "cc": ["ção", "os", "lh"]}
    text = lambda lang: " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(chance.randint(2, 30)))
    rows = [(i, text(lang), lang, 0.5) for i, lang in enumerate(list(syllables) * 40)]
    odd = [(900, None, "aa", 0.5), (901, "", None, 0.5), (902, "12 34 !?", "bb", 0.5), (903, text("cc"), None, 0.5)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language.train(table.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in language.predict_languages(table, model).collect()}
    assert len(found) == len(rows) + 4
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "cc"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.predict_languages(table, language.train(table.limit(0))).first()["lang_pred"] == "und"


def test_pieces_of_a_long_text_give_each_ngram_once():
    text = "añb" * 40_000
    whole = np.bincount(np.concatenate(list(language._features(text))), minlength=language.BUCKETS)
    assert whole.sum() == sum(len(text) - n + 1 for n in language.ORDERS)


def test_toxic_words_are_learned_from_marked_documents(spark):
    chance = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ["r", "n", "st", "l"]]
    rows = []
    for i in range(400):
        text = chance.choices(words, k=chance.randint(5, 150))
        toxic = i % 4 == 0
        if toxic:  # made-up insults
            text.insert(chance.randrange(len(text)), chance.choice(["zorkhead", "quibbler", "zorkface"]))
        rows.append((i, " ".join(text), int(toxic), None))
    table = spark.createDataFrame([*rows, (1000, None, 1, None), (1001, "", 0, None)], "doc_id long, text string, toxic int, spans string")
    found = {r["doc_id"]: r for r in toxicity.toxicity(table, toxicity.train(table.where("doc_id < 250"))).collect()}
    assert len(found) == 402 and found[1000]["score"] == found[1001]["score"] == 0
    held_out = [(found[i], text, toxic) for i, text, toxic, _ in rows[250:]]
    assert np.mean([(r["score"] >= 0.7) == bool(toxic) for r, _, toxic in held_out]) > 0.97
    span = next(r["spans"][0] for r, _, toxic in held_out if toxic and r["spans"])
    text = next(text for r, text, toxic in held_out if toxic and r["spans"])
    assert text[span["start"] : span["end"]] in ("zorkhead", "quibbler", "zorkface")
    kept = toxicity.without_toxic(table, toxicity.train(table.where("toxic = 0")))
    assert kept.count() == 402 and kept.columns == table.columns


def test_marginals_equal_the_sum_over_all_taggings():
    from itertools import product

    model = toxicity.ToxicityField(np.random.default_rng(1).normal(size=toxicity.BUCKETS), -0.3, np.array([[0.2, -0.5], [0.1, 0.7]]))
    forms = np.arange(5)[None, :] * 7
    score = model.weights[forms[0]] + model.bias
    padded = np.concatenate((score, [-30.0]))  # what follows a text's last word is clean
    weight = {}
    for tags in product((0, 1), repeat=6):
        weight[tags] = np.exp((padded * tags).sum() + sum(model.steps[a, b] for a, b in zip(tags, tags[1:])))
    expected = [sum(w for tags, w in weight.items() if tags[i]) / sum(weight.values()) for i in range(5)]
    rest = model.marginals(forms, np.arange(5), 1)
    assert np.allclose(rest, expected, atol=0.02)


def test_main_text_of_unseen_layouts(spark):
    chance = random.Random(77)
    examples = [html_text.example_page(chance) for _ in range(200)]
    odd = [None, "", "no markup", "<p>", "<!-- open", "<script>var a = '<p>text</p>'"]
    rows = [(i, "u", page, 1) for i, page in enumerate([page for page, _ in examples] + odd)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in html_text.page_texts(table, html_text.train()).collect()}
    assert np.mean([found[i] == text for i, (_, text) in enumerate(examples)]) > 0.95
    assert len(found) == len(rows) and found[200] == found[201] == ""


def test_blocks_and_character_references():
    page = html_text.parse("<article><p>a&amp;b <b>c<br>d<p>&eacute;\n x</article><footer>z</footer>")
    assert html_text.main_text(page, [tag != "footer" for tag in page.tags]) == "a&b c d\né x"


def test_nearest_neighbours_against_all_pairs(spark):
    random_ = np.random.default_rng(3)
    points = random_.normal(size=(1500, 24))
    points[100:400] = points[100] + 0.01 * random_.normal(size=(300, 24))
    points[7] = points[6]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    rows += [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (2003, [1.0, None] * 12, 1), (2004, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 50):
        cosines = unit @ unit[i]
        cosines[i] = -2
        best = np.lexsort((np.arange(1500), -cosines))[:5]
        assert sorted(found[i]) == [1, 2, 3, 4, 5]
        assert all(abs(score - cosines[other]) < 1e-12 for other, score in found[i].values())
        hits += len(set(best) & {other for other, _ in found[i].values()})
    assert hits >= 0.9 * 150 and set(found) == set(range(0, 1500, 50))
    few = neighbours.nearest_neighbours(table.where("vec_id in (6, 7, 8)"), table.where("vec_id = 6")).orderBy("rank").collect()
    assert [r["vec_id"] for r in few] == [7, 8]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_a_language_of_copies_is_learned(spark):
    """Each language is one made-up text in so many copies that a draw by hash would often miss it."""
    rows = spark.range(4000).selectExpr("concat('l', id % 8) as lang", "repeat(concat(chr(97 + id % 8), 'ord '), 5) as text")
    assert language.train(rows, per_language=1).languages == [f"l{i}" for i in range(8)]
