"""Token ids, token totals, benchmark windows and shards against plain versions."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
import weakref
import zlib

import pytest

from navpanel.llm import contamination, sharding, token_counts, tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _odd_texts():
    chance = random.Random(1)
    letters = "abcdefghiklnorstu éèß0129_-'.\n\t\xa0\x85\x1f日😀"
    texts = ["", " ", "a" * 5000, "ab" * 3000, "ha" * 4000 + "the" * 3000, "=-" * 4000, "<|endoftext|>x<|endoftext|>", "½²³ ªº ١٢٣", "日本語テキスト 😀😀"]
    texts += ["".join(chance.choices(letters, k=chance.randint(1, 80))) for _ in range(500)]
    return texts + ["".join(chance.choices(chance.sample("abcdefghinorst", 3), k=3000)) for _ in range(10)]


def test_ids_and_decoded_text_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    texts = _odd_texts()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, ids int")
    digests = {r["doc_id"]: r for r in tokens.encoding_digests(table, tokenizer_file).collect()}
    encoded = {r["doc_id"]: r for r in tokens.encode_texts(table, tokenizer_file).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert encoded[i]["ids"] == ids and encoded[i]["decoded"] == decoded
        assert tuple(digests[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(decoded))


def test_a_tokenizer_leaves_memory_with_its_last_user(tokenizer_file):
    tokenizer = tokens.StreamingBpe(tokens._definition(tokenizer_file))
    assert list(tokenizer.encode("some text"))
    left = weakref.ref(tokenizer)
    gc.disable()
    try:
        del tokenizer
        assert left() is None
    finally:
        gc.enable()


def test_memory_stays_bounded_over_many_different_words(tokenizer_file):
    tokenizer = tokens.StreamingBpe(tokens._definition(tokenizer_file))
    letters = random.Random(5)
    text = " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(150_000))  # made up for the test
    tracemalloc.start()
    try:
        assert b"".join(tokenizer.bytes[i] for ids in tokenizer.encode(text) for i in ids) == text.encode()
        assert tracemalloc.get_traced_memory()[0] < 24e6
    finally:
        tracemalloc.stop()


def test_short_and_long_words_are_cut_alike(tokenizer_file):
    tokenizer, letters = tokens.StreamingBpe(tokens._definition(tokenizer_file)), random.Random(6)
    for _ in range(2000):
        word = "".join(letters.choices("aeinorst éß中1", k=letters.randint(1, 40))).encode()  # made up for the test
        assert tokenizer._merged(word) == tokenizer._tokens(word)


def test_token_totals_for_any_limit(spark):
    lengths = [0, 3, 3, 8, 100, 100, 250]
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).orderBy("n_tokens").collect()
    assert sum(r["documents"] for r in rows) == len(lengths)
    for limit in range(260):
        row = [r for r in rows if r["n_tokens"] <= limit][-1]
        assert row["tokens_kept"] + (limit - row["n_tokens"]) * row["documents_longer"] == sum(min(n, limit) for n in lengths)
    assert rows[-1]["tokens_cut"] == 0 and rows[-1]["quantile"] == 1


def test_hits_equal_those_of_every_window(spark):
    chance = random.Random(5)
    word = lambda: chance.choice(["The", "of", "and", "é", "x1"]) if chance.random() < 0.5 else f"w{chance.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([40, 20, 13, 12, 5, 60])] + [(6, None), (7, "?!"), (1, "again, " * 15)]
    texts = [(0, None), (1, ""), (2, "-- !")]
    for i in range(3, 60):
        text = [word() for _ in range(chance.choice([3, 14, 80, 2500]))]
        part = (chance.choice(items)[1] or "").split()
        at = chance.randrange(len(text))
        texts.append((i, ", ".join(text[:at] + part[: chance.randint(0, 60)] + text[at:])))
    documents = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, items int")
    found = contamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = {}
    for i, text in texts:
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if known := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    ids |= known
        expected[i] = (len(words), len(hit), sorted(ids))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == expected
    assert any(hit for _, hit, _ in expected.values())
    kept = contamination.without_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (n, hit, _) in expected.items() if not hit or 20 * hit < n}


def test_no_benchmark_means_no_hits(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    rows = contamination.contamination(documents, spark.createDataFrame([(1, "")], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["n_words"], r["n_hit"]) for r in rows} == {(1, 3, 0), (2, 0, 0)}


def test_a_new_shard_takes_rows_only_for_itself(spark):
    texts = [None, "", "é", "text"]
    table = spark.createDataFrame([(i, texts[i % 4], "x") for i in [*range(4000), 5, 5]], "doc_id long, text string, shard string")
    rows = sharding.assign_shards(table, [1.0, 1.0, 2.0], added=1.0).collect()
    assert len(rows) == 4002
    for shard, share in enumerate([0.25, 0.25, 0.5]):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 4002 - share) < 0.04
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows) and any(r["grown_shard"] == 3 for r in rows)
    for r in rows:
        data = (texts[r["doc_id"] % 4] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def test_shards_are_written_as_folders(spark, tmp_path):
    table = spark.createDataFrame([(i, "t") for i in range(50)], "doc_id long, text string")
    sharding.write_shards(table, [1.0, 1.0], str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50
