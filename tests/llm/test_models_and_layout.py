"""Tokens, languages, quality, URLs, shards and quotations on small rows made up for the tests."""

import json
import math
import random
import re
import statistics
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from feedlens.llm import quotations
from feedlens.llm.bpe_tree import TreeEncoder, encode_texts, round_trip
from feedlens.llm.hyperdim_language import learn_prototypes, with_language
from feedlens.llm.jump_shards import shard_rows
from feedlens.llm.quality_compression import fit_quality, with_quality
from feedlens.llm.quotations import link_quotations
from feedlens.llm.url_markov import judge_urls


def small_tokenizer(path):
    """A hand-made tokenizer: letters and a few merges, with the splitter parting at white space."""
    signs = [*"abcdehlortw'.", "\x01"]
    merges = [("h", "e"), ("l", "l"), ("he", "ll"), ("hell", "o"), ("o", "r"), ("a", "b")]
    vocab = {s: i for i, s in enumerate([*signs, *("".join(m) for m in merges)])}
    made = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    made.normalizer = normalizers.Lowercase()
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    made.add_special_tokens(["<end>"])
    made.save(str(path))
    return made


def test_tree_encoding_equals_the_tokenizer(spark, tmp_path):
    path = tmp_path / "small.json"
    plain = small_tokenizer(path)
    rng = random.Random(5)
    parts = ["hello", "world", " ", "\n", "\t", "'ll", ".", "ab", "Hell", "<end>", "é", "\x01"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 9, 200]))) for _ in range(300)]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert list(TreeEncoder(str(path), leaf_chars=16, window_chars=2, memory_words=20).encode_each(texts)) == expected
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id int, text string")
    found = {r["doc_id"]: r["token_ids"] for r in encode_texts(docs, str(path)).collect()}
    assert found == {**dict(enumerate(expected)), 999: []}
    back = {r["doc_id"]: r["decoded"] for r in round_trip(docs, str(path)).collect()}
    assert back[999] is None
    assert json.loads(path.read_text())["decoder"] is None and all(back[i] == " ".join(map(plain.id_to_token, ids)) for i, ids in enumerate(expected))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    speech = {"en": "the and that with have this from they would there".split(), "de": "und der nicht eine ich auch werden schon über für".split()}
    rows = [(i, " ".join(rng.choices(speech[lang], k=30)), lang) for i in range(60) for lang in speech]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    prototypes = learn_prototypes(docs.filter("doc_id < 40"))
    found = with_language(docs.filter("doc_id >= 40"), prototypes).select("lang", "language.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r) for r in with_language(odd, prototypes).select("language.*").collect()} == {("und", 0.0)}
    assert with_language(docs, {}).filter("language.lang_pred != 'und'").isEmpty()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    kinds = {1: "careful study shows results with evidence and clear method".split(), 0: "buy cheap click now free winner offer deal".split()}
    rows = [(2 * i + k, " ".join(rng.choices(kinds[k], k=60)), k) for i in range(150) for k in kinds]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    model = fit_quality(docs, docs.filter("doc_id < 200").select("doc_id", "label"))
    found = with_quality(docs.filter("doc_id >= 200"), model).collect()
    right = sum((r["quality_score"] >= 0.5) == (r["label"] == 1) for r in found)
    assert right >= 0.95 * len(found)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert all(0 <= r["quality_score"] <= 1 for r in with_quality(empty, model).collect())
    assert 0 <= with_quality(docs, fit_quality(docs, docs.limit(0).select("doc_id", "label"))).first()["quality_score"] <= 1


def test_url_rules_and_likeness(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("allow", "www.bad.com/x/"), ("block", "net/")]
    urls = {
        "http://A.com/": "com/",
        "http://bad.com/x/1?q": "bad.com/x/",
        "https://www.bad.com/x/1": "www.bad.com/x/",
        "https://bad.com/y": "com/",
        "x://deep.a.net/q#f": "net/",
        "http://notcom/": None,
        "no scheme": None,
        None: None,
    }
    pages = spark.createDataFrame([*((i, u, "r") for i, u in enumerate(urls)), (0, "http://A.com/", "r")], "page_id int, url string, rule string")
    found = judge_urls(pages, rules).collect()
    assert Counter((r["page_id"], r["rule"]) for r in found) == Counter([*enumerate(urls.values()), (0, "com/")])
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    assert {(r["host"], r["path"]) for r in found if r["page_id"] in (1, 6, 7)} == {("bad.com", "/x/1"), ("", "")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_shards_are_gapless_and_grow_in_place(spark):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else "é" * (i % 7)) for i in range(3000)] + [(5, "again")], "doc_id long, text string")
    found = shard_rows(docs, 6).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 6)
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 500) < 100 for s in slots.values())
    assert 300 < sum(r["grown_shard"] == 6 for r in found) < 560
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] == 3} == {(14, zlib.crc32("ééé".encode()))}
    assert shard_rows(docs.limit(0), 6).count() == 0


def test_quotations_become_threads(spark):
    # A made-up exchange of messages.
    texts = {
        1: "Shall we meet?",
        2: "> Shall we meet?\nYes, at noon.",
        3: "> > Shall we meet?\n> Yes,  at NOON.\nFine.",
        4: "> Fine.\nSee you.",
        5: "> never said\nHello",
        6: None,
        7: "> Shall we meet?\nNo.",
    }
    messages = spark.createDataFrame([(i, "user", t) for i, t in texts.items()], "message_id long, role string, text string")
    found = {r["message_id"]: (r["thread_id"], r["depth"], r["reply_to"], r["text"]) for r in link_quotations(messages).collect()}
    assert found == {
        1: (1, 0, None, "Shall we meet?"),
        2: (1, 1, 1, "Yes, at noon."),
        3: (1, 2, 2, "Fine."),
        4: (1, 3, 3, "See you."),
        5: (5, 0, None, "Hello"),
        6: (6, 0, None, ""),
        7: (1, 1, 1, "No."),
    }
    assert link_quotations(messages.limit(0)).count() == 0


def test_partial_several_and_deeper_quotes_are_linked(spark):
    # A made-up exchange of messages.
    texts = {
        1: "Shall we meet?\nI am free on Monday.\n\nBring the plans\nand the keys.",
        2: "The train is late.\nThanks",
        3: "> I am free on Monday.\nSo am I.",
        4: "> Bring the plans and the keys.\nI will.",
        5: "> Thanks\n\n> Shall we meet?\n> I am free on Monday.\nYes to both.",
        6: "> > The train is late.\n> words that nobody sent\nAgain?",
        7: "> So am I.\nGood.\n> > I am free on Monday.\nNoted.",
    }
    messages = spark.createDataFrame([(i, "user", t) for i, t in texts.items()], "message_id long, role string, text string")
    found = {r["message_id"]: (r["thread_id"], r["depth"], r["reply_to"]) for r in link_quotations(messages).collect()}
    assert found == {1: (1, 0, None), 2: (2, 0, None), 3: (1, 1, 1), 4: (1, 1, 1), 5: (1, 1, 1), 6: (2, 1, 2), 7: (1, 2, 3)}


def test_messages_of_very_many_lines_and_marks(spark):
    # Made up for the test: a message of 100,000 lines, a quote of some of them, a line of marks only.
    lines = [f"line {i} of a long report" for i in range(100_000)]
    quote = "\n".join("> " + line for line in lines[50_000:90_000])
    rows = [(1, "user", "\n".join(lines)), (2, "user", quote + "\nI disagree."), (3, "user", ">" * 50_000 + " deep\nWhat?"), (1 << 60, "user", "> I disagree.\nWhy?")]
    found = {r["message_id"]: (r["reply_to"], r["text"]) for r in link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert found == {1: (None, "\n".join(lines)), 2: (1, "I disagree."), 3: (None, "What?"), 1 << 60: (2, "Why?")}


def test_stretches_hold_equally_many_messages(spark, monkeypatch):
    monkeypatch.setattr(quotations, "STRETCH", 100)
    ids = [*range(1000), 1 << 60]
    messages = spark.createDataFrame([(i,) for i in ids], "message_id long")
    found = messages.select("message_id", quotations.stretch_of(messages).alias("stretch")).orderBy("message_id").collect()
    stretches = [r["stretch"] for r in found]
    assert stretches == sorted(stretches)
    assert max(Counter(stretches).values()) <= 110
    # A quote is found across stretches too.
    rows = [(i, "user", "the first word" if i == 3 else "> the first word\nyes" if i == 1 << 60 else f"note {i}") for i in ids]
    linked = link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).where("reply_to IS NOT NULL").collect()
    assert [(r["message_id"], r["reply_to"]) for r in linked] == [(1 << 60, 3)]


def test_scores_of_urls_equal_a_model_in_plain_python(spark):
    rules = [("allow", "com/"), ("block", "net/")]
    names = ["garden", "harbour", "museum", "weather", "schools"]
    urls = [f"http://{names[i % 5]}.com/story/{names[i // 4]}" for i in range(20)]
    urls += [f"http://win-{names[i % 5]}.net/casino?x={names[i // 4]}" for i in range(20)]
    urls += ["http://other.org/story/5", "http://other.org/casino?x", "http://other.org/" + "story/" * 20_000]

    def grams(url):
        signs = "___" + re.sub(r"[^a-z0/.?-]", "_", re.sub(r"[0-9]+", "0", url.lower()))
        return [signs[i : i + 4] for i in range(len(signs) - 3)]

    counts = [Counter(g for url in urls if end in url for g in grams(url)) for end in (".com/", ".net/")]

    def chance(seen, gram):
        p = 1 / 32
        for length in range(1, 5):
            tail = gram[4 - length :]
            both = sum(n for g, n in seen.items() if g.endswith(tail)), sum(n for g, n in seen.items() if g[4 - length : 3] == tail[:-1])
            p = (both[0] + 2 * p) / (both[1] + 2)
        return p

    ratio = {g: math.log(chance(counts[0], g) / chance(counts[1], g)) for url in urls for g in set(grams(url))}
    means = [statistics.fmean(ratio[g] for g in grams(url)) for url in urls]
    (high, a), (low, b) = [(statistics.fmean(part), statistics.pstdev(part)) for part in (means[:20], means[20:40])]
    bar = (high * b + low * a) / (a + b)
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r["score"] for r in found] == pytest.approx([mean - bar for mean in means], abs=1e-6)
    assert [r["verdict"] for r in found[40:]] == ["allow", "block", "allow"]
