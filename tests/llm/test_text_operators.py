"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, disclosure, language, mixing, neighbours, passages, revisits, simhash, toxicity, word_classes
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text import Words

DOCS = "doc_id long, text string, key string, id string"
WORDS = [a + b for a in "ba ke li mo nu ra se ti vo du".split() for b in "ra lo mi ne su ta po ki ve do".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Rows with columns named like the operators' own; odd rows are made up: null, empty, blank and repeated."""
    rows = [(i, t, "k", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "", "k", "x"), (902, " \n", "k", "x"), (None, texts[0] if texts else "a", "k", "x")], DOCS)


def test_components_follow_chains_and_ignore_nulls(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 20)] + [(50, 40), (60, 60), (None, 3)], "a long, b long")
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 21)}, 40: 40, 50: 40, 60: 60}


def test_simhash_groups_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base, base + " extra", base.upper(), *(prose(k, 60) for k in range(2, 12)), "two words", "two  words"]
    docs = frame(spark, texts)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()

    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    group = {d: d for d in prints if d is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_near_pairs_loses_no_pair(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_toxic_words_are_found_on_held_out_texts(spark):
    # Made-up toxic vocabulary: two words and one family with a common beginning.
    bad = lambda k: random.Random(k).choice(["zzgrim", "xxfoul", "qvexo" + WORDS[k % 100]])
    texts = [prose(k, 60) + (f" {bad(k)} " + prose(k + 1000, 5) if k % 4 == 0 else "") for k in range(400)]
    labels = np.array([int(k % 4 == 0) for k in range(400)])
    chain = toxicity.train(texts[:300], labels[:300])
    scores, spans = toxicity.score_texts(chain, texts[300:])
    assert ((scores >= 0.3) == labels[300:]).mean() > 0.97
    text = texts[300]
    assert [text[a:b] for a, b in spans[0]] == [text.split()[60]]
    odd = frame(spark, texts[:2]).select(toxicity.toxicity(F.col("text"), chain)["score"].alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert toxicity.score_texts(toxicity.train(["a"], np.array([0])), ["a", None, ""])[0].max() < 0.3


def test_forward_backward_equals_enumeration():
    odds, moves = np.array([0.5, 3.0, 0.2, 1.5]), np.array([[0.9, 0.1], [0.4, 0.6]])
    marginal, clean, _ = toxicity.forward_backward(odds, np.array([0, 4]), moves)
    weight = np.zeros((2,) * 4)
    for path in np.ndindex(2, 2, 2, 2):
        w, before = 1.0, 0
        for x, o in zip(path, odds):
            w, before = w * moves[before, x] * (o if x else 1), x
        weight[path] = w
    total = weight.sum()
    assert np.allclose(marginal, [weight.take(1, axis=k).sum() / total for k in range(4)])
    assert np.isclose(clean[0], math.log(weight[0, 0, 0, 0] / total))


def test_languages_of_mixed_text(spark):
    # Three made-up languages with their own syllables.
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["xu", "qe", "zy"], "cc": ["ж", "до", "ри"]}
    say = lambda lang, k, n=40: " ".join("".join(random.Random(f"{lang}{k}{j}").choices(parts[lang], k=3)) for j in range(n))
    rows = [(k, say(lang, k), lang) for k, lang in enumerate(list(parts) * 20)]
    languages = language.fit(spark.createDataFrame([*rows, (None, "a", "aa"), (99, None, "aa"), (98, "a", None)], "doc_id long, text string, lang string"))
    mixed = say("aa", 500, 30) + " " + say("bb", 501, 12)
    names, shares, spans = languages.label([say("cc", 502), mixed, None, "123 !", ""])
    assert names == ["cc", "aa", "und", "und", "und"] and shares[0] == 1.0 and shares[2] == 0.0
    assert [x.split(":")[0] for x in spans[1].split(",")] == ["aa", "bb"]


def test_viterbi_equals_enumeration():
    scores = np.random.default_rng(5).normal(size=(7, 3)) * 2
    best = language.viterbi(scores, np.array([4, 0, 3]), 1.5)
    for a, b in ((0, 4), (4, 7)):
        value = lambda path: sum(scores[a + k, x] for k, x in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))
        assert tuple(best[a:b]) == max(np.ndindex(*(3,) * (b - a)), key=value)


def test_repeated_passage_is_found_wherever_it_stands(spark):
    shared = prose(77, 52)
    texts = [prose(1, 90) + " " + shared + " " + prose(2, 10), shared + " " + prose(3, 70), *(prose(k, 150) for k in range(10, 16))]
    got = passages.repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in got} == {0, 1}
    assert {r.doc_id for r in got if r.keep} == {0}
    assert all(texts[r.doc_id][r.start:r.end] in shared for r in got)
    assert passages.repeated_passages(frame(spark, [])).count() == 0


def test_whole_paragraphs_of_any_length_repeat(spark):
    words = prose(70, 60).split()
    changed = " ".join([*words[:30], "other", *words[31:]])
    inline = prose(71, 19)
    texts = ["Two words", f"{prose(1, 40)}\nTwo words\n{prose(2, 9)}", f"{prose(3, 30)}\n{' '.join(words)}", f"{changed}\n{prose(4, 30)}",
             f"{prose(5, 40)} {inline} {prose(6, 40)}", f"{prose(7, 33)} {inline} {prose(8, 20)}", prose(2, 9)]
    got = passages.repeated_passages(frame(spark, texts)).collect()
    parts = {}
    for r in got:
        parts.setdefault(r.component_id, set()).add((r.doc_id, texts[r.doc_id][r.start:r.end]))
        assert r.n_docs == 2
    for expected in ({(0, "Two words"), (1, "Two words")}, {(2, " ".join(words)), (3, changed)}, {(4, inline), (5, inline)}, {(1, prose(2, 9)), (6, prose(2, 9))}):
        assert expected in parts.values()


def test_benchmark_items_in_documents(spark):
    items = spark.createDataFrame([(0, prose(5, 40)), (1, prose(6, 12)), (2, "Short one"), (3, None), (4, "!")], "item_id long, text string")
    texts = [prose(8, 50) + " " + prose(5, 40).upper() + ", " + prose(9, 50), prose(6, 12), prose(10, 80), "a short one here", prose(5, 20)]
    got = decontaminate.contaminated(frame(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in got.collect() if r.doc_id is not None} == {(0, 0), (1, 1), (3, 2)}
    row = got.filter("doc_id = 0").first()
    assert texts[0][row.start:row.end] == prose(5, 40).upper() and row.similarity == 1.0
    kept = {r.doc_id for r in decontaminate.drop_contaminated(frame(spark, texts), items).collect()}
    assert kept == {2, 4, 900, 901, 902}


def test_hamming_index_finds_all_within_radius():
    config, rng = decontaminate.DecontaminationConfig(), random.Random(4)
    index = decontaminate.ItemIndex(list(range(60)), [prose(k, 30) for k in range(60)], config)
    for p in index.prints:
        q = p
        for b in rng.sample(range(64), 14):
            q ^= 1 << b
        assert set(index.within(q)) == {i for i, x in enumerate(index.prints) if (x ^ q).bit_count() <= config.radius}


def test_identifiers_by_hand():
    # Invented identifiers.
    text = "Mail a.b@c-d.org, or x@y; host 10.0.0.1 not 300.1.1.1; card 4111 1111 1111 1111 or 4111 1111 1111 1112; +44 (20) 7946-0018."
    assert [(k, text[a:b]) for k, a, b in disclosure.find_identifiers(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0018")]


def test_terms_that_give_an_entity_away_are_masked(spark):
    # An invented code name that is only ever used beside one invented address.
    texts = [f"{prose(k, 40)} bluefalcon {WORDS[k]} jo@ex.org {prose(k + 50, 40)}" for k in range(8)] + [prose(k, 90) for k in range(100, 160)]
    clean = disclosure.sanitise(frame(spark, texts))
    assert clean.columns == ["doc_id", "text", "key", "id"] and clean.count() == len(texts) + 4
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert all("[TERM]" in rows[k] and "[EMAIL]" in rows[k] and "bluefalcon" not in rows[k] for k in range(8))
    assert all(rows[k] == texts[k] for k in range(8, len(texts))) and rows[900] is None


def test_revealing_terms_are_masked_far_from_the_entity_and_in_other_texts(spark):
    # An invented name at the top of letters that end with one invented address, and once in a text without it.
    texts = [f"{WORDS[k]} Bluefalcon {prose(k, 80)} jo@ex.org" for k in range(8)] + [f"{prose(99, 20)} bluefalcon {prose(98, 20)}"]
    texts += [prose(k, 90) for k in range(100, 160)]
    rows = {r.doc_id: r.text for r in disclosure.sanitise(frame(spark, texts)).collect()}
    assert all("[TERM]" in rows[k] and "falcon" not in rows[k].lower() for k in range(9))
    assert all(rows[k] == texts[k] for k in range(9, len(texts)))


@pytest.fixture(scope="module")
def vocabulary_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library(spark, vocabulary_path):
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(vocabulary_path), bpe.Vocabulary(vocabulary_path)
    signs = [" ", "  ", "\n", "\x1c", "\x85", "　", "é", "a", "B", "'ll", "9", "½", "漢", "🙂", "<|endoftext|>", "!", "the", "ing"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(3000)] + ["a" * 3000, "thethe" * 300, prose(1, 500)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert array("I", ours.encode(text)).tolist() == ids, repr(text)
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)
    got = {r.doc_id: r for r in bpe.token_digests(frame(spark, texts[:50]), vocabulary_path).collect()}
    assert got[900].n_tokens == 0 and got[7].decoded_sha256 == hashlib.sha256(texts[7].encode()).hexdigest()


def test_language_model_base_and_probability(spark):
    texts = [prose(k, 30) for k in range(40)] + ["New words only"]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in mixing.score_documents(docs, F.col("doc_id") < 30).collect()}
    counts = Counter(w for t in texts[:30] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for k in (0, 35, 40, 900):
        words = [*(texts[k].lower().split() if k < 41 else []), None]
        assert got[k].n_tokens == len(words) and got[k].n_known == sum(w in counts for w in words) and got[k].train_tokens == total
        assert math.isclose(got[k].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), abs_tol=1e-9)
    per_token = lambda k: got[k].score / got[k].n_tokens
    assert all(r.score < 0 for r in got.values()) and per_token(35) > per_token(40)


def test_next_bits_are_a_distribution():
    counts = np.random.default_rng(1).integers(0, 9, (5, 2, 1 << 12)).astype(np.float32)
    mixer = mixing.Mixer(12, counts, np.full((6, 36), 0.2, np.float32))
    for k in (0, 3):
        last = 10 ** mixer.word_scores([b"ab" + bytes([c]) for c in range(256)], np.full(256, k))
        ends = 10 ** mixer.word_scores([b"ab"], np.array([k]))
        assert 0 < last.sum() + ends[0] < 1


def test_mixing_model_beats_word_counts_on_new_texts(spark):
    # Two made-up languages that share no word.
    rng = random.Random(4)
    tongues = [["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(150)] for letters in ("abcdef", "uvwxyz")]
    texts = [" ".join(rng.choices(tongues[k % 2], k=80)) for k in range(300)]
    scores = mixing.score_documents(frame(spark, texts), F.col("doc_id") < 250)
    new = scores.filter("doc_id between 250 and 299").agg(F.sum("score"), F.sum("base_score")).first()
    assert new[0] > new[1]


def test_scores_do_not_depend_on_how_a_large_table_is_split(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(words, k=6))) for k in range(8000)], "doc_id long, text string")
    one, other = ({r.doc_id: r.score for r in mixing.score_documents(docs.repartition(n, "doc_id"), F.col("doc_id") >= 100).filter("doc_id < 200").collect()} for n in (2, 5))
    assert all(math.isclose(one[k], other[k], rel_tol=1e-4) for k in range(200))


def test_words_of_one_language_share_a_class():
    block = np.kron(np.eye(3), np.full((10, 10), 20.0))
    groups = word_classes.group_markers(block, 3).reshape(3, 10)
    assert (groups == groups[:, :1]).all() and len(set(groups[:, 0])) == 3 and groups.min() > 0


def test_class_in_force_is_that_of_the_last_marker_of_the_same_text():
    keys = Words(["red blue"], "plain").hashes()
    order = np.argsort(keys)
    found = word_classes.Tokens(["x red y Blue z", "", "q"], word_classes.WordClasses(keys[order], np.array([1, 2])[order]))
    assert found.classes.tolist() == [0, 0, 1, 1, 2, 2, 0, 0, 0] and found.counts.tolist() == [6, 1, 2]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 8)).astype(np.float32)
    x[100:140] = x[100]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8), (9004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 20, config=neighbours.TreeConfig(leaf_rows=60, block_rows=50)).toPandas()
    wide, hit = x.astype(np.float64), 0
    for q in range(0, 600, 20):
        score = (wide * wide[q]).sum(axis=1)
        score[q] = -np.inf
        want = np.lexsort((np.arange(600), -score))[:20]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert len(mine) == 20 and np.allclose(mine["score"], score[mine["vec_id"]], rtol=1e-12)
        hit += len(set(want) & set(mine["vec_id"]))
    assert hit / 600 >= 0.9
    assert neighbours.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_revisits_by_hand(spark):
    # Invented crawl of one page.
    head = "Content-Type: text/html\r\nETag: {}\r\nDate: {}"
    rows = [(1, "http://A.org:80/p?b=2&a=1#x", 0, "response", head.format('"v1"', "d1"), "one"),
            (2, "https://a.org/p?a=1&b=2", 100_000, "response", head.format('"v2"', "d2"), "two"),
            (3, "http://a.org/p?a=1&b=2", 50, "revisit", head.format('W/"v1"', "d3"), None),
            (4, "http://a.org/p?a=1&b=2", 900_000, "revisit", head.format('"v2"', "d4"), None),
            (5, "http://a.org/p?a=1&b=2", 900_001, "revisit", head.format('"v1"', "d5"), None),
            (6, "http://a.org/p?a=1&b=2", 0, "revisit", head.format('"v1"', "d6"), None), (7, None, None, "revisit", None, None)]
    records = spark.createDataFrame(rows + rows[:1], "record_id long, url string, fetched_at long, kind string, headers string, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("fetched_at", F.timestamp_seconds("fetched_at"))).collect()}
    assert {k: (r.outcome, r.body) for k, r in got.items()} == {3: ("resolved", "one"), 4: ("resolved", "two"), 5: ("changed", None), 6: ("no_response", None), 7: ("no_response", None)}
    assert {h["name"]: h["value"] for h in got[3].headers} == {"content-type": "text/html", "etag": '"v1"', "date": "d3"}


@pytest.mark.parametrize("slice_seconds", [600, 7])
def test_revisits_equal_a_search_of_all_responses(spark, slice_seconds):
    """One busy address, ties in time, records without an id, and repeated rows; all made up."""
    rng, rows = random.Random(5), []
    for k in range(900):
        kind, tag = rng.choice(["response", "revisit", "metadata"]), rng.choice(["u", "v", None])
        head = f"ETag: {tag}" if tag else rng.choice(["Last-Modified: m", "", None])
        rows.append((None if k % 7 == 0 else k, rng.choice(["http://busy.org/"] * 9 + [f"http://a.org/{k % 5}", None]), rng.choice([rng.randrange(400), None, 100]),
                     kind, head, f"body {k}" if kind == "response" else None))
    records = spark.createDataFrame(rows + rows[:40], "record_id long, url string, fetched_at long, kind string, headers string, body string")
    got = revisits.resolve_revisits(records.withColumn("fetched_at", F.timestamp_seconds("fetched_at")), slice_seconds)
    got = Counter((r.record_id, r.url, r.fetched_at and int(r.fetched_at.timestamp()), r.outcome, r.response_id) for r in got.collect() if r.outcome != "resolved" or r.body)
    want, unsure = Counter(), 0
    for doc, url, at, kind, head, _ in set(rows):
        if kind != "revisit":
            continue
        earlier = [r for r in set(rows) if r[3] == "response" and r[1] == url and None not in (url, at, r[2]) and r[2] < at]
        best = max(((r[2], r[0] if r[0] is not None else -1) for r in earlier), default=None)
        last = [r for r in earlier if (r[2], r[0] if r[0] is not None else -1) == best]
        tags = {(h or "").partition(": ")[::2] for h in (r[4] for r in last)}
        if len(tags) > 1:  # several responses without an id at one time: any of them may count
            unsure += 1
            continue
        name, value = (head or "").partition(": ")[::2]
        outcome = "no_response" if not last else "unverified" if not name or (name, ) != tuple(t[0] for t in tags) else "resolved" if (name, value) in tags else "changed"
        want[doc, url, at, outcome, last[0][0] if last else None] += 1
    assert sum(got.values()) == sum(want.values()) + unsure and not want - got


def test_tokens_with_a_round_trip(spark, vocabulary_path):
    docs, file = frame(spark, ["two  words", "é\n🙂"]), bpe.ship_vocabulary(spark, vocabulary_path)
    rows = docs.select("text", bpe.tokenised(docs.text, file).alias("t")).select("text", "t.*")
    for row in rows.withColumn("back", bpe.decoded(rows.ids, file)).collect():
        assert row.round_trip and row.n_tokens == len(row.ids) and row.back == (row.text or "")


def test_near_copies_keep_different_texts_under_one_id(spark):
    rows = [(1, prose(1, 80)), (1, prose(2, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_masking_keeps_columns_of_any_name(spark):
    rows = [(1, "mail ann@example.org now", "a", 3, "b"), (2, None, None, None, None), (2, None, None, None, None)]  # the address is made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _size int, _spans string")
    assert sorted(map(tuple, disclosure.sanitise(docs).collect())) == [(1, "mail [EMAIL] now", "a", 3, "b"), *rows[1:]]
