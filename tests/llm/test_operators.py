"""Text and vector operators against plain versions, on small invented rows with odd ones among them."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import (
    fingerprints,
    importance,
    language,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    pitman_yor,
    sharding,
    top_k,
)
from tickwise.llm.components import components
from tickwise.llm.prefix_tree import connect
from tickwise.llm.words import word_slices

SCHEMA = "doc_id long, text string, lang string, source string, position string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the cat of that house was here and there with them"
GERMAN = "der hund und das haus war hier auch nicht mit ihnen"


def _documents():
    """Random sentences (made up), copies, near copies, and odd texts."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = [rng.choice((GERMAN if i % 3 == 0 else ENGLISH).split()) + rng.choice(["", "s", "t"]) for _ in range(rng.randint(1, 90))]
        rows.append((i, " ".join(words), "de" if i % 3 == 0 else "en", f"s{i % 4}", "x"))
    for i in range(60, 80):
        words = rows[i % 7][1].split()
        if i % 2 and len(words) > 40:
            words[3] = "Changed"
        rows.append((i, " ".join(words), None, "s0", None))
    rows += [(80, None, None, None, None), (81, "", "en", "s1", "x"), (82, " \n\t", "en", "s1", "x"), (83, "123 456!", "en", "s1", "x")]
    rows += [(None, "no key here", "en", "s2", "x"), rows[5], (84, "long " * 30_000, "en", "s0", "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _linked(texts, width, percent):
    """Group number per text by comparing all pairs."""
    sets = []
    for text in texts:
        w = _words(text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_word_hashes_do_not_depend_on_place():
    texts = ["Aa b\x0bc", None, "x aa", "é b c", ""]
    found = {}
    for first, hashes, counts in word_slices(pa.array(texts)):
        at = 0
        for row, n in enumerate(counts, first):
            assert n == len(_words(texts[row]))
            for word, value in zip(_words(texts[row]), hashes[at : at + n], strict=True):
                assert found.setdefault(word, value) == value
            at += n
    assert len(set(found.values())) == len(found)


def test_ngram_join_equals_all_pairs(spark, docs, empty):
    rows = _documents()
    for width, percent in ((4, 85), (5, 80)):
        sets, group = _linked([r[1] for r in rows], width, percent)
        smallest = {}
        for r, g in zip(rows, group, strict=True):
            if r[0] is not None:
                smallest[g] = min(r[0], smallest.get(g, r[0]))
        expected = Counter((r[0], len(s), smallest.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
        assert Counter(map(tuple, ngram_join.link_documents(docs, width, percent).collect())) == expected
    assert ngram_join.link_documents(empty).count() == 0
    blank = ngram_join.link_documents(docs.where("doc_id between 80 and 82"))
    assert sorted(map(tuple, blank.collect())) == [(80, 0, 80), (81, 0, 81), (82, 0, 82)]


def test_ngram_join_finds_long_texts_whose_part_is_small(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 0.02)
    rng = random.Random(8)
    texts = [[str(rng.randrange(10**6)) for _ in range(200)] for _ in range(30)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(i + 30, " ".join([*words[:-20], "other"])) for i, words in enumerate(texts)]
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 30 for i in range(60)}


def test_prefix_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    for _ in range(40):
        sets = []
        for _ in range(4):
            base = rng.integers(0, 60, rng.integers(1, 30))
            for _ in range(3):
                changed = base.copy()
                changed[: rng.integers(0, len(base) // 4 + 1)] = rng.integers(0, 90)
                sets.append(np.unique(changed).astype(np.uint64))
        texts = [" ".join(map(str, s)) for s in sets]
        group = list(range(len(sets)))
        for a, b in connect(sets, 80):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        assert group == _linked(texts, 1, 80)[1]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == len(_documents())
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert max(size.values()) == largest  # the one long text fills a shard
    rest = sorted(size.values())[:-1]
    assert len(rest) == 4 and rest[-1] - rest[0] < 1500
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in size)
    assert len({(r.text_crc32, r.size, r.shard) for r in rows}) == len({(r.text_crc32, r.size) for r in rows})
    assert sharding.shard_documents(empty, 5).count() == 0


def test_widespread_lines_go_and_one_text_keeps_them(spark, empty):
    rows = [(i, f"own line {i}\nShared menu \nmore {i}", None, f"s{i % 12}", "x") for i in range(24)]
    rows += [(30 + i, f"only few\nrest {i}", None, f"s{i}", "x") for i in range(4)] + [(40, None, None, "s1", "x")]
    found = {r.doc_id: r for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 10).collect()}
    kept = [i for i in range(24) if "Shared menu" in found[i].text]
    assert len(kept) == 1
    assert all(found[i].text == f"own line {i}\nmore {i}" for i in range(24) if i not in kept)
    assert all(found[r[0]].text == r[1] and found[r[0]].lines_removed == 0 for r in rows[24:])
    assert line_dedup.remove_widespread_lines(empty, 10).count() == 0


def test_lines_of_one_copied_document_stay(spark):
    rng = random.Random(4)
    lines = [" ".join(str(rng.randrange(10**6)) for _ in range(12)) for _ in range(10)]
    rows = []
    for i in range(60):  # made-up copies with one word changed in each of three lines
        copy = list(lines)
        for at in rng.sample(range(10), 3):
            words = copy[at].split()
            words[rng.randrange(12)] = f"edit{i}"
            copy[at] = " ".join(words)
        rows.append((i, "\n".join([*copy, "Read more of this here"]), None, f"s{i % 20}", "x"))
    other = [" ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(40)]
    rows += [(100 + i, f"{line}\nRead more of this here", None, f"s{i % 20}", "x") for i, line in enumerate(other)]
    found = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 10).collect()}
    assert sum("Read more" in text for text in found.values()) == 1
    assert all(found[r[0]].removesuffix("\nRead more of this here") == r[1].removesuffix("\nRead more of this here") for r in rows)


@pytest.mark.parametrize("own_lines", [3, 6, 12])
def test_menus_go_from_pages_that_are_mostly_menu(spark, own_lines):
    rng = random.Random(own_lines)  # made-up pages
    menu = ["Home and garden", "News of the day", "About our company", "How to reach us", "Terms of use here", "Sign up for letters", "Jobs and careers now", "Help for new users"]
    rows, own = [], {}
    for i in range(120):
        own[i] = [" ".join(str(rng.randrange(10**6)) for _ in range(4)) for _ in range(own_lines)]
        rows.append((i, "\n".join([*menu[:4], *own[i], *menu[4:]]), None, f"s{i % 40}", "x"))
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 10).collect()}
    assert all(sum(line in text for text in found.values()) == 1 for line in menu)
    assert all(set(own[i]) <= set(text) for i, text in found.items())


def test_common_short_sentences_stay(spark):
    rows = []
    for i in range(6000):
        lines = [f"Page {i} tells about subject {i * 7}", f"It ends with remark {i * 11}"]
        if i // 12 % 125 == 0:
            lines.insert(1, "And.")
        if i // 12 % 10 == 0:
            lines.append("All rights reserved.")
        rows.append((i, "\n".join(lines), None, f"s{i % 12}", "x"))
    found = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 10).collect()}
    assert sum("All rights reserved." in text for text in found.values()) == 1
    assert all(("\nAnd.\n" in found[r[0]]) == ("\nAnd.\n" in r[1]) for r in rows)


def test_fingerprints_tell_edits_from_other_texts(spark, docs, empty):
    rows = fingerprints.edit_likeness(docs).collect()
    assert len(rows) == len(_documents())
    by_text = {}
    texts = {r[0]: r[1] for r in _documents()}
    for r in rows:
        assert r.n_chars == len(texts[r.doc_id] or "") and 0 <= r.near_edited <= 1
        assert by_text.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
    assert fingerprints.edit_likeness(empty).count() == 0


@pytest.mark.parametrize("run", [1, 3, 4096])
def test_edited_texts_take_the_next_documents_beginning(spark, monkeypatch, run):
    monkeypatch.setattr(fingerprints, "_BUCKET_ROWS", run)
    ids = [-(2**63), 2**63 - 1, *range(8), None]
    rows = [(i, None if i == 5 else f"tale {n} " + "é ß word " * n) for n, i in enumerate(ids)]
    found = {r.doc_id: r for r in fingerprints.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = {i: text or "" for i, text in rows}
    order = sorted(ids[:-1], reverse=True) + [None]
    assert len(found) == len(rows)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        part = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - part] + texts[after][:part]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        prints = int(found[i].fingerprint, 16), int(found[after].fingerprint, 16)
        assert found[i].near_next == 1 - (prints[0] ^ prints[1]).bit_count() / 64


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(40)]
    values = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(k)) for b in base for k in range(5)} | {-5, -6})
    frame = spark.createDataFrame([(v,) for v in [*values, None, values[0]]], "print long")
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    expected = {(a, b, bits(a, b)) for a in values for b in values if a < b and bits(a, b) <= 3}
    assert set(map(tuple, fingerprints.within_radius(frame, 3).collect())) == expected


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(300)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()] + [(900, None), (901, [None] * 6), (902, [math.nan] * 6)]
    scaled = top_k.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1.0)
    found = {}
    for r in top_k.top_k(scaled, F.col("vec_id") % 20 == 0, 7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = [(i, sum(a * b for a, b in zip(vectors[q], v, strict=True))) for i, v in vectors.items() if i != q]
        assert found.pop(q) == sorted(scores, key=lambda x: (-x[1], x[0]))[:7]
    assert not found


def test_packing_places_every_token_once(docs, empty):
    costs = {64: 64.0, 256: 260.0}
    sizes = packing.token_counts(docs)
    total = Counter()
    used = {}
    for r in packing.pack_sequences(sizes, costs).collect():
        total[r.doc_id] += r.n_tokens
        used.setdefault((r.pack_group, r.bin, r.bin_length), []).append((r.bin_offset, r.n_tokens))
    expected = Counter()
    for r in _documents():
        expected[r[0]] += len(_words(r[1])) + 1
    assert total == expected
    for (_, _, length), pieces in used.items():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= length
    assert packing.pack_sequences(packing.token_counts(empty)).count() == 0


def test_packed_groups_follow_the_mixed_stream(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 640)
    weights = {"large": 1.0, "small": 1.0}
    monkeypatch.setattr(mixing.mix_sources, "__defaults__", (weights, *mixing.mix_sources.__defaults__[1:]))
    rows = [(i, "a few words", "en", "small" if i % 10 == 0 else "large", "x") for i in range(12_800)]
    stream = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    stream.write.parquet(str(tmp_path / "stream"))
    found = corpus_pipeline.packed(spark, spark.read.parquet(str(tmp_path / "stream")), "").collect()
    groups = Counter(r.pack_group for r in found)
    assert groups == dict.fromkeys(range(20), 640)
    small = Counter(r.pack_group for r in found if r.doc_id % 10 == 0)
    assert all(abs(small[group] - 320) <= 64 for group in range(4)) and not any(small[group] for group in range(5, 20))


@pytest.mark.parametrize(
    "blocks,weights",
    [
        ({"a": 340_000, "b": 680_000}, {"a": 1.0, "b": 2.0}),
        ({"rare": 2, "rest": 1_000_000}, {"rare": 1e-6, "rest": 1.0}),
        ({f"s{i}": 1 + i % 90 for i in range(10_000)}, {f"s{i}": 1 / (1 + i % 37) for i in range(10_000)}),
        ({"a": 1}, {"a": 3.0}),
        ({}, {}),
    ],
)
def test_schedule_stays_within_a_block_of_the_weights(blocks, weights):
    slots = mixing.schedule(blocks, weights)
    assert sorted(itertools.chain(*slots.values())) == list(range(sum(blocks.values())))
    until = min((own[-1] for own in slots.values()), default=0)  # then a source is dry and the others speed up
    for source, own in slots.items():
        own = own[own < until]
        due = weights[source] / sum(weights.values())
        done = np.arange(len(own))
        assert (abs(done - own * due) < 1).all() and (abs(done + 1 - (own + 1) * due) < 1).all()


def test_mixing_keeps_every_row(docs, empty):
    rows = mixing.mix_sources(docs, {"s0": 2.0, "s1": 1.0}).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in _documents())
    assert len({r.position for r in rows}) == len(rows)
    assert mixing.mix_sources(empty).count() == 0
    last = mixing.mix_sources(docs, {"s0": 1.0, "s1": 0.0}).where("source = 's1'").agg(F.min("slot")).first()[0]
    assert last == max(r.slot for r in rows)


def test_languages_of_texts_not_learnt_from(docs, empty):
    samples = {"en": ENGLISH * 20, "de": GERMAN * 20}
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, samples).collect()}
    assert all(found[i] == ("de" if i % 3 == 0 else "en") for i in range(60) if len(_documents()[i][1]) > 60)
    assert [found[i] for i in (80, 81, 82, 83)] == ["und"] * 4
    assert language.language_sample(empty) == {} and language.identify_languages(empty, {}).count() == 0


def test_language_with_long_texts_only_is_learnt(spark):
    rows = [(i, ENGLISH, "en", "s", "x") for i in range(5)] + [(9, f"{GERMAN} " * 500, "de", "s", "x")]
    samples = language.language_sample(spark.createDataFrame(rows, SCHEMA))
    assert set(samples) == {"en", "de"} and len(samples["de"]) <= language.SAMPLE_CHARS


def test_importance_sample_prefers_what_is_like_the_target(docs, empty):
    targets = docs.where("lang = 'de'").select("doc_id")
    rows = importance.resample(docs, targets, 0.3).collect()
    weight = {r.doc_id: r.log_weight for r in rows if r.doc_id is not None and r.doc_id < 60}
    mean = lambda ids: sum(weight[i] for i in ids) / len(ids)
    assert mean(range(0, 60, 3)) > mean([i for i in range(60) if i % 3])
    assert sum(r.selected for r in rows) == round(0.3 * sum(r.n_grams > 0 for r in rows))
    assert importance.resample(empty, empty, 0.5).count() == 0


def test_model_counts_are_exact_and_beat_the_baseline(docs, empty):
    rows = _documents()
    learnt = [r[0] is not None and r[0] % 5 != 0 for r in rows]
    tokens = [[*_words(r[1]), None] for r in rows]
    counts = Counter(t for own, keep in zip(tokens, learnt, strict=True) if keep for t in own)
    n, v = sum(counts.values()), len(counts)
    found = pitman_yor.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    expected = Counter(
        (r[0], keep, len(own), sum(t in counts for t in own), n, round(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), 3))
        for r, own, keep in zip(rows, tokens, learnt, strict=True)
    )
    assert Counter((r.doc_id, r.learnt, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert pitman_yor.score_texts(empty, F.lit(True)).count() == 0


def test_chances_in_a_context_add_up_to_one(docs):
    counts = pitman_yor._counts(docs, "text", 3).cache()
    (totals,) = pitman_yor._summed(counts, None)
    seatings = pitman_yor._summed(counts, totals, 3)
    contexts = np.unique(np.concatenate([np.frombuffer(row.context, np.uint16) for row in counts.collect()]))
    sums = np.zeros(pitman_yor.CONTEXTS)
    for row in counts.collect():
        word = np.repeat(np.frombuffer(row.word, np.uint64), np.frombuffer(row.runs, np.uint32))
        context, n = np.frombuffer(row.context, np.uint16), np.frombuffer(row.n, np.int64)
        asked = contexts[:200]  # all words of the bucket in these, learnt there or not
        every = np.repeat(np.unique(word), len(asked))
        p_word, p_context, p_n = pitman_yor._pairs(
            np.concatenate([word, every]), np.concatenate([context, np.tile(asked, len(every) // len(asked))]), np.concatenate([n, 0 * every.astype(np.int64)])
        )
        chance = pitman_yor.chances(p_word, p_context, p_n, totals, seatings, row.bucket)
        sums += np.bincount(p_context, chance, pitman_yor.CONTEXTS)
    share = np.mean([
        (pitman_yor.STRENGTH + t.discount * t.tables) / (pitman_yor.STRENGTH + t.customers) * pitman_yor._unseen(t) for t in seatings
    ], axis=0)
    assert len(contexts) > 50
    np.testing.assert_allclose((sums + share)[contexts[:200]], 1, atol=1e-9)


def test_parts_of_a_frequent_word_score_alike(docs, monkeypatch):
    score = lambda: {(r.doc_id, r.n_tokens): round(r.score, 6) for r in pitman_yor.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    whole = score()
    monkeypatch.setattr(pitman_yor, "GROUP_TOKENS", 50)
    assert score() == whole
