"""Text operators against brute force, round trips and held-out labels.

All texts are made up for the tests, personal data and keys included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm import (digests, packing, personal_data, quality_model, rules, segmentation, simhash,
                          substrings, toxicity, transcripts)
from martlake.llm.tokens import Encoder, encoder

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _text(seed: int, n: int, words: int = 400) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    passage = _text(1, 70)
    base = _text(2, 300)
    return [(1, None), (2, ""), (3, "one"), (4, base), (5, base), (6, base + " end"), (7, _text(3, 90) + "\n" + passage),
            (8, passage + "\t" + _text(4, 60)), (9, " ".join([_text(5, 20), passage, _text(6, 60), passage])),
            (10, "x" * 50_000), (11, "é 你好 🙂  two  spaces \n\n ▁ \x1c end "), (12, _text(7, 49)), (13, _text(7, 49)),
            (14, _text(8, 3000, 50))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            .withColumns({"spans": F.lit(1), "starts": F.lit("x"), "n_words": F.lit(2.0), "fingerprint": F.lit("y")}))


def test_near_duplicate_groups(docs, rows):
    prints = {i: simhash.text_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert group[5] == 4 and group[2] == 1
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == set(group.values())


def test_anchors_meet_for_all_fingerprints_within_two_bits(spark):
    r = random.Random(5)
    pairs = [(x := r.getrandbits(64), x ^ sum(1 << b for b in r.sample(range(64), k))) for k in (1, 2) for _ in range(300)]
    signed = [[v - (v >> 63 << 64)] for pair in pairs for v in pair]
    found: dict[int, set[int]] = {}
    for row in simhash.to_anchors(spark.createDataFrame(signed, "fingerprint long")).collect():
        found.setdefault(row.fingerprint, set()).add(row.anchor)
    assert all(found[a[0]] & found[b[0]] for a, b in zip(signed[::2], signed[1::2], strict=True))
    assert max(map(len, found.values())) == 32


def test_links_join_exactly_the_fingerprints_within_two_bits(spark):
    r = random.Random(6)
    flips = [c for k in (1, 2) for c in combinations(range(64), k)]
    apart = [c for k in (3, 4) for c in combinations(range(58, 64), k)]
    pairs = [(x := r.getrandbits(64), x ^ sum(1 << b for b in bits)) for bits in flips + apart]
    signed = [frozenset(v - (v >> 63 << 64) for v in pair) for pair in pairs]
    links = simhash.fingerprint_links(spark.createDataFrame([[v] for pair in signed for v in pair], "fingerprint long"))
    assert set(map(frozenset, links.collect())) == set(signed[:len(flips)])


def test_cover_has_every_difference():
    period = substrings.PERIOD
    assert {(a - b) % period for a in substrings.COVER for b in substrings.COVER} == set(range(period))


def test_repeated_passages_are_cut(docs, rows):
    owner: dict[tuple, int] = {}
    want = {}
    for i, text in rows:
        words = (text or "").encode().split()
        runs = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, run in enumerate(runs) if owner.get(run, i) < i for j in range(50)}
        for run in runs:
            owner.setdefault(run, i)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
                   if gone else text)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.cut_repeats(docs).collect()}
    assert got == want
    assert want[5][1] == 300 and want[13][1] == 0 and want[9][1] == 140


def test_personal_data_by_form_and_context(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(4)]
    texts = ["mail a.b@x.org, or b@c.de_d@e.fr now", "at 10.0.0.255 not 10.0.0.256 nor 1.2.3", "+1 (017) 555-7713 and +12",
             "card 4111 1111 1111 1111 not 4111 1111 1111 1112", *(f"access key = {k} end" for k in keys),
             "access key = zz91-x7qq end", "in room 1234567 today", None, "", "1" * 30_000, "a" * 30_000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(0))
    got = {r.doc_id: r for r in personal_data.personal_spans(df).select(
        "doc_id", personal_data.span_text(F.col("spans")).alias("s")).collect()}
    assert got[0].s == "email:5:14,email:19:25,email:25:32"
    assert got[1].s == "ip:3:13" and got[2].s == "phone:0:17" and got[3].s == "card:5:24"
    assert got[8].s == "context:13:22"  # known by its surroundings alone
    assert all(got[i].s == "" for i in range(9, 14))
    masked = {r.doc_id: r.text for r in personal_data.masked(df).collect()}
    assert masked[0] == "mail <email>, or <email><email> now" and masked[8] == "access key = <context> end"
    assert masked[10] is None and masked[11] == "" and masked[12] == texts[12]


def test_token_ids_equal_the_tokenizer():
    r, exact, fast = random.Random(1), Tokenizer.from_file(BPE), encoder(BPE)
    signs = [" ", " ", "  ", "\n", "\t", "a", "Bc", "'s", "é", "1", "²", "\x1c", "\xa0", "!", "<|endoftext|>", "你", "🙂"]
    for _ in range(3000):
        text = "".join(r.choice(signs) for _ in range(r.randint(0, 9)))
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_single_spaces_are_split_without_looking_ahead():
    exact, fast = Tokenizer.from_file(BPE), Encoder(BPE)
    for text, looks_ahead in (("It's a word,\nor two ", False), ("a  b\n\nc \n", True)):
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids
        assert ("merges" in vars(fast)) == looks_ahead


def test_packing_places_every_token_once(docs, rows):
    exact, pieces, sequences = Tokenizer.from_file(BPE), {}, {}
    for r in packing.pack(docs.coalesce(1), BPE, window=128).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        ids = b"".join(r.ids for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode(text or "", add_special_tokens=False).ids + [0]
    sizes = [sum(r.length for r in s) for s in sequences.values()]
    assert sorted(sizes)[1:] == [128] * (len(sizes) - 1)
    assert all(r.offset == sum(q.length for q in s if q.offset < r.offset) for s in sequences.values() for r in s)


def test_packing_parts_many_documents_evenly(spark, monkeypatch):
    """Made-up texts, a third of them the same; every document is kept."""
    monkeypatch.setattr(packing, "PARTITION_TOKENS", 1000)
    texts = [(i, "the same text" if i % 3 == 0 else f"text {i % 50} of {i % 7} words") for i in range(1500)]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string"), BPE, window=64)
    sizes = [r["count"] for r in packed.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 5 and max(sizes) < 3 * sum(sizes) / len(sizes)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(1500))


def test_packing_prefers_similar_documents():
    about = [np.array([t] * 3 + list(range(100 + 9 * i, 109 + 9 * i))) for i, t in enumerate([7, 8, 7, 8])]
    assert [[doc for doc, _, _ in s] for s in packing.pack_shard(about, window=24)] == [[0, 2], [1, 3]]


def test_packing_finds_similar_documents_anywhere(spark):
    topics = [words.split() for words in (
        "river water lake fish", "engine wheel road car", "music song piano voice", "bread butter milk cheese",
        "doctor patient blood heart", "court judge law crime")]
    r = random.Random(4)
    texts = [(i, " ".join(r.choices(topics[i % 6], k=30))) for i in range(48)]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), BPE, window=256,
                          shard_documents=8).collect()
    sequences: dict[int, list[int]] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append(row.doc_id % 6)
    alike = sum(max(map(s.count, s)) for s in sequences.values()) / len(packed)
    assert {row.doc_id for row in packed} == set(range(48)) and alike > 0.8


def test_rule_ledger(docs, rows):
    got = {r.doc_id: r for r in rules.ledger(docs).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        at: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            at.setdefault(tuple(words[k:k + 5]), []).append(k)
        again = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (got[i].failures & 1 != 0) == (len(words) < 10)
    report = {r.rule: (r.failed, r.only_this) for r in rules.ablation(rules.ledger(docs), "base").collect()}
    fails = [(r.failures & 1, r.failures & 2) for r in got.values()]
    assert report["too_few_words"] == (sum(a > 0 for a, _ in fails), sum(a > 0 and not b for a, b in fails))


@pytest.mark.parametrize("parts", [1, 3, 2000])
def test_digests_follow_edits(docs, rows, parts):
    got = {r.doc_id: r for r in digests.compared_with_edit(docs, parts).collect()}
    texts = [t or "" for _, t in rows]
    for k, (i, _) in enumerate(rows):
        own, following = texts[k], texts[(k + 1) % len(texts)]
        cut = len(own) // 4
        assert got[i].edited.decode() == own[:len(own) - cut] + following[:cut]
    assert got[4].fingerprint == got[5].fingerprint and got[4].near_next == 1
    assert got[7].near_edited > got[7].near_next


def test_runs_of_ids_are_numbered_by_their_cuts(spark):
    cuts = list(range(10, 20_000, 10))
    ids = spark.range(0, 21_000, 7).select("id", digests._number_below(F.col("id"), cuts).alias("run"))
    assert all(r.run == bisect_left(cuts, r.id) for r in ids.collect())


def test_sampled_pieces_restore_the_text(docs):
    first = {r.doc_id: r for r in segmentation.sampled_pieces(docs, PIECES).collect()}
    assert all(r.restored for r in first.values())
    again = {r.doc_id: r.pieces for r in segmentation.sampled_pieces(docs.repartition(1), PIECES).collect()}
    assert again == {i: r.pieces for i, r in first.items()}


def test_segmentations_are_drawn_by_weight():
    words = segmentation.Lattices(PIECES, 0.3)
    drawn = [tuple(x) for x in words.sample(["ab"] * 20_000, np.arange(20_000))]
    weight = dict(words.pieces.values())
    ids = {p: i for p, (i, _) in words.pieces.items()}
    whole, split = weight[ids["ab"]], weight[ids["a"]] * weight[ids["b"]]
    assert abs(drawn.count((ids["ab"],)) / len(drawn) - whole / (whole + split)) < 0.02


def test_transcripts_recover_unmarked_turns():
    text = "System: be brief\n\nHuman: what is it?\n\nA long answer\nover two lines\n\nHuman: thanks\nAI: fine"
    assert transcripts.turns(text) == [("system", "be brief"), ("user", "what is it?"), ("assistant", "A long answer\nover two lines"),
                                       ("user", "thanks"), ("assistant", "fine")]
    assert transcripts.turns(None) == transcripts.turns(" \n") == []


def test_transcripts_keep_text_that_looks_like_a_marker():
    asked = "summarise\nContext: the paper says x\n\n\nin short"
    assert transcripts.turns("User: a\nContext: b") == [("user", "a\nContext: b")]
    assert transcripts.turns(f"User: {asked}\nAssistant: yes\n\nas you say\nUser: ok") == [
        ("user", asked), ("assistant", "yes\n\nas you say"), ("user", "ok")]


def test_patterns_are_not_trusted_for_what_they_say_themselves(spark):
    """Made-up values: 45 known identifiers among 100 that one phrase introduces."""
    words = [("room number", f"v{i}", i < 45) for i in range(100)] + [("access key", f"k{i}", i < 9) for i in range(10)]
    found = personal_data.induced_patterns(spark.createDataFrame(words, "pattern string, value string, seed boolean"))
    assert [r.pattern for r in found.collect()] == ["access key"]


def test_quality_and_toxicity_on_held_out_rows():
    r = random.Random(3)
    good = [_text(i, r.randint(20, 200)).replace("w", "word") for i in range(150)]
    bad = [" ".join(w + "###" for w in _text(i + 500, r.randint(20, 200)).split()) for i in range(150)]
    model = quality_model.fit(good[:100] + bad[:100], [1] * 100 + [0] * 100)
    assert (model.scores(good[100:]) > 0.5).all() and (model.scores(bad[100:]) < 0.5).all()
    assert 0 <= model.scores([None, ""])[0] <= 1
    rude = [t.replace(" ", " vileword ", 1 + i % 3) for i, t in enumerate(good)]
    severity = toxicity.fit(good[:100] + rude[:100], [0] * 100 + [1] * 100)
    assert (severity.above(rude[100:])[:, 0] > 0.5).all() and (severity.above(good[100:])[:, 0] < 0.5).all()
    assert (np.diff(severity.thresholds) > 0).all()
    once, often = severity.above(["vileword", "vileword " * 9]).sum(1)
    assert often > once


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (simhash.near_duplicate_groups(none), substrings.cut_repeats(none), personal_data.masked(none),
                  packing.pack(none, BPE), rules.ledger(none), digests.compared_with_edit(none, 3),
                  segmentation.sampled_pieces(none, PIECES), transcripts.parsed(none),
                  quality_model.accepted(none, quality_model.trained(none, labels), 0.3), toxicity.severity(none, toxicity.trained(none, labels))):
        assert found.count() == 0
