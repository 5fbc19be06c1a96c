"""Rows without an id, repeated rows and ids shared by different texts.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import (digests, packing, personal_data, quality_model, rules, segmentation, simhash,
                          substrings, toxicity, transcripts)

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(400)}" for _ in range(n))


PASSAGE, OWN = _text(1, 60), _text(2, 80)
ROWS = [(None, PASSAGE), (None, None), (1, PASSAGE), (2, PASSAGE + " end"), (2, PASSAGE + " end"),
        (2, None), (2, OWN), (2, ""), (2, "too short for a passage"), (3, "mail a.b@x.org"), (3, "no address here"), (None, "mail a.b@x.org")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(2)


def _ids(df) -> Counter:
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_every_row_has_a_result(docs):
    want = Counter(i for i, _ in ROWS)
    quality = quality_model.fit(["good words", "bad ###"] * 5, [1, 0] * 5)
    toxic = toxicity.fit(["good words", "vileword"] * 5, [0, 1] * 5)
    for found in (simhash.near_duplicate_groups(docs), personal_data.personal_spans(docs), rules.ledger(docs),
                  digests.fingerprints(docs), digests.compared_with_edit(docs, parts=2),
                  segmentation.sampled_pieces(docs, PIECES), transcripts.parsed(docs),
                  quality_model.scored(docs, quality), toxicity.severity(docs, toxic),
                  packing.pack(docs, BPE, window=1024).filter("start = 0"), quality_model.accepted(docs, quality, 0.0)):
        assert _ids(found) == want, found.columns


def test_passages_are_cut_by_text(docs):
    got = Counter((r.doc_id, r.text) for r in substrings.cut_repeats(docs).collect())
    assert got == Counter((i, "end" if t == PASSAGE + " end" else t) for i, t in ROWS)


def test_personal_data_is_masked_by_text(docs):
    got = Counter((r.doc_id, r.text) for r in personal_data.masked(docs).collect())
    assert got == Counter((i, "mail <email>" if t == "mail a.b@x.org" else t) for i, t in ROWS)


def test_rows_without_an_id_stay(docs):
    assert _ids(simhash.one_per_group(docs))[None] == 3


def test_copies_go_by_text(docs):
    kept = Counter((r.doc_id, r.text) for r in simhash.one_per_group(docs).collect())
    assert kept[2, OWN] == 1 and kept[1, PASSAGE] == 1


def test_clashing_columns_stay(docs):
    names = ["row", "spans", "Starts", "text_hash", "words_before"]
    more = docs.withColumns({name: F.lit(name) for name in names})
    for found in (simhash.one_per_group(more), personal_data.masked(more), corpus_pipeline.without_repeats(None, more, "")):
        assert found.columns == more.columns and found.select(names).distinct().collect() == [tuple(names)]
