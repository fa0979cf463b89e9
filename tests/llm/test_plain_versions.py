"""License notices, benchmark items and disguised words against plain searches, on texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import licenses, toxicity
from ledgerline.llm.decontamination import COVERED, RUN, benchmark_matches


def numbered(spark, texts, name="doc_id"):
    return spark.createDataFrame(list(enumerate(texts)), f"{name} int, text string")


def test_no_license_that_the_text_does_not_name(spark):
    texts = {
        "Released under the Apache License.": "apache",
        "released under the BSD License": "",
        "Licensed under the Mozilla License, Version 2.0": "",
        "Released under the MIT License": "mit",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
    }
    found = licenses.find_licenses(numbered(spark, texts), licenses.template_table(spark)).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_notices_equal_a_search_of_all_blocks(spark):
    rng = random.Random(4)
    words = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    templates = [t for _, t in licenses.TEMPLATES[:7]]
    texts = []
    for _ in range(150):
        own = words(rng.choice(templates))
        mixed = [w for w in own if rng.random() < 0.92 for w in ([w, "so"] if rng.random() < 0.1 else [w])]
        texts.append(" ".join(["before"] * rng.randrange(4) + mixed + ["after"] * rng.randrange(30) + own[: rng.randrange(len(own))]))

    def held(text: str, template: str) -> bool:
        want, length = set(words(template)), math.ceil(len(words(template)) / licenses.CONTAINED)
        blocks = [set(words(text)[k : k + length]) for k in range(max(1, len(words(text)) - length + 1))]
        return any(len(b & want) >= licenses.CONTAINED * len(want) - 1e-9 and want & set(licenses.NAMES) <= b for b in blocks)

    table = spark.createDataFrame([(k, f"t{k}", t) for k, t in enumerate(templates)], "template int, label string, text string")
    got = {r.doc_id: {x for x in r.labels.split(",") if re.fullmatch(r"t\d", x)} for r in licenses.find_licenses(numbered(spark, texts), table).collect()}
    assert got == {k: {f"t{n}" for n, t in enumerate(templates) if held(text, t)} for k, text in enumerate(texts)}


def test_numbers_alone_match_no_others(spark):
    items = ["42", "Ten numbers 1 2 3 4 5 6 7 8 9 10", "In May we sold 5 apples and 7 pears to them"]
    texts = ["In 2021 it rained", "rain 11 12 13 14 15 16 17 18 19 20 21 22 mm", "in may we sold 6 apples and 9 pears to them"]
    got = benchmark_matches(numbered(spark, texts), numbered(spark, items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 2)}


def test_benchmark_shares_equal_a_search_of_all_runs(spark):
    rng = random.Random(6)
    items = [[rng.choice("abcdefghij") * 2 for _ in range(rng.randrange(1, 40))] for _ in range(30)]
    texts = []
    for _ in range(60):
        parts = [item[rng.randrange(len(item)) :][: rng.randrange(1, 40)] for item in rng.sample(items, 3)]
        texts.append([w for part in parts for w in [*part, "zz"]])
    want = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        width = min(RUN, len(item))
        runs = {tuple(text[k : k + width]) for k in range(len(text) - width + 1)}
        covered = {k + n for k in range(len(item) - width + 1) if tuple(item[k : k + width]) in runs for n in range(width)}
        if len(covered) >= COVERED * len(item):
            want[d, i] = len(covered) / len(item)
    join = lambda rows: [" ".join(r) for r in rows]
    got = benchmark_matches(numbered(spark, join(texts)), numbered(spark, join(items), "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.covered for r in got} == pytest.approx(want)
    assert want


def test_a_text_stays_where_another_under_its_id_holds_an_item(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("text is not null").orderBy("item_id").first()["text"]
    docs = spark.createDataFrame([(5, item), (5, "an innocent text"), (None, item), (None, "another one"), (6, None)], "doc_id int, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, "an innocent text"), (None, "another one"), (6, None)}


def test_restored_words_are_the_likeliest_of_all_readings():
    rng = np.random.default_rng(3)
    model = np.log(rng.random(toxicity.SYMBOLS**toxicity.ORDER)).astype(np.float32)
    symbol = lambda c: ord(c) - 97
    for written in ("1d10t", "5h1t", "aab", "b00", "m0r0n", "1!|", "ssss"):
        readings: dict[str, float] = {}
        options = []
        for k, c in enumerate(written):
            own = [(x, toxicity.SUBSTITUTED) for x in toxicity.STANDS_FOR.get(c, "")] or [(c, 0.0)]
            options.append(own + ([("", toxicity.REPEATED)] if k and written[k - 1] == c else []))
        for choice in itertools.product(*options):
            text = "".join(x for x, _ in choice)
            run = [toxicity.BREAK] * 3 + [symbol(x) for x in text] + [toxicity.BREAK]
            codes = [sum(s * toxicity.SYMBOLS ** (3 - n) for n, s in enumerate(run[k : k + 4])) for k in range(len(run) - 3)]
            readings[text] = max(readings.get(text, -math.inf), sum(cost for _, cost in choice) + sum(float(model[c]) for c in codes))
        assert readings[toxicity.restore(written, model)] == pytest.approx(max(readings.values()))
