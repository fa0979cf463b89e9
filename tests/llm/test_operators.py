"""Each corpus operator against a plain version, on small texts made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import string
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from ledgerline.llm import jobs, licenses, personal_data, token_counts, token_files, toxicity
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import benchmark_matches
from ledgerline.llm.huffman import Code, code_lengths
from ledgerline.llm.near_duplicates import SKETCH, _signatures, bag_min_hash, near_duplicates, parity_sketch
from ledgerline.llm.quality import LEVEL, compression_ok, judge_quality
from ledgerline.llm.repeated_passages import remove_repeated
from ledgerline.llm.sentence_pieces import PieceCodec, encode_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Nulls, no words, one word, a repeated row, a very long word and a very long text, with extra columns whose names clash with the operators' own.
ODD_ROWS = [
    (1, None, 5, "x"),
    (2, "", 5, "x"),
    (3, " \n\t ", None, None),
    (4, "word", 5, "x"),
    (5, "repeated row of a few words", 5, "x"),
    (5, "repeated row of a few words", 5, "x"),
    (None, "a row without an id", 5, "x"),
    (6, "y" * 20_000, 5, "x"),
    (7, "long text with 12 words and mail to a.b@example.com in it. " * 2_000, 5, "x"),
    (8, "漢字 🙂 é́ \x00 ▁ <s>", 5, "x"),
]
ODD_SCHEMA = "doc_id int, text string, score int, row string"


def words_of(n: int, seed: int, pool: int = 3_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def rows(frame) -> dict:
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(jobs.tokenizer_file(jobs.PIECE_MODEL))


# --- SentencePiece ---------------------------------------------------------


def test_pieces_equal_the_library(codec):
    rng = random.Random(1)
    parts = ["the ", "ing", " ", "    ", "\n", "é́", "漢字", "🙂", "▁", "\x00", "<s>", "00", "..", "\r\n", "ﬁ", "a", "b"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3_000)]
    texts += ["a" * 3_000, " " * 100, "ab" * 2_000, ""]
    want = codec.library.encode(texts)
    assert [x.tolist() for x in codec.encode(texts)] == want
    assert [codec.decode(x) for x in want] == [codec.library.decode(x) for x in want]


def test_decoding_of_any_ids_equals_the_library(codec):
    rng = random.Random(2)
    for _ in range(500):
        ids = [rng.randrange(3, 259) if rng.random() < 0.5 else rng.randrange(259, 32_000) for _ in range(8)]
        assert codec.decode(ids) == codec.library.decode(ids)


def test_encoding_takes_odd_rows(spark, odd_rows, no_rows):
    model = jobs.tokenizer_file(jobs.PIECE_MODEL)
    assert encode_texts(odd_rows, model).count() == len(ODD_ROWS)
    assert rows(encode_texts(odd_rows, model).select("doc_id", "n_tokens"))[1] == (0,)
    assert encode_texts(no_rows, model).count() == 0


# --- Personal data ---------------------------------------------------------


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 13 <= len(digits) <= 19 and personal_data.luhn(digits), 9 <= len(digits) <= 15][kind]
            found += [(kind, *m.span())] if ok else []
    return found


def test_luhn_on_known_numbers():
    assert personal_data.luhn("4111111111111111") and personal_data.luhn("79927398713")  # public test numbers
    assert not personal_data.luhn("4111111111111112")


def test_base_spans_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", " ", "+1", "192.168.0.1", "256", "4111 1111 1111 1111", "(20)", "555", "é", "_", "x@y.de"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_tagger_adds_variants_and_spares_other_numbers(spark):
    # Made-up contacts in made-up prose.
    rng = random.Random(4)
    texts = []
    for k in range(1_200):
        own = [f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}", f"u{k}.x@mail{k % 9}.example.com", f"10.{k % 256}.3.{k % 99}", f"{rng.randrange(10**15, 10**16)}", f"{k % 90 + 10}."][k % 5]
        texts.append((k, " ".join(words_of(12, k)).replace("w", "th") + f" {own} " + "and so on to the end of it"))
    tagger = personal_data.fit_tagger(spark.createDataFrame(texts, "doc_id int, text string"))
    [(base, added)] = personal_data.all_spans([b"so the call to 1 (262) 555-3752 and so on to the end, in 2021 of 17 pages"], tagger)
    assert base == [] and [kind for kind, _, _ in added] in ([3], [])
    for text in (b"in 2021 there were 17 pages", b"nothing here"):
        assert personal_data.all_spans([text], tagger) == [([], [])]


def test_personal_data_takes_odd_rows(odd_rows, no_rows):
    tagger = personal_data.fit_tagger(odd_rows)
    found = personal_data.find_personal_data(odd_rows, tagger)
    assert found.count() == len(ODD_ROWS) and len(rows(found)[7][0]) == 2_000
    clean = personal_data.redact(odd_rows, tagger)
    assert clean.columns == odd_rows.columns
    texts = rows(clean)
    assert texts[1][0] is None and texts[7][0].count("<EMAIL>") == 2_000 and texts[4] == ("word", 5, "x")
    assert personal_data.fit_tagger(no_rows) is None
    assert personal_data.redact(no_rows, None).count() == 0


# --- Quality, licenses, repeated passages ----------------------------------


def test_quality_counts_and_bands(spark, odd_rows, no_rows):
    prose = " ".join(words_of(400, 5))
    texts = [prose, "one two three " * 100, prose + "\n" + "\n".join(["same line"] * 3), "a#b *c*\n \n\n$", os.urandom(3_000).hex()[:60] + " " + " ".join(words_of(60, 6))]
    for k, x in rows(judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))).items():
        words, lines = WORD.findall(texts[k]), [line for line in texts[k].split("\n") if WORD.search(line)]
        runs, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if runs[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert x[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[k])), len(lines) - len(set(lines)), len(covered))
    got = rows(judge_quality(spark.createDataFrame([(0, prose), (1, "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/-_!?=:;.,", k=9)) + (" " + prose) * 30)], "doc_id int, text string")))
    assert got[0][-1] and not got[1][-1]
    assert judge_quality(odd_rows).count() == len(ODD_ROWS) and judge_quality(no_rows).count() == 0


def test_random_text_and_junk_tails_fail():
    # Made-up junk: random bytes in base64, random words, and one character repeated.
    rng, compressor = random.Random(8), zstandard.ZstdCompressor(level=LEVEL)
    prose = " ".join(words_of(4_000, 9)).encode()
    for n in (400, 1_600, 4_000, 8_000, 16_000):
        assert compression_ok(prose[:n], compressor)
        assert not compression_ok(base64.b64encode(rng.randbytes(n))[:n], compressor)
        assert not compression_ok(" ".join("".join(rng.choices(string.ascii_letters + string.digits, k=7)) for _ in range(n // 8)).encode(), compressor)
    assert not compression_ok(prose[:8_192] + b"x" * 4_095, compressor)
    assert not compression_ok(prose[:8_192] + base64.b64encode(rng.randbytes(4_000))[:4_095], compressor)
    assert compression_ok(prose[:8_192] + b"x" * 200, compressor)


def test_license_phrases_and_templates(spark, odd_rows, no_rows):
    texts = {
        0: "An MIT  License, then the (Apache\nLicense) and a summit license.",
        1: "First line\nReleased under an MIT style License\nlast",
        2: "General Public Licenses are no match; GENERAL-PUBLIC-LICENSE is",
        3: "You may not use that file except in compliance with this License",
    }
    got = rows(licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), licenses.template_table(spark)))
    assert got[0] == (11, 2, 1, 5, "apache,mit", "apache,mit", 1.0)
    assert got[1][1:6] == (0, None, None, "", "mit") and got[1][6] == pytest.approx(0.8)
    assert got[2][:5] == (10, 1, 6, 6, "gpl")
    assert got[3][5] == "apache" and got[3][6] == pytest.approx(11 / 12)
    found = licenses.find_licenses(odd_rows, licenses.template_table(spark))
    assert found.count() == len(ODD_ROWS) and rows(found)[1] == (0, 0, None, None, "", "", 0.0)
    assert licenses.find_licenses(no_rows, licenses.template_table(spark)).count() == 0


def test_license_notices_over_several_lines(spark):
    notices = {k: (label, text) for k, (label, text) in enumerate(licenses.TEMPLATES) if len(text) > 80}
    texts = [(k, "Some words before.\n\n# " + "\n# ".join(textwrap.wrap(text, 78)) + "\n\nand after") for k, (_, text) in notices.items()]
    texts.append((-1, " and ".join(f"{word} {' '.join(words_of(40, k))}" for k, word in enumerate(licenses.TEMPLATES[1][1].split()))))
    got = rows(licenses.find_licenses(spark.createDataFrame(texts, "doc_id int, text string"), licenses.template_table(spark)))
    assert all(label in got[k][5].split(",") and got[k][6] == 1.0 for k, (label, _) in notices.items())
    assert got[-1][5] == ""


@pytest.mark.parametrize("window", [1, 2, 5, 9, 35])
def test_repeated_passages_equal_brute_force(spark, window):
    rng = random.Random(window)
    texts = {i: " ".join(rng.choice("abcdef") for _ in range(rng.randrange(60))) for i in range(60)}
    texts[100] = texts[101] = " ".join(f"x{i}" for i in range(50))
    texts[102] = texts[100] + " y z " + texts[100]
    split = {i: WORD.findall(t) for i, t in texts.items()}
    n = Counter(tuple(w[k : k + window]) for w in split.values() for k in range(len(w) - window + 1))
    got = rows(remove_repeated(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), window))
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if n[tuple(w[k : k + window])] > 1 for j in range(window)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_repeated_passages_take_odd_rows(odd_rows, no_rows):
    got = rows(remove_repeated(odd_rows))
    assert got[1] == (0, 0, "") and got[7][:2] == (22_000, 22_000) and got[5][1] == 0
    assert remove_repeated(odd_rows).count() == len(ODD_ROWS) and remove_repeated(no_rows).count() == 0


# --- Tokens ----------------------------------------------------------------


@pytest.mark.parametrize(("n", "most"), [(1, 16), (2, 1), (5, 3), (300, 9), (20_000, 16)])
def test_huffman_round_trip(n, most):
    rng = np.random.default_rng(n)
    chance = 1 / np.arange(1, n + 1)
    symbols = rng.choice(n, 20_000, p=chance / chance.sum())
    lengths = code_lengths(np.bincount(symbols, minlength=n), most)
    assert lengths.max() <= most and (2.0 ** -lengths[lengths > 0]).sum() <= 1
    counts = np.array([0, 5, 0, 12_000, 7_995])
    data, at, bits = Code(lengths).write(symbols, counts, 1_000)
    blocks = -(-counts // 1_000)
    owner = np.repeat(np.arange(5), blocks)
    sizes = np.concatenate([np.diff(np.append(np.arange(0, c, 1_000), c)) for c in counts if c])
    assert (Code(lengths).read(data, at[owner] * 8 + bits, sizes) == symbols).all()


def test_token_files_keep_every_id_in_order(spark, no_rows):
    from tokenizers import Tokenizer

    texts = dict(enumerate([None, "", "It's 3.5, ok... Then,, stop.", "ÉTÉ naïve x", *(" ".join(words_of(900, s)) for s in range(8))]))
    name = jobs.tokenizer_file(jobs.WORD_TOKENIZER).decode()
    documents = spark.createDataFrame(list(texts.items())[::-1], "doc_id int, text string").repartition(4)
    got = rows(token_files.read_token_files(spark, token_files.token_files(documents, name, 1)))
    library, before = Tokenizer.from_str(name), 0
    for k, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[k][0] == before and zlib.crc32(got[k][1]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)
    assert token_files.read_token_files(spark, token_files.token_files(no_rows, name, 1)).count() == 0


def test_words_of_letters_get_the_librarys_ids_from_its_model():
    from tokenizers import Tokenizer

    name = jobs.tokenizer_file(jobs.WORD_TOKENIZER).decode()
    library, rng = Tokenizer.from_str(name), random.Random(5)
    assert token_files.letter_forms(library)
    letters = "eeeaainrstTHEéÉßÿÀøμσΣİıŉ'1.,$<|>"
    words = list({"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(5_000)} | {"<|endoftext|>", "Straße", "naïve"})
    assert token_files._words(name).encode([w.encode() for w in words]) == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_texts_reach_python_in_small_batches(spark, small):
    jobs.quality_verdicts(spark, small)
    rows = spark.range(0, 6_000, numPartitions=1).selectExpr("repeat('word ', 1000) as text")
    sizes = rows.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size bigint")
    assert max(r["size"] for r in sizes.collect()) < 4 << 20


def test_unigram_counts_equal_the_library(odd_rows, no_rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.ranked_vocabulary(jobs.tokenizer_file(jobs.PIECE_MODEL))
    library = Tokenizer(models.Unigram([("<unk>", min(s for _, s in vocabulary)), *vocabulary], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "the", " ", "  ", "\n", "☃", "é", "ing", "▁", "漢"]) for _ in range(rng.randrange(12))) for _ in range(2_000)]
    assert token_counts.TokenCounter(vocabulary).counts(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(odd_rows, vocabulary).count() == len(ODD_ROWS)
    assert token_counts.count_tokens(no_rows, vocabulary).count() == 0


# --- Near duplicates and benchmark items -----------------------------------


def test_signatures_estimate_weighted_similarity():
    counts = [{1: 3, 2: 1, 3: 8, 4: 1}, {1: 1, 2: 1, 3: 10, 5: 2}]
    keys = np.array(sorted(k for c in counts for k in c))
    owner = np.repeat([0, 1], [4, 4])
    shingle = np.array([*counts[0], *counts[1]], np.uint64)
    marks = bag_min_hash(owner, shingle, np.array([*counts[0].values(), *counts[1].values()]), 2, places=4_096)
    least, most = (sum(f(c.get(k, 0) for c in counts) for k in set(keys)) for f in (min, max))
    assert (marks[0] == marks[1]).mean() == pytest.approx(least / most, abs=0.04)


def test_sketches_never_overstate_the_difference():
    rng = random.Random(3)
    sets = [set(rng.sample(range(4_000), rng.choice([0, 1, 50, 900]))) for _ in range(40)]
    sets += [s ^ set(rng.sample(range(4_000), 9)) for s in sets]
    owner = np.array([k for k, s in enumerate(sets) for _ in s])
    bits = parity_sketch(owner, np.array([x for s in sets for x in s], np.uint64), len(sets))
    assert bits.shape == (len(sets), SKETCH)
    for k, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count(bits[k] ^ bits[j]).sum() <= len(a ^ b)


def test_sketches_count_the_copies_of_repeated_passages():
    """Texts of one common passage and one of their own, repeated: too far apart by their copies, not by their distinct shingles."""
    texts = [" ".join(words_of(40, 1) * 6 + words_of(20, k) * 6) for k in (2, 3)]
    (signed,) = _signatures(iter([pa.record_batch({"doc_id": [1, 2], "text": texts})]))
    one, other = (np.array(bits, np.int64) for bits in signed.column("sketch").to_pylist())
    apart = np.bitwise_count((one ^ other).view(np.uint64)).sum()
    shingles = [Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    most = sum((shingles[0] | shingles[1]).values()) - sum((shingles[0] & shingles[1]).values())
    assert sum(s.total() for s in shingles) / 9 < apart <= most  # at a similarity of 0.8, a ninth of all copies differs


def test_near_duplicates_in_a_large_group(spark):
    """Copies with up to 14 changed words: many are alike, but not enough, so all members must be compared."""
    original, rng = words_of(200, 5), random.Random(5)
    bags = []
    for _ in range(90):
        own = list(original)
        for _ in range(rng.randrange(15)):
            own[rng.randrange(len(own))] = f"changed{rng.randrange(3)}"
        bags.append(own)
    shingles = [Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in bags]
    group = list(range(len(bags)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if group[i] != group[j] and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = rows(near_duplicates(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(bags)], "doc_id int, text string")))
    assert len(set(group)) > 2
    assert [got[k][0] for k in range(len(bags))] == group


def test_near_duplicates_equal_brute_force(spark, odd_rows, no_rows):
    texts, rng = {}, random.Random(9)
    for group in range(12):
        original = words_of(rng.randrange(3, 200), group)
        for _ in range(rng.randrange(1, 8)):
            own = list(original)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                own[rng.randrange(len(own))] = "changed"
            texts[len(texts)] = " ".join(own)
    bags = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, w in ((i, t.split()) for i, t in texts.items())}
    group = {i: i for i in texts}
    for _ in texts:
        for i, a in bags.items():
            for j, b in bags.items():
                if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                    group[i] = group[j] = min(group[i], group[j])
    got = rows(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id int, text string")))
    assert {i: x[0] for i, x in got.items()} == group
    classes = rows(near_duplicates(odd_rows))
    assert [classes[k][0] for k in (1, 2, 3, 5, None)] == [1, 2, 3, 5, None]
    assert near_duplicates(no_rows).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert rows(connected_components(links)) == {**{k: (0,) for k in range(41)}, 100: (100,), 101: (100,)}
    rng, group = random.Random(1), list(range(60))
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    for a, b in pairs:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert rows(connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))) == {k: (group[k],) for k in linked}


def test_benchmark_items_with_other_values(spark, odd_rows, no_rows):
    item = "Yesterday we asked how Alice paid 12 dollars for 3 apples and then 12 more dollars today."
    changed = item.replace("Alice", "Peter").replace("12", "40")
    texts = [item, "Some words before. " + changed, changed.replace("then 40", "then 41"), " ".join(words_of(50, 1)), "tiny item"]
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "")], "item_id int, text string")
    got = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in got} == {(0, 1), (1, 1), (4, 2)}
    assert benchmark_matches(odd_rows, items).count() == 0
    assert benchmark_matches(no_rows, items).count() == 0 and benchmark_matches(odd_rows, items.limit(0)).count() == 0


def test_benchmark_items_whose_new_values_coincide(spark):
    item = "On the market we bought 5 apples and 7 pears for our old neighbour."
    texts = [item.replace("5", "6").replace("7", "6"), item.replace("5", "8").replace("7", "9")]
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert set(rows(benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items))) == {0, 1}


def test_benchmark_items_in_another_case_or_with_names_first(spark):
    german = "Der Händler verkauft auf dem Markt in der Straße am Fluss Äpfel und Birnen an Kinder."
    names = "Tom has 5 apples. Sue has 7 pears."
    texts = [german.upper(), german.lower(), "Ann has 6 apples. Bob has 9 pears.", "Ann has 6 apples. Bob sold 9 pears."]
    items = spark.createDataFrame([(1, german), (2, names)], "item_id int, text string")
    got = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in got} == {(0, 1), (1, 1), (2, 2)}


# --- Toxicity --------------------------------------------------------------


def test_disguised_words_are_restored_and_scored(spark, odd_rows, no_rows):
    # Made-up documents; the rude word is the only sign of the label.
    texts = [(k, " ".join(words_of(30, k, 80)).replace("w", "th") + (" you idiot" if k % 4 == 0 else " you friend")) for k in range(400)]
    documents = spark.createDataFrame(texts, "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in texts], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    assert toxicity.restore("1d10t", model.characters) == "idiot" and toxicity.restore("idiiiot", model.characters) == "idiot"
    signs = toxicity.Signs(model.characters)
    scores = model.scores(signs, [b"what an idiot", b"what an 1d10t", b"what an i d i o t", b"what a friend", b""])
    assert (scores[:3] >= toxicity.REJECTED_FROM).all() and (scores[3:] < toxicity.REJECTED_FROM).all()
    spaced = [b"I i d i o t", b"a i d i o t", b"you i d i o t i d i o t", b"what an i.d.i.o.t", b"i-d-i-o-t", b"you i_d_i_o_t"]
    assert (model.scores(signs, spaced) >= toxicity.REJECTED_FROM).all() and model.scores(signs, [b"what a f r i e n d"])[0] < toxicity.REJECTED_FROM
    assert toxicity.score_toxicity(odd_rows, model).count() == len(ODD_ROWS)
    assert toxicity.keep_accepted(odd_rows, model).columns == odd_rows.columns
    empty = toxicity.fit_toxicity(no_rows, labels)
    assert toxicity.score_toxicity(odd_rows, empty).count() == len(ODD_ROWS)


def test_held_out_documents_are_scored_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (got["predicted"] & (got["toxic"] == 0)).sum() <= 0.01 * (got["toxic"] == 0).sum()
    assert (got["predicted"] & (got["toxic"] == 1)).sum() >= 0.75 * (got["toxic"] == 1).sum()
