"""Encoding with a lexicon, periodic runs and spelling variants, each against a brute-force version."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pixelfold.llm import lexicon, periodic_runs, spelling, suffix_tree, word_codes
from pixelfold.llm.arrow_words import split_words

# "row", "word" and "n" are columns of the input that share names with working columns.
DOCS = "doc_id long, text string, row string, word string, n int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts], DOCS).repartition(3)


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(800)}
    listed = {w.encode(): list(range(i % 4)) for i, w in enumerate(sorted(words)[::2])}
    (tmp_path / "words").write_bytes(lexicon.compiled(listed))
    known = lexicon.Lexicon(str(tmp_path / "words"))
    asked = [w.encode() for w in sorted(words)] + [b"a" * 50, b"", b"zz"]
    at = np.cumsum([0] + [len(w) for w in asked])
    places = known.places(np.frombuffer(b"".join(asked), np.uint8), at)
    for word, place in zip(asked, places):
        assert (known.ids[known.ends[place] : known.ends[place + 1]].tolist() if place >= 0 else None) == listed.get(word)
    assert len(known.final) < sum(map(len, listed)) / 2  # shared endings


def test_empty_lexicon_knows_nothing(tmp_path):
    (tmp_path / "words").write_bytes(lexicon.compiled({}))
    assert lexicon.Lexicon(str(tmp_path / "words")).places(np.frombuffer(b"ab", np.uint8), np.array([0, 2])).tolist() == [-1]


def test_words_are_split_at_ascii_white_space():
    offsets, words = split_words(pa.array([" a\tb\x0b", None, "", "c\x1cd e"]))
    assert offsets.tolist() == [0, 2, 2, 2, 3] and words.to_pylist() == ["a", "b", "c\x1cd e"]


@pytest.mark.parametrize("lexicon_words", [0, 3, 1000])
def test_texts_get_the_tokenizers_ids_and_come_back(spark, lexicon_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_codes.TOKENIZER)
    with open(path, encoding="utf-8") as f:
        model = word_codes.load_tokenizer(f.read())
    texts = [
        "The cat's hat, THE CAT'S HAT. 1234 the the", None, "", " \n\t ", "ΣΑΣ İstanbul été ́x", "<|endoftext|>a <|ENDOFTEXT|> the<|startoftext|>",
        "a b\x1cc d\x85e\x00f", "漢字仮名 👩‍👩‍👧 ½ٱ", "z" * 70000 + " the", "the " * 40000,
    ]
    rows = list(enumerate(texts)) + [(None, "the"), (1, None), (0, texts[0])]
    encoded = word_codes.encode_texts(frame(spark, rows), path, lexicon_words)
    got = Counter((r.doc_id, bytes(r.ids), r.text) for r in word_codes.decode_ids(encoded, path).collect())
    ids = [(i, model.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert got == Counter((i, np.array(x, "<u4").tobytes(), model.decode(x, skip_special_tokens=False)) for i, x in ids)


def test_decoding_skips_unknown_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_codes.TOKENIZER)
    rows = spark.createDataFrame([(1, np.array([320, 10**9, 49407], "<u4").tobytes()), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in word_codes.decode_ids(rows, path).collect()} == {1: "a</w> <|endoftext|>", 2: ""}


def test_no_documents(spark):
    path, none = os.path.join(os.environ["TOKENIZER_DIR"], word_codes.TOKENIZER), frame(spark, [])
    assert word_codes.decode_ids(word_codes.encode_texts(none, path), path).count() == 0
    assert periodic_runs.periodic_runs(none).count() == 0
    assert spelling.spelling_forms(spelling.letter_words(none)).count() == 0


def runs_by_trial(words, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[p:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                if i - start >= p and i - start + p >= least:
                    found.setdefault((start, i - start + p), p)  # the smallest period comes first
                start = i + 1
    # A longer period over the same stretch is no run of its own, and neither is a multiple of a shorter one.
    return sorted((s, n, p) for (s, n), p in found.items())


def test_common_extensions_of_suffixes():
    rng = random.Random(6)
    codes = [rng.randint(1, 2) for _ in range(60)]
    tree = suffix_tree.SuffixTree(codes)
    a, b = np.triu_indices(61, 1)
    brute = [next((k for k, (x, y) in enumerate(zip(codes[i:], codes[j:])) if x != y), 60 - max(i, j)) for i, j in zip(a.tolist(), b.tolist())]
    assert tree.shared(a, b).tolist() == brute
    assert tree.order == sorted(range(61), key=lambda i: codes[i:])
    assert np.argsort(tree.reverse_rank()).tolist() == sorted(range(61), key=lambda i: [-c for c in codes[i:]])


def test_runs_match_a_trial_of_all_periods():
    rng = random.Random(7)
    for _ in range(400):
        codes = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40))]
        assert [tuple(r) for r in periodic_runs.runs(np.array(codes)).tolist()] == runs_by_trial(codes, 2)


def test_runs_of_documents_and_collapsed_texts(spark):
    rng, texts = random.Random(8), [None, "", " \t", "a " * 11, "a " * 12, "la " * 50000]
    for _ in range(80):
        words = [rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(5, 60))]
        at, p = rng.randrange(len(words)), rng.randint(1, 9)
        texts.append("  ".join(words[:at] + (words[at : at + p] * 9)[: rng.randint(6, 40)] + words[at:]))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(spark, enumerate(texts))).collect()}
    found = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 50000, 1)] if len(words) == 50000 else runs_by_trial(words, 12)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        found += len(runs)
    assert found > 40


def letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("part_words", [1, 40, 1 << 15])
def test_near_words_match_a_comparison_of_all(spark, part_words):
    rng = random.Random(9)
    words = {"".join(rng.choice("enxzé") for _ in range(rng.randint(5, 7))) for _ in range(400)}
    rows = spark.createDataFrame([(w, i + 1) for i, w in enumerate(sorted(words))], "word string, n long")
    got = Counter((r.word, r.near) for r in spelling.near_words(rows, part_words).collect())
    assert got == Counter((a, b) for a in words for b in words if letter_apart(a, b)) and len(got) > 200


def test_forms_lead_to_the_root(spark):
    # Made-up words: each is ten times as frequent as the one before it.
    counts = {"wordlyx": 2, "wordlya": 20, "wordlyb": 20, "wordlab": 200, "farawayword": 30}
    texts = [(i, " ".join([w.upper() if i else w] * n)) for i, (w, n) in enumerate(counts.items())] + [(None, None), (9, "ßwordly")]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(spelling.letter_words(frame(spark, texts))).collect()}
    assert got == {
        "wordlyx": ("wordlya", "wordlya", 2, 2, 20), "wordlya": (None, "wordlya", 20, 2, None),
        "wordlyb": ("wordlab", "wordlab", 20, 3, 200), "wordlab": (None, "wordlab", 200, 1, None), "farawayword": (None, "farawayword", 30, 0, None),
    }
