"""The text operators on small rows, with brute-force results and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixelfold.llm import (
    decontaminate, id_coder, jaccard_join, language_model, page_text, quality_rules, source_mix, token_files, url_filter, warc,
)

# "row", "key" and "size" are columns of the input that share names with working columns.
DOCS = "doc_id long, text string, source string, row string, key int, size int"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [
        (1, " ".join(base), "a"), (2, " ".join(near), "a"), (2, " ".join(near), "a"), (3, " ".join(prose(2, 200)), None), (4, None, "b"), (5, "", "b"),
        (None, " ".join(prose(3, 80)), None), (7, "one two", "b"), (8, " ".join(prose(4, 30000)), "c"), (9, " \n\t ", "c"),
    ]
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], DOCS).repartition(3)


def test_near_documents_share_a_class(docs):
    got = {(r.doc_id, r.class_id, r.n_links) for r in jaccard_join.near_classes(docs).collect()}
    assert {(1, 1, 1), (2, 1, 2), (3, 3, 0), (4, 4, 0), (5, 5, 0), (None, None, 0), (8, 8, 0)} <= got
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 7, 8, 9]


def test_every_near_text_is_counted_as_a_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    base = prose(21, 200)
    texts = [base[:i] + ["changed"] + base[i + 1 :] for i in range(0, 180, 3)] + [base[:160] + prose(22, 30)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    near = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = jaccard_join.near_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert min(near[:-1]) >= 59 and {r.doc_id: r.n_links for r in got.collect()} == dict(enumerate(near))


def test_texts_just_below_the_threshold_are_not_paired_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 64)
    rows, saved = [], jaccard_join.saved
    monkeypatch.setattr(jaccard_join, "saved", lambda df, job: (out := saved(df, job), rows.append(out.count()))[0])
    base, rng = prose(23, 200), random.Random(24)
    texts = []
    for i in range(240):
        text = list(base)
        for at in rng.sample(range(5, 195, 6), 4):
            text[at] = f"changed{i}"
        # Every tenth text has a near one, which is found only by comparing all of them.
        texts += [text] if i % 10 else [text, [*text[:-1], "end"]]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    near = [[j for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)] for a in sets]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in js) for js in near]
    got = jaccard_join.near_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (least[i], len(near[i]) - 1) for i in range(len(texts))}
    assert len(set(least)) > 100 and max(rows) < len(texts) * len(texts) / 4


def test_texts_are_not_shuffled_for_a_few_keys(spark, tmp_path):
    spark.createDataFrame([(i, " ".join(prose(i, 60))) for i in range(500)], "key long, text string").write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    asked = texts.join(texts.select(F.col("key").alias("first")), F.col("key") == F.col("first")).filter("first < 3 and text is not null")
    limit, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(limit, "20000")
    try:
        sets = jaccard_join.sets_of(asked, texts)
        plan = sets._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and sets.count() == 3
    finally:
        spark.conf.set(limit, before)


def test_posterior_keeps_pairs_at_the_threshold():
    needed = jaccard_join.least_matches(0.8, 1e-4)
    assert all(m < 0.8 * n for m, n in zip(needed, range(16, 129, 16))) and needed == sorted(needed) and needed[-1] > 64


def test_edited_benchmark_items_are_found(spark, docs):
    item = prose(9, 30)
    edited = item[:7] + item[8:15] + ["new"] + item[15:25] + ["other"] + item[26:]
    holder = spark.createDataFrame([(20, " ".join(prose(5, 50) + edited + prose(6, 50)), "a", "x", 1, None)], DOCS)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(prose(11, 30)))], "item_id long, text string")
    rows = decontaminate.contaminated(docs.union(holder), bench).collect()
    assert [(r.doc_id, r.item_id, r.distance, r.start_word) for r in rows] == [(20, 1, 3, 50)]
    assert sorted(r.doc_id or 0 for r in decontaminate.without_leaks(docs.union(holder), bench).collect()) == sorted(r.doc_id or 0 for r in docs.collect())
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_random_edits_reach_the_target_recall():
    items, rng = decontaminate.Items([(i, " ".join(prose(i, 25))) for i in range(20)]), random.Random(3)
    found = 0
    for trial in range(200):
        words = items.words[trial % 20].tolist()
        for at in rng.sample(range(len(words)), 5):
            words[at] = 0
        found += (0, trial % 20) in decontaminate.item_hits(items, [np.array([0] * (trial % 5) + words)])
    assert found >= 190


def test_items_of_all_lengths_are_compared_side_by_side(monkeypatch):
    items, rng = decontaminate.Items([(i, " ".join(prose(i, 6 + 3 * i))) for i in range(12)]), random.Random(8)
    lines = []
    for trial in range(60):
        words = items.words[trial % 12].tolist()
        if trial % 3:
            del words[rng.randrange(len(words))]
        lines.append(np.array([0] * (trial % 4) + words + [0] * (trial % 2), np.int64))
    asked, compare = [], decontaminate.best_places
    monkeypatch.setattr(decontaminate, "best_places", lambda rows, parts: asked.append(len(rows)) or compare(rows, parts))
    found = decontaminate.item_hits(items, lines)
    assert len(asked) == 2 and len(found) >= 55

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i] + [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y))
        return row[-1]

    for (line, item), (edits, start, end) in found.items():
        part, words = lines[line], items.words[item]
        assert edits == distance(words, part[start:end]) == min(distance(words, part[a:b]) for a in range(5) for b in range(len(part) - 3, len(part) + 1))


def test_mix_reaches_targets(spark):
    rows = [(i, s, 10 + i % 7) for i, s in enumerate(["a", "b", None] * 400)]
    got = source_mix.assign_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(got) == 1200
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= 20
    assert got["copies"].max() <= 3


@pytest.mark.parametrize("waiting", [512, 100])
def test_uneven_sources_come_near_their_targets(spark, monkeypatch, waiting):
    monkeypatch.setattr(source_mix, "WAITING", waiting)
    monkeypatch.setattr(source_mix, "ROWS_PER_GROUP", 64)
    rng = random.Random(8)
    rows = [(i, s, int(10 * rng.paretovariate(1.1))) for i, s in enumerate(["a", "b", "b", "c", None] * 200)] + [(5000, "c", 4000), (5001, None, 0)]
    got = source_mix.assign_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weights, stopped = dict(zip(sizes, (1, 2, 3, 1))), set()
    while True:
        left = sum(sizes.values()) - 3 * sum(sizes[s] for s in stopped)
        shares = {s: left * w / sum(w for t, w in weights.items() if t not in stopped) for s, w in weights.items() if s not in stopped}
        above = {s for s, share in shares.items() if share > 3 * sizes[s]}
        if not above:
            break
        stopped |= above
    for source, size in sizes.items():
        target = shares.get(source, 3 * size)
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {size} and mine[0].target == pytest.approx(target)
        assert sum(r.copies * r.size for r in mine) == pytest.approx(target, rel=0.02)
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3


def test_rounding_keeps_the_expected_number_of_copies():
    draw, sizes = np.random.default_rng(4).random, [50, 7, 7, 3, 400, 1, 20]
    taken = np.mean([source_mix.settle_all(sizes, [0.3 * s for s in sizes], draw) for _ in range(20000)], axis=0)
    assert np.allclose(taken / sizes, 0.3, atol=0.02)


def test_mix_keeps_columns(docs):
    assert source_mix.mix(docs).columns == docs.columns
    assert source_mix.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [2**31 - 1, 0, 7], [5] * 3000, list(range(70000))])
def test_coder_round_trip(ids):
    block = id_coder.encode(np.array(ids, np.int64))
    assert id_coder.decode(block).tolist() == ids
    with pytest.raises(ValueError):
        id_coder.decode(block[:16] + bytes([block[16] ^ 1]) + block[17:])


def test_frequent_ids_take_few_steps(monkeypatch):
    steps, predict = [], id_coder.Mixer.predict
    monkeypatch.setattr(id_coder.Mixer, "predict", lambda mixer: steps.append(len(mixer.inner)) or predict(mixer))
    ids = np.array([40000 + i % 15 for i in range(2000)] + list(range(50)), np.int64)
    block = id_coder.encode(ids)
    assert sum(steps) < 5 * len(ids)
    assert (id_coder.decode(block) == ids).all()


def test_token_files_hold_every_document(docs, tmp_path):
    files = token_files.write_token_files(docs, f"file://{tmp_path}/tokens", token_files.tokenizer_file())
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4, 5, 7, 8, 9]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()
    assert all(np.frombuffer(r.ids, "<u4")[-1] == token_files.END_ID and len(r.ids) == 4 * r.n_tokens for r in rows)


def test_token_files_hold_the_tokenizers_ids_and_encode_a_word_once():
    with open(token_files.tokenizer_file(), encoding="utf-8") as f:
        model = Tokenizer.from_str(f.read())
    # Texts made up for the test.
    texts = ["It's  a caf\u0065\u0301, A cafe\n", None, "a\u00a0b <|endoftext|>x \t" * 3, "", "It's A"]
    asked = []

    class Counting:
        def encode_batch_fast(self, words, add_special_tokens):
            asked.extend(words)
            return model.encode_batch_fast(words, add_special_tokens=add_special_tokens)

    known, got = {}, []
    for part in (texts[:3], texts[3:]):
        starts, words = token_files.split_words(pa.array(part, pa.string()))
        got += [ids.tolist() for ids in token_files.ids_by_word(Counting(), known, starts, words.dictionary_encode(), 1)]
    assert got == [model.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert len(asked) == len(set(asked))


def test_archives_are_read_in_small_ranges(spark, tmp_path):
    pages = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é" * 5000), (5, "http://d", "\x1f")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    got = {r.record_id: r for r in warc.read_archives(files, split_bytes=97).collect()}
    assert len(got) == 5
    for page_id, _, html in pages:
        data, record = (html or "").encode(), got[f"{warc.RECORD_ID}{page_id}"]
        assert (record.payload_bytes, record.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert record.refers_to == (f"{warc.RECORD_ID}2" if page_id == 1 else None)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    urls = {"http://A.example.NET/en/1": "allow", "http://example.net/fr": "block", "x://example.com/de/?q": "block", "http://notexample.com/de/": "allow", None: "allow", "none": "allow", "http://net": "allow"}
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).select("row.url", "verdict").collect()
    assert {r.url: r.verdict for r in got} == urls


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    sides = [["sol", "dol", "mol"], ["kit", "bit", "fit"]]
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(sides[i % 2]) for _ in range(60))) for i in range(300)] + [(None, None), (301, "")]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    held_out = got[got["held_out"]]
    assert len(got) == 302 and held_out["score"].sum() > 0.9 * held_out["base_score"].sum()
    assert got["n_tokens"].min() == 1


def test_language_model_reads_texts_side_by_side():
    texts = [None, "Sol dol SOL", "", " \t", "dol\nkit dol \u00c9t", "kit"]
    reader = language_model.Reader(1 << 12)
    at, target, features, starts, words = reader.read(pa.array(texts, pa.string()))
    counted = language_model.word_counts(starts, words).to_pylist()
    assert at.tolist() == [0, 1, 5, 6, 7, 12, 14]
    for i, text in enumerate(texts):
        alone = reader.read(pa.array([text], pa.string()))
        assert target[at[i] : at[i + 1]].tolist() == alone[1].tolist() and alone[1][-1] == 0
        assert features[:, at[i] : at[i + 1]].tolist() == alone[2].tolist()
        found = [w.replace("SOL", "sol").replace("Sol", "sol") for w in (text or "").split()]
        assert {w["word"]: w["times"] for w in counted[i]} == {w: found.count(w) for w in found}


def test_page_text_leaves_out_the_template(spark):
    page = "<html><body><nav><a>Home</a></nav><div class='cookie-notice'>We use it</div><div class=x><h1>T &amp; {0}</h1><p>Long  text of page {0} that<br>goes on<p>More</div><footer>End</footer><script>'</p>'</script></body></html>"
    rows = [(i, f"http://h/{i}", page.replace("{0}", str(i))) for i in range(3)] + [(7, None, None), (8, "http://h/8", "plain")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T & {i}\nLong text of page {i} that goes on\nMore" for i in range(3)} | {7: "", 8: "plain"}


def test_quality_rules_on_odd_rows(docs):
    got = {r["row"]["doc_id"]: (r.n_words, r.base_failed, r.kept) for r in quality_rules.judge(docs.filter("doc_id is null or doc_id != 8")).collect()}
    assert got[1] == (200, False, True) and got[4] == got[5] == got[9] == (0, True, False) and got[7] == (2, True, False)
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_pages_are_not_shuffled_for_a_few_templates(spark):
    digits = np.random.default_rng(1).bytes(500 * 200).hex()  # text that does not compress
    rows = [(i, f"http://h/{i}", f"<html><body><div class=x><p>{digits[i * 400 : i * 400 + 400]}</p></div></body></html>") for i in range(500)]
    limit, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(limit, "20000")
    try:
        texts = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and texts.count() == 500
    finally:
        spark.conf.set(limit, before)
