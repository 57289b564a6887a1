"""Quality rules applied as a cascade that stops at the first rule a document fails.

Rules differ in what they cost and in how much they reject. Both are estimated on a bounded
sample, and the rules are then asked in the order of rejections per second: a cheap rule that
rejects much goes first, and costly rules see only what is left. The order changes the time, never
the verdict. Everything runs as built-in expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import packed, table, words

#: Characters that stand for markup, tables or code rather than prose.
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Rows on which costs and rejection rates are estimated. They steer the order only.
SAMPLE_ROWS = 1000


def with_word_array(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("words", words(F.col(text)))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows found twice or more in the text.

    Windows are hashed to 64 bits and sorted together with their positions, so equal ones become
    neighbours: n log n steps for a text of n words, however repetitive it is.
    """
    n = F.size("words")
    hashes = F.when(
        n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    )
    df = df.withColumn("windows", F.sort_array(hashes))
    repeated = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return df.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("windows")


def text_measures(df: DataFrame) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to rows with ``text``
    and ``words``. A null or empty text has no words and 0 everywhere."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return with_repeated_words(
        df.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", duplicate_lines(text))
    )


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def prose_rules() -> dict[str, Column]:
    """Conditions that reject a document, over ``text``, ``words`` and the measures."""
    n, text = F.col("n_words"), F.coalesce(F.col("text"), F.lit(""))
    return {
        "word_length": ~F.col("word_chars").between(3 * n, 12 * n),
        "symbols": 10 * F.col("n_symbols") > n,
        "duplicate_lines": 10 * F.col("n_dup_lines") > 3 * (F.regexp_count(text, F.lit("\n")) + 1),
        "few_letters": 5 * F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*?\p{L}")) < 3 * n,
        "ellipsis_lines": 10 * F.regexp_count(text, F.lit(r"(\.\.\.|…)[\x20\x09-\x0D]*(\n|$)")) > 3 * (F.regexp_count(text, F.lit("\n")) + 1),
        "filler": F.lower(text).contains("lorem ipsum"),
    }


def ranked_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected rows per second on the sample, best first."""
    sample = sample.persist()
    try:
        n = sample.count()
        value = {}
        for name, rejects in rules.items():
            began = time.perf_counter()
            hits = sample.agg(F.count_if(rejects)).first()[0]
            value[name] = hits / max(n, 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-value[name], name))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True if every rule passes. ``CASE`` stops at the first branch that holds, so later rules
    aren't computed for a document that is already rejected. A null condition doesn't reject."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name], False)
    return verdict.otherwise(True) if order else F.lit(True)


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row`` (the input row), the measures, ``base_failed`` and ``kept`` for every document.

    Null and empty texts are rejected as too short. Repeated rows are judged each by itself.
    """
    measured = lambda df: text_measures(with_word_array(packed(df, text=F.col("text"))))
    rules = prose_rules()
    order = ranked_rules(measured(docs.limit(sample_rows)), rules)
    out = measured(docs).withColumn("base_failed", base_failed())
    return out.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(rules, order)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    The row number keeps the filter above the measures. Pushed below them, it would hold a copy of a
    measure's expression for each use and compute every copy.
    """
    judged = judge(docs).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.filter(F.col("kept") & (F.col("number") >= 0)).select("row.*")
