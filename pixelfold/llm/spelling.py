"""Groups spelling variants: words that differ from a much more frequent one by a single letter.

Words are arranged in a trie by how many letters they have of a first group, a second group and so on. One
letter more, less or replaced changes at most two of these counts, one up and one down by one. So a word's near
words are found by a depth-first search that may leave the word's own path once for a surplus and once for a
deficit; the words at the leaves it reaches are compared letter by letter.

The trie is cut below its first levels into parts that fit into a task. A word is sent to its own part and to
those that the allowed differences lead to, a number that depends on the levels cut off and not on the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.common import saved
from pixelfold.session import ship_package

#: Groups of letters in the order of the trie's levels. A further level counts all other letters.
GROUPS = ("e", "n", "t", "i", "a", "s", "r", "o", "d", "l", "h", "c", "u", "m", "g", "y", "p", "b", "f", "w", "vk")
LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a variant its form is.
TIMES = 10
#: Words that a part of the trie should hold at most.
PART_WORDS = 1 << 15
#: Words from which on a branch of the trie is divided.
BRANCH_WORDS = 64
#: Levels that may be cut off, all of one letter.
CUT_LEVELS = 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word``: every occurrence of a word of at least ``least`` letters, with A to Z in lower case. A word is a
    run of Latin letters that no letter precedes or follows. Null texts have none."""
    found = F.regexp_extract_all("text", F.lit(f"(?<!{LETTERS}){LETTERS}{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def letters_of(word: Column, letter: str) -> Column:
    return F.length(word) - F.length(F.replace(word, F.lit(letter)))


def part_keys(counts: list[Column]) -> Column:
    """The parts to search for a word with these first counts: its own, and those reached with a surplus of one
    letter, alone or before a deficit of one. Of two near words that are apart, the one that comes first finds the
    other this way, so no pair is found twice."""
    keys = [F.struct(F.concat_ws(".", *counts).alias("part"), F.lit(0).alias("spent"))]
    for i in range(len(counts)):
        more = [c + 1 if k == i else c for k, c in enumerate(counts)]
        keys.append(F.struct(F.concat_ws(".", *more).alias("part"), F.lit(1).alias("spent")))
        for j in range(i + 1, len(counts)):
            less = [c - 1 if k == j else c for k, c in enumerate(more)]
            keys.append(F.when(counts[j] > 0, F.struct(F.concat_ws(".", *less).alias("part"), F.lit(2).alias("spent"))))
    return F.array_compact(F.array(*keys))


def one_apart(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one letter replaced or one added."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :]  # replaced, or added
    return len(b) == len(a) + 1


class CountTrie:
    """The trie of one part, below its first ``cut`` levels: nested dictionaries by count. A branch with few words is not
    divided further; it lists its words by their halves, of which one letter more, less or replaced leaves one as it is."""

    def __init__(self, cut: int, words: list[tuple[str, int]]):
        self.codes = {ord(c): None for group in GROUPS[:cut] for c in group} | {ord(c): group[0] for group in GROUPS[cut:] for c in group}
        self.levels = [group[0] for group in GROUPS[cut:]]
        self.top = self.branch([(self.counts(word), word, n) for word, n in words], 0)

    def counts(self, word: str) -> list[int]:
        grouped = word.translate(self.codes)
        counts = [*map(grouped.count, self.levels)]
        counts.append(len(grouped) - sum(counts))
        return counts

    def branch(self, entries: list[tuple], level: int) -> dict | tuple[dict]:
        found: dict = {}
        if len(entries) > BRANCH_WORDS and level <= len(self.levels):
            for entry in entries:
                found.setdefault(entry[0][level], []).append(entry)
            return {count: self.branch(below, level + 1) for count, below in found.items()}
        for entry in entries:
            word = entry[1]
            # Words of this length look for it, and words one letter shorter.
            for half in {(len(word) - 1) // 2, (len(word) - 2) // 2}:
                found.setdefault((word[:half], 0), []).append(entry)
                found.setdefault((word[len(word) - half :], 1), []).append(entry)
        return (found,)

    def near(self, words: list[tuple[str, int]], spent: int) -> Iterator[tuple[str, int, str, int]]:
        """For each of ``words`` those of this part that :func:`part_keys` lets it find, both with their counts. ``spent`` is
        1 after a surplus and 2 after a deficit too. Words on the same path are searched for together."""
        open_ = [([(self.counts(word), word, n) for word, n in words], self.top, 0, spent)]
        while open_:
            asked, node, level, used = open_.pop()
            if isinstance(node, tuple):
                for entry in asked:
                    word = entry[1]
                    half = (len(word) - 1) // 2
                    halves = node[0].get((word[:half], 0), ()), node[0].get((word[len(word) - half :], 1), ())
                    for _, other, n in {e[1]: e for found in halves for e in found if used or e > entry}.values():
                        if one_apart(word, other):
                            yield word, entry[2], other, n
                continue
            by_count: dict[int, list] = {}
            for entry in asked:
                by_count.setdefault(entry[0][level], []).append(entry)
            for count, some in by_count.items():
                if count in node:
                    open_.append((some, node[count], level + 1, used))
                if not used:
                    if count + 1 in node:
                        open_.append((some, node[count + 1], level + 1, 1))
                elif used == 1 and count - 1 in node:
                    open_.append((some, node[count - 1], level + 1, 2))


NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def part_searcher(cut: int):
    def run(part: pa.Table) -> pa.Table:
        words: tuple[list, list, list] = ([], [], [])
        for word, n, spent in zip(*(part[c].to_pylist() for c in ("word", "n", "spent"))):
            words[spent].append((word, n))
        trie, found = CountTrie(cut, words[0]), ([], [], [])
        for spent, asked in enumerate(words):
            for word, n, other, other_n in trie.near(asked, spent):
                for column, values in zip(found, ((word, other), (other, word), (other_n, n))):
                    column += values
        return pa.table([pa.array(c, f.type) for c, f in zip(found, NEAR)], NEAR)

    return run


def cut_level(words: DataFrame, levels: list[Column], most: int) -> int:
    """The fewest levels, two at least, below which no part of the trie holds more than ``most`` words."""
    named = words.select(*[c.alias(f"l{i}") for i, c in enumerate(levels)])
    sizes = named.rollup(*named.columns).agg(F.count("*").alias("n"), F.grouping_id().alias("rolled"))
    # One row per level: the words of its largest part.
    largest = {len(levels) - r.rolled.bit_length(): r.n for r in sizes.groupBy("rolled").agg(F.max("n").alias("n")).collect()}
    return next((k for k in range(2, len(levels)) if largest.get(k, 0) <= most), len(levels))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of the distinct words in ``word, n`` that are one inserted,
    deleted or replaced letter apart."""
    levels = [letters_of(F.col("word"), group) for group in GROUPS[:CUT_LEVELS]]
    cut = cut_level(words, levels, part_words)
    sent = words.select("word", "n", F.explode(part_keys(levels[:cut])).alias("key")).select("word", "n", "key.part", "key.spent")
    ship_package(words.sparkSession)
    return sent.groupBy("part").applyInArrow(part_searcher(cut), "word string, near string, near_n long")


def spelling_forms(occurrences: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every distinct ``word`` that occurs at least twice and has at least
    seven letters.

    ``n_near`` counts the listed words that are one letter apart. ``form`` is the most frequent of them (of several the
    first in code-point order) if it occurs at least ``times`` as often, else null, and ``form_n`` its count. ``root`` is
    where the forms lead to in the end: the word itself if it has none. Null words are ignored.
    """
    counts = occurrences.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    counts = saved(counts.where(F.col("n") >= LEAST_COUNT), "word-counts")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = -F.col("best.less") >= times * F.col("n")
    listed = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    listed = saved(listed, "word-forms")
    return listed.join(roots(listed, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(listed: DataFrame, times: int) -> DataFrame:
    """``word, root`` of all words with a form. Each step doubles how far the forms are followed; since a form occurs
    ``times`` as often as its variant, few steps reach the end."""
    links = listed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, followed = listed.agg(F.max("n")).first()[0] or 0, 1
    while LEAST_COUNT * times ** (followed + 1) <= most:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        followed *= 2
    return links
