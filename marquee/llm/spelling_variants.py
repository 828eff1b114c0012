"""Spelling variants: words that differ by one character, and the common form behind each rare one.

Words are found through an index of variable-length grams. A gram is what is left of a word around a
gap: its first and last characters. One edit falls into one part of a word and affects every gram
that covers it, so the gaps of a word's grams together cover the whole word: whatever the edit, at
least one gram is not affected and stands in both words' lists. How long a gram is depends on how
common it is: grams shared by more than LIST_WORDS words are pruned from the dictionary, and those
words get two longer grams instead, each with half of the gap. So lists stay short however many
words there are. Words in one list are compared exactly.

All work is on distinct words, which are few against the text. NULL texts and words are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, join_side

#: Runs of ASCII letters and the accented letters of Western European languages.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 7
MIN_OCCURRENCES = 2
#: A form is at least so many times as common as its variant.
FORM_RATIO = 10
LIST_WORDS = 64

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every word of the whole texts, with A to Z in lower case."""
    lowered = F.translate(F.col("text").cast("string"), _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n``, of words with MIN_CHARS and MIN_OCCURRENCES or more."""
    return words.filter(F.char_length("word") >= MIN_CHARS).groupBy("word") \
        .agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_OCCURRENCES)


def _with_grams(gaps: DataFrame) -> DataFrame:
    """Each row's gram as a hash: the first ``left`` and last ``right`` characters of the word."""
    ends = [F.substring("word", F.lit(1), F.col("left")), F.right("word", F.col("right"))]
    return gaps.withColumn("gram", F.xxhash64("size", "left", "right", *ends))


def _halved(gaps: DataFrame) -> DataFrame:
    """Two rows for each, whose gaps are the first and the second half of its gap."""
    gap = F.col("size") - F.col("left") - F.col("right")
    first = F.ceil(gap / 2).cast("int")
    halves = F.array(F.struct("left", (F.col("right") + gap - first).alias("right")),
                     F.struct((F.col("left") + first).alias("left"), "right"))
    return gaps.withColumn("half", F.explode(halves)) \
        .select("word", "n", "size", "longer", "half.left", "half.right")


def gram_lists(words: DataFrame) -> DataFrame:
    """The index: ``word``, ``n``, ``longer`` and ``gram``, one row for each gram of a word.

    A word stands among those of its own ``size`` and, as the ``longer`` one, among words with one
    character less, where its gaps are one character wider.
    """
    length = F.char_length("word")
    classes = F.array(F.struct(length.alias("size"), F.lit(False).alias("longer")),
                      F.struct((length - 1).alias("size"), F.lit(True).alias("longer")))
    gaps = words.withColumn("class", F.explode(classes)).select(
        "word", "n", "class.size", "class.longer", F.lit(0).alias("left"), F.lit(0).alias("right"))
    done = []
    while True:
        indexed = _with_grams(_halved(gaps))
        divisible = F.col("size") - F.col("left") - F.col("right") > 1
        common = checkpointed(indexed.filter(divisible).groupBy("gram").count()
                              .filter(F.col("count") > LIST_WORDS).select("gram"))
        if common.isEmpty():
            return reduce(DataFrame.unionByName, [*done, indexed]) \
                .select("word", "n", "longer", "gram")
        pruned = join_side(common)
        done.append(indexed.join(pruned, "gram", "left_anti"))
        gaps = indexed.join(pruned, "gram", "left_semi")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all pairs, in both directions, that differ by exactly
    one inserted, deleted or replaced character."""
    lists = checkpointed(gram_lists(words))
    one, other = lists.alias("one"), lists.alias("other")
    found = one.join(other, (F.col("one.gram") == F.col("other.gram"))
                     & (F.col("one.word") < F.col("other.word"))
                     & ~(F.col("one.longer") & F.col("other.longer"))
                     & (F.levenshtein("one.word", "other.word", 1) == 1))
    ends = [F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{b}.word").alias("other"),
                     F.col(f"{b}.n").alias("other_n"))
            for a, b in (("one", "other"), ("other", "one"))]
    return found.select(F.inline(F.array(*ends))).repartition("word").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms lead in the end. Each step leads to a word at least
    FORM_RATIO times as common, so there are few."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    roots = steps
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(join_side(onward), "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"),
                                     F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For every distinct ``word`` with its occurrences ``n``: ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``.

    ``n_near`` counts the near words. The most common of them (the first in character order, if
    several are) is the word's ``form`` if it is FORM_RATIO times as common or more, else NULL.
    ``root`` is the last word that the forms lead to, or the word itself.
    """
    words = checkpointed(counts.select("word", "n").filter("word IS NOT NULL AND n IS NOT NULL"))
    best = F.struct((-F.col("other_n")).alias("rank"), "other")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(best).alias("best"))
    known = words.join(near, "word", "left")
    common = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    judged = checkpointed(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = _follow(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
