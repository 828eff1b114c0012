"""Secret scan over a trigram inverted index, in DataFrame functions only.

Each rule's regular expression yields a Boolean query over trigrams that every match must
contain: all of some groups, of each group any literal, of a literal all trigrams. The index holds
a posting ``(trigram, text)`` for the trigrams that some rule asks for; intersecting the postings
gives the texts worth searching, and only there does the rule's expression run. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex_syntax
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, join_side, read_table, text_or_empty

#: More alternative literals than this are not followed.
ALTERNATIVES = 64
#: Matches that are gone through at a time.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Of ``pattern``'s leftmost non-overlapping matches those count whose
    group ``value`` (0: the match) has at least ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


#: A greedy run of one class that is long enough is the same run that a pattern without the
#: length would find, so 'access' and 'hex' carry their least length in the pattern.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", value=2, least=12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repo_token", "(?:ghp|gho|ghs|ghu)_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES


def mandatory_literals(pattern: str) -> list[set[str]]:
    """Groups of lower-case literals of three characters or more; every match of ``pattern``
    contains, whatever its case, at least one literal of each group."""
    groups: list[set[str]] = []

    def close(literals: set[str]) -> None:
        shortest = {a for a in literals if not any(b != a and b in a for b in literals)}
        if min(map(len, shortest)) >= 3:
            groups.append(shortest)

    def exact(items) -> set[str] | None:
        """All texts that the items match, in lower case; None if there are too many."""
        out = {""}
        for op, arg in items:
            if op is ops.LITERAL:
                one = {chr(arg).lower()}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
                one = {chr(a).lower() for _, a in arg}
            elif op is ops.SUBPATTERN:
                one = exact(arg[3])
            elif op is ops.BRANCH:
                branches = [exact(b) for b in arg[1]]
                one = None if None in branches else set().union(*branches)
            elif op is ops.MAX_REPEAT and arg[1] <= 1:
                one = exact(arg[2])
                one = one and (one if arg[0] else one | {""})
            else:
                one = None
            if one is None or len(out) * len(one) > ALTERNATIVES:
                return None
            out = {a + b for a in out for b in one}
        return out

    def walk(items) -> None:
        run = {""}
        for item in items:
            one = exact([item])
            if one is not None and len(run) * len(one) <= ALTERNATIVES:
                run = {a + b for a in run for b in one}
                continue
            close(run)
            run = one or {""}
            if one is None and item[0] is ops.SUBPATTERN:
                walk(item[1][3])
        close(run)

    walk(regex_syntax.parse(pattern))
    return groups


def trigrams(literal: str) -> set[str]:
    return {literal[i:i + 3] for i in range(len(literal) - 2)}


def postings(texts: DataFrame, grams: Sequence[str]) -> DataFrame:
    """The inverted index of ``texts`` (key, lowered) for ``grams``: one row (trigram, key) for
    each trigram that a text contains."""
    found = F.array_compact(F.array(*[
        F.when(F.contains(F.col("lowered"), F.lit(g)), F.lit(g)) for g in grams]))
    return texts.select("key", F.explode(found).alias("trigram"))


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Intersect the postings: the keys of texts that a rule with mandatory trigrams may match,
    with ``kinds``, the list of those rules."""
    queries = {r.kind: groups for r in rules if (groups := mandatory_literals(r.pattern))}
    grams = sorted({g for groups in queries.values() for group in groups
                    for literal in group for g in trigrams(literal)})
    if not grams:
        return texts.select("key", F.array().cast("array<string>").alias("kinds")).limit(0)
    held = postings(texts, grams).groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for kind, groups in queries.items():
        each = [reduce(Column.__or__, [F.size(F.array_except(
            F.array(*map(F.lit, sorted(trigrams(literal)))), "held")) == 0 for literal in group])
            for group in groups]
        kinds.append(F.when(reduce(Column.__and__, each), F.lit(kind)))
    return held.select("key", F.array_compact(F.array(*kinds)).alias("kinds")) \
        .filter(F.size("kinds") > 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, total: Callable[[Column], Column],
             combine: Callable[[Column, Column], Column],
             within: Callable[[Column, Column], Column]) -> Column:
    """One array from the arrays that ``within`` makes of each block of ``items`` and of the total of
    the items before it. Growing an array copies it, so that only short ones are grown."""
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
            done, F.array(combine(F.element_at(done, -1), total(block)))))
        return _let(before, lambda at: F.flatten(F.transform(
            blocks, lambda block, number: within(block, F.get(at, number)))))

    return _let(F.transform(numbers, lambda n: F.slice(items, n * BLOCK + 1, F.lit(BLOCK))), joined)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of a rule as structs (start, kind number, end), by start.

    The texts between matches and the matches alternate, so that their lengths give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    steps = F.transform(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("hit")),
        lambda s: F.struct(
            F.length(s["gap"]).alias("gap"), F.coalesce(F.length(s["hit"]), F.lit(0)).alias("hit"),
            (F.length(F.regexp_extract(s["hit"], rule.pattern, rule.value)) >= max(rule.least, 1))
            .alias("counts")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + item["hit"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            item["counts"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            .alias("spans"))

    def within(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), step,
                           lambda s: s["spans"])

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda sum_, s: sum_ + s["gap"] + s["hit"])

    found = _let(steps, lambda s: _running(s, length, lambda a, b: a + b, within))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` as a struct ``row``, with ``text`` (NULL as '') and ``secrets``: all spans as
    structs (start, kind, end) by start, then rule; kind is the rule's place in ``rules``, places
    count characters and end is exclusive."""
    keyed = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text")) \
        .withColumn("key", F.md5(F.col("text").cast("binary")))
    texts = docs.select(text_or_empty().alias("text")).select(
        F.md5(F.col("text").cast("binary")).alias("key"), F.lower("text").alias("lowered"))
    found = join_side(checkpointed(candidates(texts, rules)))
    indexed = {r.kind for r in rules if mandatory_literals(r.pattern)}
    spans = [F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule, i))
             if rule.kind in indexed else _spans(F.col("text"), rule, i)
             for i, rule in enumerate(rules)]
    each = [F.coalesce(s, F.array().cast("array<struct<start:int,kind:int,end:int>>"))
            for s in spans]
    return keyed.join(found, "key", "left").select(
        "row", "text", F.array_sort(F.concat(*each)).alias("secrets"))


def _listed(spans: Column, kinds: Sequence[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, more_rules: Sequence[Rule] = MORE_RULES) -> DataFrame:
    """Per document: doc_id, the number of base spans of each kind, a digest of the base spans
    and the list of all spans as ``kind:start:end``."""
    rules = [*BASE_RULES, *more_rules]
    kinds = [r.kind for r in rules]
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))
    of_each = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(of_each, i))).cast("long")
              .alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    return find_secrets(docs, rules).select(
        F.col("row.doc_id").alias("doc_id"), *counts,
        F.sha2(_listed(base, kinds).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets"), kinds).alias("spans"))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES,
                   mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping secrets share one mark. Texts
    without secrets, NULL among them, stay as they are."""
    text = F.col("text")

    def within(block: Column, at: Column) -> Column:
        """The texts between the secrets of a block, each with a mark after it. They are cut from the
        block's own part of the text, as finding a place means reading up to it."""
        def cut(part: Column) -> Column:
            def step(state: Column, s: Column) -> Column:
                between = F.substring(part, state["at"] - at + 1, s["start"] - state["at"])
                return F.struct(
                    F.greatest(state["at"], s["end"]).alias("at"),
                    F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(between, F.lit(mark))))
                    .otherwise(state["out"]).alias("out"))

            start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("out"))
            return F.aggregate(block, start, step, lambda s: s["out"])

        return _let(F.substring(text, at + 1, last_end(block) - at), cut)

    def last_end(block: Column) -> Column:
        return F.array_max(F.transform(block, lambda s: s["end"]))

    parts = _running(F.col("secrets"), last_end, F.greatest, within)
    redacted = F.concat(F.array_join(parts, ""),
                        F.substring(text, last_end(F.col("secrets")) + 1, F.length(text)))
    found = find_secrets(docs, rules)
    changed = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("row.text"))
    return found.select(*[changed.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                          for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, tables_dir, "documents"))
