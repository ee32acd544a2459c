"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and one
64-bit mask with a bit per failed rule.  A policy is a named, versioned set of rules:
applying one is a bitwise test on the stored mask, so texts are never read again when a
policy changes.  What each rule costs a policy is worked out from the counts per mask, of
which there are few whatever the corpus size.

Defined results: a null or empty text has no words and fails ``too_short``; copies and
repeated ids are judged row by row; an empty table gives an empty ledger; columns of the
input are carried in the struct ``row`` and cannot clash with the ledger's own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import WHITE_RUN, filled, let, read_table, split_words, word_hashes

WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; true means the document fails."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a name and a version."""

    name: str
    version: int
    rules: tuple[str, ...]


#: A rule's place in this list is its bit in the mask, so new rules are added at the end.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 60 * m["word_chars"]),
    Rule("word_length", lambda m: m["word_chars"] > 30 * m["n_words"]),
)
BASE = Policy("base", 1, ("too_short", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(rule.name for rule in RULES))


def measure(text: Column) -> Column:
    """All measurements of a text, as one struct."""
    text = filled(text)
    return let(split_words(text), lambda words: let(_lines_with_a_word(text), lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_of(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _count_of(text, r"\P{Lu}+").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        let(_repeated_places(words), _covered).alias("n_repeat_words"))))


def _count_of(text: Column, others: str) -> Column:
    """How many characters are left without those that ``others`` matches."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def _lines_with_a_word(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, WHITE_RUN, "") != "")


def _repeated_places(words: Column) -> Column:
    """The places of the windows of words that occur at least twice, in text order.

    Sorting whole hashes with their places brings equal windows together and still tells
    where they were.
    """
    def repeated(windows: Column) -> Column:
        twice = F.filter(windows, lambda x, i: (x["hash"] == F.get(windows, i + 1)["hash"])
                         | (x["hash"] == F.get(windows, i - 1)["hash"]))
        return F.sort_array(F.transform(twice, lambda x: x["place"]))

    return let(let(word_hashes(words, WINDOW), lambda hashes: F.sort_array(F.transform(
        hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("place"))))), repeated)


def _covered(places: Column) -> Column:
    """The words under windows at sorted ``places``, each word once."""
    steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def failures(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The mask of a document: bit k is set when rule k fails."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return bits


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
           carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` as a struct ``row`` (of the columns in ``carry``, default all), ``measured`` and ``failed``."""
    kept = docs.columns if carry is None else carry
    judged = let(measure(docs[text]), lambda m: F.struct(m.alias("measured"), failures(m, rules).alias("failed")))
    return (docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), judged.alias("judged"))
            .select("row", "judged.measured", "judged.failed"))


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    place = {rule.name: 1 << k for k, rule in enumerate(rules)}
    return sum(place[name] for name in set(policy.rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablations(judged: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each policy and rule: documents that fail it, and those that only it rejects.

    Dropping the rule from the policy would let exactly ``only_this`` documents back in.
    """
    cases = [(p.name, p.version, rule.name, mask(p, rules), 1 << k)
             for p in policies for k, rule in enumerate(rules) if rule.name in p.rules]
    case = F.explode(F.array(*[F.struct(
        F.lit(name).alias("policy"), F.lit(version).alias("version"), F.lit(rule).alias("rule"),
        F.lit(all_bits).cast("long").alias("all_bits"), F.lit(bit).cast("long").alias("bit"))
        for name, version, rule, all_bits, bit in cases]))
    per_mask = judged.groupBy("failed").agg(F.count("*").alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("case.all_bits"))
    return (per_mask.select("failed", "n", case.alias("case"))
            .groupBy("case.policy", "case.version", "case.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("case.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(hit == F.col("case.bit"), F.col("n")).otherwise(0)).alias("only_this")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the standard policy."""
    rows = ledger(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return rows.select("row.doc_id", "measured.*", (~passes(BASE)).alias("base_failed"),
                       passes(STANDARD).alias("kept"), "failed")


def passing(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    return ledger(docs).where(passes(policy)).select("row.*")
