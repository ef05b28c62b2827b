"""Quality rules with a ledger of failure bits.

Every rule is evaluated once for every document. The ledger keeps what was
measured and one bit for each rule that failed. A policy is a versioned set of
rules; applying another policy, or asking what each rule alone rejects, reads
the bits and never the texts again. All of it is built-in SQL functions.

NULL and empty texts measure as zero and fail the rule on short texts. Repeated
rows are judged alike; an empty table gives an empty ledger. Columns of the
input are kept apart in one struct, so their names never clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_columns import SPACE, word_list

WINDOW = 8
"""Length in words of the windows whose repeats are counted."""


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements that is true for a document that fails."""

    name: str
    fails: str


#: The place of a rule in this list is its bit. New rules go to the end, so that old ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("capitals", "100 * n_capitals > 30 * word_chars"),
    Rule("long_words", "word_chars > 40 * n_words"),
)

#: Versions of the policy: a document is rejected if any of the named rules fails.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "many_symbols", "duplicate_lines", "capitals", "long_words"),
}
CURRENT_POLICY = 2


def rule_bit(name: str) -> int:
    """The bit that a failure of the rule sets."""
    return 1 << next(i for i, rule in enumerate(RULES) if rule.name == name)


def policy_mask(version: int) -> int:
    """All bits of the rules in a policy."""
    return sum(rule_bit(name) for name in POLICIES[version])


def _words_in_repeated_windows() -> Column:
    """Words covered by windows that occur at least twice in the text.

    ``windows`` holds one hash for each window. Where some repeat, each hash is
    packed with its place, sorted so that equal ones meet, and the places of
    the repeated ones give the words covered.
    """
    covered = f"""
        transform(array(sort_array(transform(windows, (h, i) -> shiftleft(h, place_bits) | i))), s ->
          transform(array(sort_array(transform(
            filter(s, (x, i) -> coalesce(shiftright(get(s, i - 1), place_bits) = shiftright(x, place_bits), false)
                             or coalesce(shiftright(get(s, i + 1), place_bits) = shiftright(x, place_bits), false)),
            x -> x & (shiftleft(1L, place_bits) - 1)))), p ->
              aggregate(transform(p, (x, i) -> least({WINDOW}L, coalesce(get(p, i + 1) - x, {WINDOW}L))),
                        0L, (total, n) -> total + n))[0])[0]"""
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(covered)).otherwise(F.lit(0).cast("long"))


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (its columns), the measurements and ``failures`` (a bit for each failed rule)."""
    rows = docs.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = rows.select("row", word_list(body).alias("words"), lines.alias("lines"))
    windows = F.expr(
        f"if(size(words) < {WINDOW}, cast(array() as array<bigint>), "
        f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))))")
    # As a generated row the measurements are computed once; plain columns would be copied into every filter on them.
    counted = split.select("row", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(F.size("words") + F.lit(1))).cast("int").alias("place_bits"),
        windows.alias("windows"),
    ))))
    measured = counted.withColumn("n_repeat_words", _words_in_repeated_windows()).drop("windows", "place_bits")
    failures = F.lit(0).cast("long")
    for place, rule in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def passes(version: int = CURRENT_POLICY) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def keep_good(docs: DataFrame, version: int = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    return quality_ledger(docs, text).where(passes(version)).select("row.*")


def rule_ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that no other rule of the policy rejects.

    The ledger is first counted by failure bits, of which there are at most
    two to the number of rules, so the rules cost no further pass.
    """
    mask = policy_mask(version)
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    names = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(rule_bit(n)).cast("long").alias("bit")) for n in POLICIES[version]])
    each = patterns.select("failures", "n", F.explode(names).alias("r"))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failures").bitwiseAND(F.lit(mask).cast("long")) == F.col("r.bit")
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """Measurements and verdict of every document.

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated windows; ``kept`` is the current policy's verdict.
    """
    return quality_ledger(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), passes().alias("kept"), "n_capitals", "failures",
    )
