"""Quality rules as a ledger: every rule is evaluated once, policies are applied later.

The ledger holds each text's measurements and one integer, ``failed_rules``, with a bit
for each rule that the text fails. A policy is a named, versioned set of rules; whether a
text passes is one bitwise AND, so policies can be changed, compared and taken apart
(:func:`ablation`) without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``bit`` is its fixed place in the ledger."""

    bit: int
    name: str
    fails: Callable[[], Column]


RULES = (
    Rule(0, "too_few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_phrases", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule(3, "repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule(4, "shouting", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    Rule(5, "long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
    Rule(6, "exclamations", lambda: 10 * F.col("n_exclamations") > 3 * F.col("n_words")),
)
BASE_RULES = ("too_few_words", "repeated_phrases")

#: Policies by version. Every policy contains the base rules.
POLICIES = {
    "base-1": BASE_RULES,
    "web-1": tuple(r.name for r in RULES),
}


def policy_mask(rule_names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(rule_names))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in ``window``-word phrases found twice or more in the text.

    Phrases are first compared by 32 bits of their hash, packed above their position so
    that one sort of integers brings equal ones together; the few that meet another are
    then compared word by word.
    """
    n_phrases = F.size(words) - (window - 1)
    position = F.lit((1 << 31) - 1)

    def phrase(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(window)]

    def meets_neighbour(items: Column, value: Callable[[Column], Column]) -> Column:
        return F.filter(items, lambda x, i: (value(F.get(items, i - 1)) == value(x)) | (value(F.get(items, i + 1)) == value(x)))

    packed = F.transform(F.sequence(F.lit(0), n_phrases - 1),
                         lambda i: F.shiftleft(F.xxhash64(*phrase(i)), 31).bitwiseOR(i.cast("long")))
    alike = _with(F.sort_array(packed), lambda p: meets_neighbour(p, lambda x: F.shiftright(x, 31)))
    exact = F.transform(alike, lambda x: _with(
        x.bitwiseAND(position).cast("int"), lambda i: F.struct(F.array(*phrase(i)).alias("phrase"), i.alias("i"))))
    repeated = _with(F.sort_array(exact), lambda p: meets_neighbour(p, lambda x: x["phrase"]))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = _with(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(window), x - F.coalesce(F.get(s, i - 1), x - window))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return F.when(n_phrases < 2, F.lit(0).cast("long")).otherwise(covered)


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct; NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("long")

    def count_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, f"[{pattern}]+", "")).cast("long")

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        count_without(r"\x20\x09-\x0D").alias("word_chars"),
        count(r"#*$%&|<>").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count("!").alias("n_exclamations"),
    )


def rule_ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: the id, the measurements and ``failed_rules``.

    NULL and empty texts have no words and fail ``too_few_words``. Other input columns are
    left out, so none can clash with the ledger's.
    """
    measured = df.select(F.col(id_col), measurements(F.col(text_col)).alias("m"))
    flat = measured.select(id_col, "m.w.*", "m.l.*", "m.word_chars", "m.n_symbols", "m.n_capitals", "m.n_exclamations")
    failed = F.lit(0).cast("long")
    for rule in rules:
        failed = failed.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return flat.withColumn("failed_rules", failed)


def passes(policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row passes a policy, given by version or as rule names."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(names, rules))) == 0


def ablation(ledger: DataFrame, policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does: texts failing it, and texts that only it rejects.

    Columns ``rule``, ``n_failed`` and ``n_only``: dropping the rule from the policy would
    let ``n_only`` more texts pass.
    """
    names = POLICIES[policy] if isinstance(policy, str) else policy
    mask = policy_mask(names, rules)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    chosen = [r for r in rules if r.name in names]
    sums = counts.select(F.explode(F.array(*(F.struct(
        F.lit(r.name).alias("rule"),
        F.when(F.col("failed").bitwiseAND(F.lit(1 << r.bit)) != 0, F.col("count")).otherwise(0).alias("n_failed"),
        F.when(F.col("failed") == (1 << r.bit), F.col("count")).otherwise(0).alias("n_only")) for r in chosen))).alias("r"))
    return sums.groupBy("r.rule").agg(F.sum("r.n_failed").alias("n_failed"), F.sum("r.n_only").alias("n_only"))
