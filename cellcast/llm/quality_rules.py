"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit, next to the measurements it used. A
policy is a set of rules, so a new policy version, or what a rule alone costs, is a bitwise
question to the stored ledger and needs no text. Only built-in column functions are used, and
nothing is shuffled to fill the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Name and failing condition of each rule; its place is its bit. Append only, so that stored bits keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}
BASE = ("too_few_words", "repeated_phrases")
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines", "capitals", "word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def with_value(value: Column, use) -> Column:
    """Evaluate ``value`` once and pass it to ``use``, however often that refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        # Sorted window starts; each adds the words up to the next start, three at most.
        following = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0), lambda n, x: n + x)

    def repeats(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        def starts(ordered: Column) -> Column:
            key = F.transform(ordered, lambda w: w["hash"])
            same = F.zip_with(F.slice(key, 1, F.size(key) - 1), F.slice(key, 2, F.size(key) - 1), lambda a, b: a == b)
            either = F.zip_with(F.concat(F.array(F.lit(False)), same), F.concat(same, F.array(F.lit(False))), lambda a, b: a | b)
            found = F.filter(F.zip_with(ordered, either, lambda w, hit: F.when(hit, w["at"])), lambda at: at.isNotNull())
            return with_value(F.sort_array(found), covered)

        return with_value(F.sort_array(windows), starts)

    def count(hashes: Column) -> Column:
        ordered = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeats(ordered))

    def windows(w: Column) -> Column:
        n = F.size(w) - 2
        pairs = F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.zip_with(pairs, F.slice(w, 3, n), lambda ab, c: F.xxhash64(ab["a"], ab["b"], c))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(with_value(windows(words), count))


def measure(documents: DataFrame) -> DataFrame:
    """The measurements of every whole text; a null text has no words and no lines."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    parts = documents.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    without = lambda characters: F.length("text") - F.length(F.translate("text", characters, ""))
    return parts.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - without(WHITE)).cast("bigint").alias("word_chars"),
        without(SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        without(CAPITALS).cast("bigint").alias("n_capitals"),
    )


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the failure bits, of every document; reads ``doc_id`` and ``text``."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return measure(documents).withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def apply_policy(entries: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = entries.groupBy(failed.alias("bits")).count()  # at most one row for each set of rules
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in POLICIES[policy]]))
    each = counts.select("bits", "count", rules.alias("r")).select("bits", "count", "r.rule", "r.bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure and judge all documents under policy v1."""
    judged = apply_policy(ledger(read_table(spark, tables_dir, "documents")), "v1")
    base_failed = F.col("failed").bitwiseAND(F.lit(mask(BASE))) != 0
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), "kept", "failed"
    )
