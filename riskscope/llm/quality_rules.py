"""Quality rules for text: a table of thresholds, compiled into one projection of built-in functions.

Counts of a text (words, symbols, stop words, repeated lines and so on) are compared with each other in
whole thousandths, so a document exactly at a limit passes everywhere. No row leaves its task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are separated by blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words so frequent in English, German, French and Spanish that running text can't do without them.
STOP_WORDS = (
    "a and as at be by for from in is it of on or that the this to was with "
    "auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et la le les par pas pour que qui sur un une "
    "al con como de del el en es la las lo los no para por que se su un una y"
).split()
WINDOW = 5
#: The bits that hold a window's place beside half its hash.
PLACE = (1 << 31) - 1


@dataclass(frozen=True)
class Rule:
    """``count`` must be ``least`` to ``most``: as it is or, with ``of``, in thousandths of that other count.

    Documents of fewer than ``from_words`` words are too short to judge and pass.
    """

    name: str
    count: str
    of: str | None = None
    least: int | None = None
    most: int | None = None
    from_words: int = 0

    def failed(self) -> Column:
        value, unit = (F.col(self.count), F.lit(1)) if self.of is None else (1000 * F.col(self.count), F.col(self.of))
        outside = [value < self.least * unit] if self.least is not None else []
        outside += [value > self.most * unit] if self.most is not None else []
        return (F.col("n_words") >= self.from_words) & reduce(Column.__or__, outside, F.lit(False))


#: What no text may fail, whatever else is asked of it.
BASE_RULES = (
    Rule("too few words", "n_words", least=10),
    Rule("repeated passages", "n_repeat_words", "n_words", most=200),
)
RULES = (
    Rule("word length", "word_chars", "n_words", least=3000, most=10_000),
    Rule("symbols", "n_symbols", "n_words", most=100),
    Rule("few letters", "n_letters", "word_chars", least=600),
    Rule("no running text", "n_stop_words", "n_words", least=50, from_words=50),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=300, from_words=50),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_letters", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def _words(text: str) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _twins(name: str, alike, value) -> Column:
    """``value`` of all elements of a sorted array that are like the one before or after them."""
    element = F.col(name)
    later = F.filter(F.when(F.size(element) > 1, F.sequence(F.lit(1), F.size(element) - 1)), lambda n: alike(element[n], element[n - 1]))
    return F.array_distinct(F.flatten(F.transform(later, lambda n: F.array(value(element[n - 1]), value(element[n])))))


def text_counts(documents: DataFrame) -> DataFrame:
    """The documents with ``COUNTS`` of their texts; columns of these names in the input are replaced.

    ``n_lines`` counts the lines that hold a word and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words in windows of ``WINDOW`` words that occur twice or more, the first
    occurrence included. A null text has no words and all its counts are 0.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "row", "text", F.translate("text", SPACE, "").alias("letters"), _words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
    )
    rows = rows.select(
        "row", "text", F.size("words").alias("n_words"), F.length("letters").alias("word_chars"),
        (F.length("letters") - F.length(F.translate("letters", SYMBOLS, ""))).alias("n_symbols"),
        F.length(F.regexp_replace("letters", r"\P{L}+", "")).alias("n_letters"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Half a hash and the place of each window, in one number: after sorting, windows that may be equal are neighbours.
    places = F.when(F.col("n_words") > WINDOW, F.sequence(F.lit(0), F.col("n_words") - WINDOW))
    hashed = F.transform(places, lambda n: F.xxhash64(*(F.col("hashes")[n + k] for k in range(WINDOW))).bitwiseAND(~PLACE).bitwiseOR(n))
    rows = rows.withColumn("hashed", F.sort_array(hashed)).drop("hashes")
    rows = rows.withColumn("likely", _twins("hashed", lambda x, y: x.bitwiseXOR(y) <= PLACE, lambda x: x.bitwiseAND(PLACE).cast("int"))).drop("hashed")
    # Only these are compared word by word.
    rows = rows.withColumn("words", F.when(F.size("likely") > 0, _words("text"))).drop("text")
    windows = F.transform("likely", lambda n: F.struct(F.concat_ws(" ", *(F.col("words")[n + k] for k in range(WINDOW))).alias("window"), n.alias("place")))
    rows = rows.withColumn("windows", F.sort_array(windows)).drop("words", "likely")
    repeats = F.sort_array(_twins("windows", lambda w, v: w.window == v.window, lambda w: w.place))
    rows = rows.withColumn("repeats", repeats).drop("windows")
    repeats = F.col("repeats")
    reach = F.transform(repeats, lambda place, n: F.coalesce(F.least(F.get(repeats, n + 1) - place, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.coalesce(F.aggregate(reach, F.lit(0), lambda total, more: total + more), F.lit(0))
    rows = rows.withColumn("n_repeat_words", covered)
    return rows.select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in COUNTS), *(F.col(c).cast("long").alias(c) for c in COUNTS))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of ``text_counts`` fails."""
    return F.array_compact(F.array(*(F.when(rule.failed(), rule.name) for rule in rules)))


def judge(documents: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_counts`` with ``base_failed``, ``failed`` (names of all failed rules) and ``kept``.

    Columns of these names in the input are replaced. Null, empty and blank texts fail for having no words.
    Rows that repeat a doc_id are judged each by its own text.
    """
    counted = text_counts(documents)
    judged = counted.withColumns({"base_failed": F.size(failed_rules(base)) > 0, "failed": failed_rules(base + rules)})
    return judged.withColumn("kept", F.size("failed") == 0)


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """Counts of every document's text, and whether it passes the rules."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
