"""Licenses and notices in texts, found by ordered signature rules.

Texts become lower-case words joined by single spaces.  Hundreds of patterns
look for licenses there, each only in texts that contain its keyword, the
longest part that every match must have.  Rules are ordered by how sure their
evidence is: a detection goes if a detection at least as sure covers it, so
"MIT License" inside the text of that license is not counted again.  Phrases
marked as such are reported wherever they stand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import read, stored
from jobsift.llm.license_rules import LEVELS, PHRASES

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stems that most keywords share; a text with none of them, nor any keyword without one, is not searched.
STEMS = ("licen", "permi", "copyright", "reserved", "cc by", "creative", "gpl", "apache", "opensource org", "gnu ", "public domain")


@dataclass(frozen=True)
class Rule:
    """A pattern over whole words; lower levels are surer, and phrases always stay."""

    label: str
    pattern: str
    level: int
    phrase: bool = False

    @property
    def keyword(self) -> str:
        """The longest part outside groups, classes and repetitions, best one with a stem: every match contains it."""
        plain, before = self.pattern, None
        while plain != before:
            before, plain = plain, re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?", "\0", plain)
        plain = re.sub(r"\[[^]]*\](?:[?*+]|\{[^}]*\})?|.(?:[?*]|\{[^}]*\})", "\0", plain)
        return max(plain.split("\0"), key=lambda part: (any(stem in part for stem in STEMS), len(part)))

    @property
    def stem(self) -> str:
        return next((stem for stem in STEMS if stem in self.keyword), self.keyword)


def parse_rules(lines: list[str], level: int, phrase: bool = False) -> list[Rule]:
    return [Rule(*line.split(": ", 1), level, phrase) for line in lines]


#: Phrases stand with the names of licenses.
RULES = tuple(
    rule for level, (lines, _) in enumerate(LEVELS) for rule in parse_rules(lines, level)
) + tuple(parse_rules(PHRASES.strip().split("\n"), 3, phrase=True))


def joined_words(text: Column) -> Column:
    """Lower-case words with one space before, between and behind them."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS, " ")
    return F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _n_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: tuple[Rule, ...]) -> Column:
    """Per rule and match in order: the words passed since the match before it, and the match's own."""
    table = F.array(
        *[F.struct(F.lit(i).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(rf"\G(?s:.*?)(?<= )({r.pattern})(?= )").alias("pattern")) for i, r in enumerate(rules)]
    )

    def matches(rule: Column) -> Column:
        def every(group: int) -> Column:
            return F.regexp_extract_all(words, rule["pattern"], F.lit(group))

        return F.transform(
            F.arrays_zip(every(0).alias("through"), every(1).alias("match")),
            lambda m, i: F.struct(
                rule["rule"].alias("rule"), i.alias("number"),
                _n_spaces(m["through"]).alias("passed"), (_n_spaces(m["match"]) + 1).alias("length"),
            ),
        )

    found = F.flatten(F.transform(F.filter(table, lambda rule: F.contains(words, rule["keyword"])), matches))
    likely = reduce(Column.__or__, [F.contains(words, F.lit(stem)) for stem in sorted({rule.stem for rule in rules})])
    return F.when(likely, found)


def scan(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` numbered by ``row`` (``row, doc, n_words``, without the text), and what was found in them.

    Detections: ``row, rule`` (its place in ``rules``), ``start`` and ``end`` in words
    (from 0, end excluded).  Null texts have no words.
    """
    worded = docs.select(F.struct(F.lit(0).alias("__"), *[c for c in docs.columns if c != text]).alias("doc"), joined_words(F.col(text)).alias("words"))
    rows = stored(
        worded.select(
            F.monotonically_increasing_id().alias("row"), "doc", (_n_spaces(F.col("words")) - 1).alias("n_words"),
            _detections(F.col("words"), rules).alias("found"),
        )
    )
    levels, phrases = (F.array(*[F.lit(getattr(rule, field)) for rule in rules])[F.col("rule")] for field in ("level", "phrase"))
    in_text = Window.partitionBy("row", "rule").orderBy("number")
    placed = (
        rows.select("row", F.explode("found").alias("m")).select("row", "m.*").repartition("row")
        .withColumn("end", F.sum("passed").over(in_text))
        .select("row", "rule", (F.col("end") - F.col("length")).alias("start"), "end", levels.alias("level"), phrases.alias("phrase"))
    )
    # Detections before a row in this order start no later; if one ends no earlier, it covers the row.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "level", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*[F.max(F.when(F.col("level") <= level, F.col("end"))).over(before) for level in range(len(LEVELS))])
    found = (
        placed.withColumn("reach", reach[F.col("level")])
        .where(F.col("phrase") | F.col("reach").isNull() | (F.col("reach") < F.col("end")))
        .select("row", "rule", "start", "end")
    )
    return rows.select("row", "doc", "n_words"), found


def license_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every row of ``documents``, places of the marked phrases, and how sure the best sign is."""
    rows, found = scan(read(spark, tables_dir, "documents").select("doc_id", "text"))
    label, phrase, sure = (
        F.array(*[F.lit(value) for value in values])[F.col("rule")]
        for values in ([r.label for r in RULES], [r.phrase for r in RULES], [LEVELS[r.level][1] for r in RULES])
    )

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    by_row = found.groupBy("row").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        listed(F.when(phrase, label)).alias("base_labels"),
        listed(label).alias("labels"),
        F.max(sure).alias("score"),
    )
    return rows.join(by_row, "row", "left").select(
        "doc.doc_id", F.col("n_words").cast("long"), F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
