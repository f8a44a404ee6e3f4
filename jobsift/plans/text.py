"""Text jobs over posting descriptions: each cleaning step, and corpus terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import cleaning
from jobsift.plans import sql_fragments as sq
from jobsift.sources import tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.RAW_POSTINGS)


def normalize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions lower-cased with everything but a-z and whitespace deleted."""
    raw = _raw(spark, tables_dir)
    return raw.select("job_id", "job_description", tx.normalize_text(F.col("job_description")).alias("normalized"))


def tokenize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word tokens of each normalized description."""
    raw = _raw(spark, tables_dir)
    tokens = tx.tokenize(tx.normalize_text(F.col("job_description")))
    return raw.select("job_id", "job_description", tokens.alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description tokens without stop words, order and repeats kept."""
    vocab = tables.vocabulary(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    tokens = raw.select("job_id", tx.tokenize(tx.normalize_text(F.col("job_description"))).alias("tokens"))
    return vocab.with_tokens(tokens, "tokens", "kept", stop=True, lemma=False)


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-free tokens with each lexicon form replaced by its lemma."""
    vocab = tables.vocabulary(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    tokens = raw.select("job_id", tx.tokenize(tx.normalize_text(F.col("job_description"))).alias("__tokens"))
    kept = vocab.with_tokens(tokens, "__tokens", "kept", stop=True, lemma=False).drop("__tokens")
    return vocab.with_tokens(kept, "kept", "lemmas", stop=False, lemma=True)


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each description's clean_description."""
    vocab = tables.vocabulary(spark, tables_dir)
    raw = _raw(spark, tables_dir).select("job_id", "job_description")
    return vocab.with_clean_text(raw, "job_description", "clean_description")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_postings(_raw(spark, tables_dir), tables.vocabulary(spark, tables_dir))


def title_term_frequencies(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Per title, the 20 terms found in the most distinct postings, with their share."""
    clean = _clean(spark, tables_dir).select("searchTitle", "id", "clean_description")
    # A posting's texts meet before they are taken apart, so its terms are never shuffled one by one.
    texts = clean.groupBy("searchTitle", "id").agg(F.array_join(F.collect_set("clean_description"), " ").alias("__texts"))
    terms = texts.select("searchTitle", F.explode(F.array_distinct(tx.words_of(F.col("__texts")))).alias("term"))
    per_term = terms.groupBy("searchTitle", "term").agg(F.count(F.lit(1)).alias("postings"))
    per_title = clean.where(F.col("id").isNotNull()).groupBy("searchTitle").agg(F.count_distinct("id").alias("__ids"))
    w = Window.partitionBy("searchTitle").orderBy(F.desc("postings"), F.asc("term"))
    ranked = per_term.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(per_title, "searchTitle").select(
        "searchTitle", "rank", "term", "postings", (F.col("postings") / F.col("__ids")).alias("share")
    )


def description_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term of the cleaned descriptions with document and total frequency.

    Each row's words are sorted and flagged where a new term starts, so one
    explode and one partially aggregated shuffle give both counts.
    """
    clean = _clean(spark, tables_dir)
    words = F.array_sort(tx.words_of(F.col("clean_description")))
    flagged = clean.select(words.alias("__w")).select(
        F.explode(
            F.transform(
                F.col("__w"),
                lambda t, i: F.struct(
                    t.alias("term"), ((i == 0) | (t != F.get(F.col("__w"), i - 1))).cast("long").alias("first")
                ),
            )
        ).alias("__e")
    )
    return flagged.groupBy(F.col("__e.term").alias("term")).agg(
        F.sum("__e.first").alias("documents"), F.count(F.lit(1)).alias("occurrences")
    )


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

NORMALIZED_DESCRIPTIONS_SQL = f"""
SELECT job_id, job_description,
       regexp_replace(lower(job_description), '{sq.NOT_LETTER_OR_WS}', '', 'g') AS normalized
FROM job_postings_raw"""

DESCRIPTION_TOKENS_SQL = f"""
SELECT job_id, job_description, {sq.tokens('job_description')} AS tokens FROM job_postings_raw"""

STOP_WORD_FREE_TOKENS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
t AS (SELECT job_id, {sq.tokens('job_description')} AS tokens FROM job_postings_raw)
SELECT job_id, tokens, {sq.without_stop_words('tokens')} AS kept FROM t, vocab"""

LEMMATIZED_TOKENS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
t AS (SELECT job_id, {sq.without_stop_words(sq.tokens('job_description'))} AS kept FROM job_postings_raw, vocab)
SELECT job_id, kept, {sq.lemmatized('kept')} AS lemmas FROM t, vocab"""

CLEAN_DESCRIPTIONS_SQL = f"""
WITH {sq.VOCABULARY_CTE}
SELECT job_id, job_description, {sq.clean_text('job_description')} AS clean_description
FROM job_postings_raw, vocab"""

DESCRIPTION_VOCABULARY_SQL = f"""
WITH {sq.VOCABULARY_CTE},
c AS ({sq.CLEAN_POSTINGS_SELECT}),
w AS (SELECT row_number() OVER () AS rid, regexp_extract_all(clean_description, '[a-z]+') AS words FROM c),
t AS (SELECT rid, unnest(words) AS term FROM w)
SELECT term, count(DISTINCT rid) AS documents, count(*) AS occurrences FROM t GROUP BY term"""

TITLE_TERMS_SQL = f"""
WITH {sq.VOCABULARY_CTE},
c AS ({sq.CLEAN_POSTINGS_SELECT}),
t AS (SELECT DISTINCT searchTitle, id, unnest(regexp_extract_all(clean_description, '[a-z]+')) AS term FROM c),
p AS (SELECT searchTitle, term, count(*) AS postings FROM t GROUP BY ALL),
n AS (SELECT searchTitle, count(DISTINCT id) AS ids FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY searchTitle ORDER BY postings DESC, term) AS rank FROM p)
SELECT r.searchTitle, CAST(rank AS INT) AS rank, term, postings, postings / ids AS share
FROM r JOIN n USING (searchTitle) WHERE rank <= 20"""
