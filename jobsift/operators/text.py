"""Corpus cleaning with stop-word and lexicon tables of any size.

The stop words and the lexicon are tables, not constants.  Word lists of a
language (their row count is checked first) are held in the plan as constants,
so cleaning stays a narrow, JVM-only projection with no shuffle, in batches and
streams alike.  For still larger tables the tokens are exploded and joined to
the vocabulary (broadcast while the vocabulary fits a checked bound, salted
otherwise), then regrouped in their original order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.session import ensure_checkpoint_dir

# Rows up to which a vocabulary table is held in the plan: about 50 MB each,
# more than the word forms of a full dictionary.
INLINE_STOP_WORDS = 1_000_000
INLINE_LEXICON = 1_000_000
# Vocabulary rows up to which the join path broadcasts the vocabulary.
BROADCAST_VOCABULARY = 2_000_000
# Salt buckets for the join path when the vocabulary is too large to broadcast.
VOCABULARY_SALT = 32


@dataclass
class Vocabulary:
    """Stop words and a form -> lemma lexicon for cleaning text.

    Build it with :meth:`from_tables`; small tables are held inline
    (``stop_words`` / ``lexicon``), large ones as DataFrames.
    """

    stop_words: list[str] | None = field(default_factory=list)
    lexicon: dict[str, str] | None = field(default_factory=dict)
    stop_words_df: DataFrame | None = None
    lexicon_df: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        stop_words: DataFrame,
        lexicon: DataFrame,
        inline_stop_words: int = INLINE_STOP_WORDS,
        inline_lexicon: int = INLINE_LEXICON,
    ) -> "Vocabulary":
        """Load ``stop_words(word)`` and ``lexicon(form, lemma)`` tables.

        One bounded collect per table: at most ``inline_* + 1`` rows ever
        reach the driver, and more than that selects the join path.
        """
        words = stop_words.select(F.col("word").cast("string").alias("word")).where(F.col("word").isNotNull())
        lex = lexicon.select(F.col("form").cast("string"), F.col("lemma").cast("string")).where(F.col("form").isNotNull())
        word_rows = words.limit(inline_stop_words + 1).collect()
        lex_rows = lex.limit(inline_lexicon + 1).collect() if len(word_rows) <= inline_stop_words else None
        if lex_rows is not None and len(lex_rows) <= inline_lexicon:
            return cls(stop_words=sorted({r.word for r in word_rows}), lexicon={r.form: r.lemma for r in lex_rows})
        return cls(stop_words=None, lexicon=None, stop_words_df=words.distinct(), lexicon_df=lex)

    @classmethod
    def load(cls, spark: SparkSession, stop_words_path: str, lexicon_path: str) -> "Vocabulary":
        return cls.from_tables(spark.read.parquet(stop_words_path), spark.read.parquet(lexicon_path))

    @property
    def inline(self) -> bool:
        return self.stop_words is not None and self.lexicon is not None

    # -- Column forms, available when the vocabulary is inline -------------

    def tokens(self, c: Column, stop: bool = True, lemma: bool = True) -> Column:
        """Clean tokens of raw text ``c`` (inline vocabulary only)."""
        return self.transform_tokens(tx.tokenize(tx.normalize_text(c)), stop, lemma)

    def transform_tokens(self, tokens: Column, stop: bool = True, lemma: bool = True) -> Column:
        if not self.inline:
            raise ValueError("vocabulary is too large to inline; use the DataFrame methods")
        if stop:
            tokens = tx.remove_stop_words(tokens, self.stop_words)
        if lemma:
            tokens = tx.lemmatize(tokens, self.lexicon)
        return tokens

    # -- DataFrame forms, for any vocabulary size ---------------------------

    def with_tokens(self, df: DataFrame, tokens_col: str, out: str, stop: bool = True, lemma: bool = True) -> DataFrame:
        """Add ``out``: the token list ``tokens_col`` without stop words and lemmatized."""
        if self.inline:
            return df.withColumn(out, self.transform_tokens(F.col(tokens_col), stop, lemma))
        return self._by_join(df, tokens_col, out, stop, lemma)

    def with_clean_tokens(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        """Add ``out``: the cleaned token list of raw text ``text_col``."""
        if self.inline:
            return df.withColumn(out, self.tokens(F.col(text_col)))
        tmp = f"__{out}_raw_tokens"
        staged = df.withColumn(tmp, tx.tokenize(tx.normalize_text(F.col(text_col))))
        return self._by_join(staged, tmp, out, True, True).drop(tmp)

    def with_clean_text(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        """Add ``out``: cleaned words of ``text_col`` joined by single spaces."""
        if self.inline:
            return df.withColumn(out, tx.join_tokens(self.tokens(F.col(text_col))))
        tmp = f"__{out}_tokens"
        return self.with_clean_tokens(df, text_col, tmp).withColumn(out, tx.join_tokens(F.col(tmp))).drop(tmp)

    def _table(self) -> DataFrame:
        stop = self.stop_words_df.select(F.col("word"), F.lit(True).alias("__stop"))
        lex = self.lexicon_df.select(F.col("form").alias("word"), F.col("lemma").alias("__lemma"))
        return stop.join(lex, "word", "full_outer")

    def _by_join(self, df: DataFrame, tokens_col: str, out: str, stop: bool, lemma: bool) -> DataFrame:
        key = "__jobsift_row"
        # Row ids must be identical in both branches below, so the numbered
        # rows are materialized once in the shared checkpoint folder.
        ensure_checkpoint_dir(df.sparkSession)
        base = df.withColumn(key, F.monotonically_increasing_id()).checkpoint(eager=True)
        exploded = base.select(key, F.posexplode(F.col(tokens_col)).alias("__pos", "__tok"))
        vocab = self._table()
        if vocab.limit(BROADCAST_VOCABULARY + 1).count() <= BROADCAST_VOCABULARY:
            joined = exploded.join(F.broadcast(vocab), exploded["__tok"] == vocab["word"], "left")
        else:
            salt = F.pmod(F.xxhash64(key, "__pos"), F.lit(VOCABULARY_SALT))
            salted = exploded.withColumn("__salt", salt)
            copies = vocab.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(VOCABULARY_SALT - 1))))
            joined = salted.join(
                copies, (salted["__tok"] == copies["word"]) & (salted["__salt"] == copies["__salt"]), "left"
            )
        if stop:
            joined = joined.where(~F.coalesce(F.col("__stop"), F.lit(False)))
        word = F.coalesce(F.col("__lemma"), F.col("__tok")) if lemma else F.col("__tok")
        regrouped = joined.groupBy(key).agg(
            F.array_sort(F.collect_list(F.struct(F.col("__pos"), word.alias("w")))).alias("__items")
        )
        result = base.join(regrouped, key, "left")
        words = F.coalesce(F.transform(F.col("__items"), lambda x: x["w"]), F.array().cast("array<string>"))
        return result.withColumn(out, F.when(F.col(tokens_col).isNotNull(), words)).drop(key, "__items")
