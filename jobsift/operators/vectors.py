"""Text vectors: validation, the built-in hashing encoder and pluggable encoders.

Two ways to embed text:

* :func:`hashed_vector` - a lexical stand-in encoder written entirely in
  Spark expressions (feature hashing, Weinberger et al. 2009): each token
  goes to slot ``md5(token)[:8] mod dims`` and the slot counts are scaled to
  unit length.  No Python runs on the executors.
* :func:`embed_texts` - any caller-supplied encoder, run as batch inference
  with ``predict_batch_udf``: Arrow batches, the model loaded once per Python
  worker and reused.  Distinct texts are embedded once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import ship_package_code


def hash_slot(token: Column, dims: int) -> Column:
    """Slot of a token: the first 8 hex digits of its MD5, unsigned, mod ``dims``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(dims))


def hashed_counts(tokens: Column, dims: int = 64, finish: Callable[[Column], Column] | None = None) -> Column:
    """How many tokens fall into each slot, passed through ``finish``.

    Each token is hashed once.  The slots, plus one of each slot number as a
    sentinel, are sorted and joined into one text of equally long numbers, in
    which each slot is a run of its own number; the run's length, less the
    sentinel, is the count.  So the work follows the length of the text and does
    not multiply it by ``dims``.  Null tokens give null counts.
    """
    first = 10 ** len(str(dims))  # added to slots, so that all have as many digits
    digits = len(str(first))
    slots = F.transform(tokens, lambda t: (hash_slot(t, dims) + first).cast("int"))
    ordered = F.sort_array(F.concat(slots, F.sequence(F.lit(first), F.lit(first + dims - 1))))
    runs = F.regexp_extract_all(F.array_join(ordered.cast("array<string>"), ""), F.lit(rf"([0-9]{{{digits}}})\1*"), 0)
    counts = F.transform(runs, lambda run: (F.length(run) / digits - 1).cast("int"))
    counts = F.coalesce(counts, F.array_repeat(F.lit(None).cast("int"), dims))
    if finish is None:
        return counts
    return F.transform(F.array(counts), finish)[0]  # as the element of an array, the counts are made once


def hashed_vector(tokens: Column, dims: int = 64) -> Column:
    """Unit-length slot-count vector of a token list; all zeros for no tokens."""

    def scale(counts: Column) -> Column:
        length = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda a, c: a + c.cast("double") * c.cast("double")))
        # As the element of an array, the length is computed once and not again for every slot.
        return F.transform(
            F.array(length),
            lambda n: F.transform(counts, lambda c: F.coalesce(F.try_divide(c.cast("double"), n), F.lit(0.0)).cast("float")),
        )[0]

    return hashed_counts(tokens, dims, scale)


def validate_vectors(vectors: DataFrame, known_ids: DataFrame, model: str = "enc-v2", dims: int = 64) -> DataFrame:
    """Status of every stored posting vector; anything but 'ok' is unusable.

    Checks in order: null, wrong model, wrong length, NaN element, all zeros,
    orphan (no posting with that id).
    """
    known = known_ids.select(F.col("job_id").alias("__known")).distinct()
    v = F.col("embedding")
    size = F.when(v.isNotNull(), F.size(v))
    status = (
        F.when(v.isNull(), "null")
        .when(F.col("model") != model, "wrong_model")
        .when(size != dims, "wrong_length")
        .when(F.exists(v, lambda x: F.isnan(x)), "nan")
        .when(~F.exists(v, lambda x: x != 0), "zero")
        .when(F.col("__known").isNull(), "orphan")
        .otherwise("ok")
    )
    return vectors.join(known, vectors["job_id"] == known["__known"], "left").select(
        "job_id", "model", size.alias("dims"), status.alias("status")
    )


# ---------------------------------------------------------------- encoders


class Encoder:
    """A text encoder run as batch inference.

    ``make_predict_fn(mode)`` is called once per Python worker and returns a
    function from a NumPy array of texts to an ``(n, dims)`` float array.
    ``mode`` is 'document' for postings and 'query' for resumes.
    ``needs_clean_text`` asks for query texts cleaned like posting
    descriptions; a pretrained model reads raw text and leaves it False.
    """

    name: str = "encoder"
    dims: int = 0
    batch_size: int = 256
    needs_clean_text: bool = False

    def make_predict_fn(self, mode: str) -> Callable[[np.ndarray], np.ndarray]:
        raise NotImplementedError


@dataclass
class HashingEncoder(Encoder):
    """Feature hashing in NumPy: the same vectors as :func:`hashed_vector`.

    Texts must already be cleaned (space-separated words).  It stands in for a
    pretrained model where none is available and serves as a test double for
    the batch-inference path.
    """

    name: str = "hash-64"
    dims: int = 64
    batch_size: int = 512
    needs_clean_text: bool = True

    def make_predict_fn(self, mode: str) -> Callable[[np.ndarray], np.ndarray]:
        dims = self.dims

        slots: dict[str, int] = {}

        def slot_of(token: str) -> int:
            slot = slots.get(token)
            if slot is None:
                slot = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dims
                if len(slots) < 1_000_000:
                    slots[token] = slot
            return slot

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dims), dtype=np.float32)
            for row, text in enumerate(texts):
                for token in str(text).split():
                    out[row, slot_of(token)] += 1.0
            lengths = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, lengths, out=np.zeros_like(out), where=lengths > 0)

        return predict


def embed_texts(
    df: DataFrame, text_col: str, encoder: Encoder, mode: str, out: str = "embedding", deduplicate: bool = True
) -> DataFrame:
    """Add ``out`` (``ARRAY<FLOAT>``) by running ``encoder`` over ``text_col``.

    With ``deduplicate`` each distinct text is embedded once: texts are
    deduplicated by digest, embedded, and joined back.  Null texts get a null
    vector.
    """
    from pyspark.ml.functions import predict_batch_udf

    ship_package_code()
    make = encoder.make_predict_fn
    udf = predict_batch_udf(
        lambda: make(mode), return_type=T.ArrayType(T.FloatType()), batch_size=encoder.batch_size
    )
    if not deduplicate:
        return df.withColumn(out, F.when(F.col(text_col).isNotNull(), udf(F.coalesce(F.col(text_col), F.lit("")))))
    key = F.sha2(F.col(text_col), 256)
    keyed = df.withColumn("__text_key", key)
    distinct = keyed.where(F.col(text_col).isNotNull()).select("__text_key", F.col(text_col).alias("__text"))
    distinct = distinct.dropDuplicates(["__text_key"])
    vectors = distinct.select("__text_key", udf(F.col("__text")).alias(out))
    return keyed.join(vectors, "__text_key", "left").drop("__text_key")
