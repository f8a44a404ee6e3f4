"""Encoders and vector checks."""

import hashlib
import math

from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import vectors as vx


def test_numpy_encoder_equals_spark_hashing(spark):
    # made-up cleaned texts, with a repeat and an empty text
    texts = ["data pipeline model", "model model sql", "", "data pipeline model", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    jvm = df.withColumn("v", vx.hashed_vector(tx.words_of(F.col("t")), 64))
    py = vx.embed_texts(jvm, "t", vx.HashingEncoder(), mode="document", out="w")
    for r in py.orderBy("i").collect():
        if r.t is None:
            assert r.w is None
            continue
        assert len(r.v) == len(r.w) == 64
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(r.v, r.w))
        assert math.isclose(sum(x * x for x in r.v), 1.0, abs_tol=1e-5) or r.t == ""


def test_counts_of_any_number_of_slots(spark):
    texts = ["a b a c a", "", "word " * 30_000, None]  # made-up texts
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for dims in (1, 7, 10, 100):
        got = df.select("i", vx.hashed_counts(tx.words_of(F.col("t")), dims).alias("n")).orderBy("i").collect()
        for text, row in zip(texts, got):
            want = [None] * dims if text is None else [0] * dims
            for word in (text or "").split():
                want[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dims] += 1
            assert row.n == want


def test_vector_status(spark):
    vectors = spark.createDataFrame(
        [
            ("a", "enc-v2", [1.0] * 64),
            ("b", "enc-v2", None),
            ("c", "enc-v1", [1.0] * 48),
            ("d", "enc-v2", [1.0] * 63),
            ("e", "enc-v2", [float("nan")] + [1.0] * 63),
            ("f", "enc-v2", [0.0] * 64),
            ("g", "enc-v2", [1.0] * 64),
        ],
        "job_id string, model string, embedding array<float>",
    )
    known = spark.createDataFrame([(k,) for k in "abcdef"], "job_id string")
    got = {r.job_id: (r.dims, r.status) for r in vx.validate_vectors(vectors, known).collect()}
    assert got == {
        "a": (64, "ok"), "b": (None, "null"), "c": (48, "wrong_model"), "d": (63, "wrong_length"),
        "e": (64, "nan"), "f": (64, "zero"), "g": (64, "orphan"),
    }


class LengthEncoder(vx.Encoder):
    """A made-up encoder: the first slot is the length of the text it was given."""

    name = "length-2"
    dims = 2

    def make_predict_fn(self, mode):
        import numpy as np

        def predict(texts):
            return np.array([[float(len(t)), 1.0 if mode == "query" else 0.0] for t in texts], dtype=np.float32)

        return predict


def test_pretrained_encoder_gets_raw_resume_text(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    from jobsift.plans import resumes

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(
        [(1, "a.txt", "The Models!", "Data Scientist", None), (2, "b.pdf", None, None, None)],
        "resume_id long, file_name string, resume_text string, search_title string, city string",
    ).write.parquet(str(folder / "resumes.parquet"))
    spark.createDataFrame(
        [(2, 1, "store://ocr/2/output-1-to-1.json", [{"fullTextAnnotation": {"text": "ocr words"}}])],
        "resume_id long, page int, uri string, responses array<struct<fullTextAnnotation: struct<text: string>>>",
    ).write.parquet(str(folder / "ocr_pages.parquet"))
    got = {r.resume_id: list(r.embedding) for r in resumes.embed_resumes(spark, str(folder), LengthEncoder()).collect()}
    assert got == {1: [11.0, 1.0], 2: [9.0, 1.0]}
