"""Explaining matches: prompts, deterministic explanations and generated text.

The default explanation needs no model: two bullets naming the shared
keywords of the resume and the posting and the share of the posting's terms
the resume covers, computed with array functions.  A caller-supplied text
generator can replace it; it runs after top-k, over the few hits only, with
a bounded call rate.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import text as tx
from jobsift.session import ship_package_code

# Default explanation prompt; {resume} and {job} are the two slots.
DEFAULT_PROMPT = (
    "Resume:\n{resume}\n\nJob description:\n{job}\n\n"
    "List two short bullet points naming keywords and skills found in both."
)
_RESUME_HEADING, _JOB_HEADING, _REQUEST = re.split(r"\{resume\}|\{job\}", DEFAULT_PROMPT)
SHARED_KEYWORDS = 10

_SLOT = re.compile(r"\{(resume|job)\}")


def fill_template(template: str, resume: Column, job: Column) -> Column:
    """The template with its ``{resume}`` and ``{job}`` slots filled.

    The template is split into literal pieces in Python, so the inserted
    texts are copied as they are: braces or percent signs in them mean
    nothing.  A null text is inserted as ''.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        pieces.append(F.lit(template[pos : m.start()]))
        pieces.append(F.coalesce(resume if m.group(1) == "resume" else job, F.lit("")))
        pos = m.end()
    pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def keyword_overlap(resume_tokens: Column, posting_clean: Column) -> tuple[Column, Column]:
    """(shared, coverage): up to 10 sorted shared words and the covered share in %."""
    r = F.array_distinct(resume_tokens)
    j = F.array_distinct(tx.words_of(posting_clean))
    common = F.array_intersect(F.coalesce(r, F.array().cast("array<string>")), j)
    shared = F.slice(F.array_sort(common), 1, SHARED_KEYWORDS)
    share = F.try_divide(F.size(common).cast("decimal(20,0)") * 100, F.size(j).cast("decimal(20,0)"))
    coverage = F.when(F.size(j) == 0, F.lit(0)).otherwise(F.round(share, 0).cast("int"))
    return shared, coverage


def matching_points(shared: Column, coverage: Column) -> Column:
    """The two-line explanation text."""
    return F.concat(
        F.lit("- Shared keywords: "),
        F.array_join(shared, ", "),
        F.lit("\n- Coverage: "),
        coverage.cast("string"),
        F.lit("% of posting terms"),
    )


def explain_hits(hits: DataFrame, resume_tokens_col: str, clean_description_col: str) -> DataFrame:
    """Add ``shared``, ``coverage`` and ``matching_points`` to each hit."""
    shared, coverage = keyword_overlap(F.col(resume_tokens_col), F.col(clean_description_col))
    return (
        hits.withColumn("shared", shared)
        .withColumn("coverage", coverage)
        .withColumn("matching_points", matching_points(F.col("shared"), F.col("coverage")))
    )


def template_generator(prompt: str) -> str:
    """An offline generator: two bullets built from the texts in a ``DEFAULT_PROMPT``.

    It stands in for a hosted language model, so the generated-explanation
    path can run without a network.
    """
    # The posting's text is cleaned and has no line breaks, so the last heading is the template's own.
    resume, _, rest = prompt.rpartition(_JOB_HEADING)
    known = set(re.findall("[a-z]+", resume.removeprefix(_RESUME_HEADING).lower()))
    job = set(re.findall("[a-z]+", rest.removesuffix(_REQUEST).lower()))
    common = ", ".join(sorted(job & known)) or "no common terms"
    return f"- Both mention: {common}\n- Posting terms checked: {len(job)}"


def generate_explanations(
    prompts: DataFrame,
    generator: Callable[[str], str] = template_generator,
    calls_per_second: float | None = 5.0,
    max_parallel: int = 4,
) -> DataFrame:
    """Run ``generator`` on each ``prompt`` with a bounded total call rate.

    The prompts are spread over at most ``max_parallel`` tasks, and each
    task waits between calls, so the service sees at most ``calls_per_second``
    calls per second in total.  With ``calls_per_second=None``, for generators
    that run locally, neither limit applies.  Generation is a side effect that repeats when
    a task is retried, so callers should write the result before reusing it.
    """
    ship_package_code()
    per_task_interval = max_parallel / calls_per_second if calls_per_second else 0.0
    schema = T.StructType([*prompts.schema.fields, T.StructField("explanation", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for prompt in batch["prompt"]:
                wait = last + per_task_interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                out.append(generator(prompt) if prompt is not None else None)
            yield batch.assign(explanation=out)

    limited = prompts.repartition(max_parallel) if calls_per_second else prompts
    return limited.mapInPandas(run, schema)


def resume_skill_gaps(resumes: DataFrame, clean_raw: DataFrame, vocabulary, top: int = 5) -> DataFrame:
    """Per resume with text, the ``top`` skills most demanded by its wanted title that it lacks.

    ``resumes`` has ``resume_id, searchTitle, resume_text``, as ``load_resumes`` gives them.

    Demand is the number of distinct clean postings of the title listing the
    skill (lower-cased, trimmed).  A skill is covered when every word of it,
    cleaned like the text, is among the resume's cleaned words; skills with
    no words after cleaning are left out.  Ties go by skill name.  The
    resume side joins the per-title skill table, which holds one row per
    distinct (title, skill) whatever the posting count.
    """
    listed = F.array_distinct(
        F.filter(F.transform(F.col("job_required_skills"), lambda s: F.lower(F.trim(s))), lambda s: s.isNotNull() & (s != ""))
    )
    demand = (
        clean_raw.select("search_title", "job_id", F.explode(listed).alias("skill"))
        .groupBy("search_title", "skill")
        .agg(F.count_distinct("job_id").alias("postings"))
    )
    demand = vocabulary.with_clean_tokens(demand, "skill", "__skill_words").where(F.size("__skill_words") > 0)
    people = resumes.where(F.col("searchTitle").isNotNull() & F.col("resume_text").isNotNull())
    people = vocabulary.with_clean_tokens(people, "resume_text", "__words").select(
        "resume_id", F.col("searchTitle").alias("search_title"), F.array_distinct("__words").alias("__words")
    )
    gaps = people.join(demand, "search_title").where(
        ~F.forall(F.col("__skill_words"), lambda w: F.array_contains(F.col("__words"), w))
    )
    w = Window.partitionBy("resume_id").orderBy(F.desc("postings"), F.asc("skill"))
    return (
        gaps.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("resume_id", "rank", "skill", "postings")
    )
