"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, independently of the Spark code, what each job
returns; the tests run it with DuckDB over the same tables and compare.
"""

from jobsift.functions.text import WHITESPACE_CLASS

NOT_WS = f"[^{WHITESPACE_CLASS}]"
NOT_LETTER_OR_WS = f"[^a-z{WHITESPACE_CLASS}]"


def has_text(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{NOT_WS}'), false)"


COMPLETE = " AND ".join(has_text(c) for c in ("employer_name", "job_title", "job_apply_link", "job_description"))

LOCATION = "concat_ws(' - ', nullif(job_city, ''), nullif(job_state, ''), nullif(job_country, ''))"


def money(x: str) -> str:
    return f"round(CAST({x} AS DECIMAL(38,6)), 2)"


def amount_text(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace(CAST({money(x)} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    )


SALARY = (
    f"coalesce({amount_text('job_min_salary')}, 'None') || ' - ' || coalesce({amount_text('job_max_salary')}, 'None')"
)


def midpoint_decimal(lo: str, hi: str) -> str:
    return f"round(({money(lo)} + {money(hi)}) * 0.5, 2)"


def part(text: str, index: int) -> str:
    """0-based ' - ' part of composed text."""
    return f"string_split({text}, ' - ')[{index + 1}]"


VOCABULARY_CTE = (
    "vocab AS (SELECT (SELECT coalesce(list(word), []) FROM stop_words) AS stops, "
    "(SELECT map(coalesce(list(form), []), coalesce(list(lemma), [])) FROM lexicon) AS lex)"
)


def tokens(x: str) -> str:
    return f"regexp_extract_all(regexp_replace(lower({x}), '{NOT_LETTER_OR_WS}', '', 'g'), '[a-z]+')"


def without_stop_words(toks: str) -> str:
    return f"list_filter({toks}, lambda t: NOT list_contains(vocab.stops, t))"


def lemmatized(toks: str) -> str:
    return f"list_transform({toks}, lambda t: coalesce(map_extract(vocab.lex, t)[1], t))"


def clean_text(x: str) -> str:
    """Cleaned text of column ``x``; needs ``vocab`` in the FROM clause."""
    return f"array_to_string({lemmatized(without_stop_words(tokens(x)))}, ' ')"


CLEAN_POSTINGS_SELECT = f"""
SELECT job_id AS id, employer_name AS companyName, job_title AS title, {SALARY} AS salary,
       job_apply_link AS jobUrl, {LOCATION} AS location, job_posted_at_datetime_utc AS postedTime,
       job_description AS description, search_title AS searchTitle,
       {clean_text('job_description')} AS clean_description, run_date
FROM job_postings_raw, vocab
WHERE {COMPLETE}
"""


def cosine_score(a: str, b: str) -> str:
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    return (
        f"round((1 + list_dot_product({da}, {db}) / (sqrt(list_dot_product({da}, {da})) * "
        f"sqrt(list_dot_product({db}, {db})))) / 2, 6)"
    )


def usable(v: str) -> str:
    d = f"CAST({v} AS DOUBLE[])"
    return (
        f"({v} IS NOT NULL AND len({v}) > 0 AND list_dot_product({d}, {d}) > 0 "
        f"AND NOT isnan(list_dot_product({d}, {d})))"
    )


def candidates_cte(day: str) -> str:
    """``cand``: distinct clean posting rows of one date (``day`` is a SQL expression)."""
    return f"""cand AS (
  SELECT DISTINCT job_id AS id, employer_name AS companyName, job_title AS title, {SALARY} AS salary,
         job_apply_link AS jobUrl, {LOCATION} AS location, job_posted_at_datetime_utc AS postedTime,
         job_description AS description, search_title AS searchTitle, run_date
  FROM job_postings_raw WHERE run_date = {day} AND {COMPLETE})"""


LATEST_DAY_CTE = "latest AS (SELECT max(run_date) AS day FROM job_postings_raw)"

def top_k_hits_ctes(dims: int | None = None, k: int = 3) -> str:
    """CTEs ending in ``hits``: each resume's k best candidate rows of the latest date."""
    length = f" AND len(embedding) = {dims}" if dims else ""
    return f"""{LATEST_DAY_CTE},
{candidates_cte('(SELECT day FROM latest)')},
pv AS (SELECT job_id AS id, embedding FROM posting_vectors
       WHERE model = 'enc-v2' AND {usable('embedding')}{length}),
rv AS (SELECT resume_id, embedding FROM resume_vectors WHERE model = 'enc-v2' AND {usable('embedding')}{length}),
q AS (SELECT r.resume_id, r.search_title, r.city, rv.embedding
      FROM resumes r JOIN rv USING (resume_id) WHERE r.search_title IS NOT NULL),
pairs AS (
  SELECT q.resume_id, c.*, {cosine_score('q.embedding', 'pv.embedding')} AS similarity_score
  FROM q JOIN cand c ON c.searchTitle = q.search_title
                   AND (q.city IS NULL OR {part('c.location', 0)} = q.city)
         JOIN pv ON pv.id = c.id
  WHERE len(q.embedding) = len(pv.embedding)),
hits AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY resume_id
                                      ORDER BY similarity_score DESC, id, description, companyName, title,
                                               location, salary, jobUrl) AS INT) AS rank
    FROM pairs WHERE similarity_score IS NOT NULL AND NOT isnan(similarity_score))
  WHERE rank <= {k})"""


def explained_hits_ctes(dims: int | None = None, resumes: str = "resumes") -> str:
    """CTEs ending in ``explained``: hits with clean texts, shared words and coverage.

    ``resumes`` is the table or subquery with the resumes' texts.
    """
    resume_words = f"list_distinct(coalesce({lemmatized(without_stop_words(tokens('r.resume_text')))}, []))"
    posting_words = f"list_distinct(regexp_extract_all({clean_text('h.description')}, '[a-z]+'))"
    return f"""{VOCABULARY_CTE},
{top_k_hits_ctes(dims)},
words AS (
  SELECT h.*, r.resume_text, {clean_text('h.description')} AS clean_description,
         {resume_words} AS rw, {posting_words} AS jw
  FROM hits h JOIN {resumes} r USING (resume_id), vocab),
explained AS (
  SELECT *, list_slice(list_sort(list_intersect(rw, jw)), 1, 10) AS shared,
         CASE WHEN len(jw) = 0 THEN 0
              ELSE CAST((200 * len(list_intersect(rw, jw)) + len(jw)) // (2 * len(jw)) AS INT) END AS coverage
  FROM words)"""


MATCHING_POINTS = (
    "'- Shared keywords: ' || array_to_string(shared, ', ') || chr(10) || '- Coverage: ' "
    "|| CAST(coverage AS VARCHAR) || '% of posting terms'"
)


def mean_money(mid: str) -> str:
    """Exact mean of two-decimal amounts rounded half-up to cents, as a double.

    DuckDB averages decimals in floating point, so the mean is computed from
    the integer sum of cents: round(s / n) = floor((2s + n) / 2n) for s >= 0.
    """
    s = f"sum(CAST({mid} * 100 AS HUGEINT))"
    n = f"count({mid})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {s} >= 0 THEN CAST((2 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 "
        f"ELSE -CAST((-2 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 END"
    )
