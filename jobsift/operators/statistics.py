"""Posting statistics: counts, salaries, locations, volume and duplication.

Every statistic is a grouped aggregate that Spark computes partially on each
partition before the shuffle, so the shuffle carries one row per group and
partition, however skewed the data.  Distinct counts shuffle on the
(group, value) pair first, which spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import postings as pf
from jobsift.functions import text as tx
from jobsift.operators.cleaning import is_complete

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Complete raw rows with ``searchTitle``; repeats kept.  No text cleaning."""
    return raw.where(is_complete()).withColumn("searchTitle", F.col("search_title"))


# ---------------------------------------------------------------- per title


def jobs_per_title(clean: DataFrame) -> DataFrame:
    """Clean rows per search title, repeated rows and re-seen postings included."""
    return clean.groupBy("searchTitle").agg(F.count(F.lit(1)).alias("total_jobs"))


def mean_salary_per_title(clean_raw: DataFrame) -> DataFrame:
    """Mean two-decimal salary midpoint per title, from the raw bounds.

    Hourly, monthly and yearly pay are averaged together, as the dashboard
    does; see :func:`salary_by_title_and_period` for the split.
    """
    mid = pf.midpoint_decimal(F.col("job_min_salary"), F.col("job_max_salary"))
    return (
        clean_raw.withColumn("__mid", mid)
        .groupBy("searchTitle")
        .agg(pf.mean_money(F.col("__mid")).alias("average_salary"), F.count("__mid").alias("salaried_rows"))
    )


def total_jobs(clean: DataFrame) -> DataFrame:
    """Clean rows and distinct search titles per run date."""
    return clean.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_jobs"), F.count_distinct("searchTitle").alias("titles")
    )


def sum_total_jobs(stats: DataFrame) -> DataFrame:
    """Total of ``total_jobs`` over a statistics table."""
    return stats.agg(F.sum("total_jobs").alias("total_jobs"))


def salary_by_title_and_period(clean_raw: DataFrame) -> DataFrame:
    """Midpoint statistics per (title, pay period); a null period is its own group."""
    mid = pf.midpoint_decimal(F.col("job_min_salary"), F.col("job_max_salary"))
    return (
        clean_raw.withColumn("__mid", mid)
        .groupBy("searchTitle", F.col("job_salary_period").alias("pay_period"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("__mid").alias("salaried_rows"),
            pf.mean_money(F.col("__mid")).alias("average_midpoint"),
            F.min("__mid").cast("double").alias("min_midpoint"),
            F.max("__mid").cast("double").alias("max_midpoint"),
        )
    )


def salary_by_state(clean_raw: DataFrame, period: str = "YEAR") -> DataFrame:
    """Midpoint statistics per (search title, raw state) for one pay period."""
    mid = pf.midpoint_decimal(F.col("job_min_salary"), F.col("job_max_salary"))
    return (
        clean_raw.where(
            (F.col("job_salary_period") == period)
            & F.col("job_min_salary").isNotNull()
            & F.col("job_max_salary").isNotNull()
        )
        .withColumn("__mid", mid)
        .groupBy("search_title", F.col("job_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            pf.mean_money(F.col("__mid")).alias("average_midpoint"),
            F.min("__mid").cast("double").alias("min_midpoint"),
            F.max("__mid").cast("double").alias("max_midpoint"),
        )
    )


def salary_quantiles_by_title(clean_raw: DataFrame, period: str = "YEAR") -> DataFrame:
    """Approximate quartiles of the midpoint per title (a mergeable sketch, no sort)."""
    mid = pf.salary_midpoint(F.col("job_min_salary"), F.col("job_max_salary"))
    q = F.percentile_approx("__mid", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        clean_raw.where(F.col("job_salary_period") == period)
        .withColumn("__mid", mid)
        .where(F.col("__mid").isNotNull())
        .groupBy("searchTitle")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("searchTitle", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    )


def approx_distinct_cities_by_title(clean_raw: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty raw cities per search title."""
    return clean_raw.groupBy("search_title").agg(
        F.approx_count_distinct(F.nullif(F.col("job_city"), F.lit("")), DISTINCT_RSD).alias("approx_cities")
    )


def top_employers_by_title(clean_raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` employers with most distinct postings per title, with their share."""
    rows = clean_raw.select("searchTitle", tx.strip_whitespace(F.col("employer_name")).alias("employer"), "job_id")
    per_employer = rows.groupBy("searchTitle", "employer").agg(F.count_distinct("job_id").alias("postings"))
    per_title = rows.groupBy("searchTitle").agg(F.count_distinct("job_id").alias("__title_jobs"))
    w = Window.partitionBy("searchTitle").orderBy(F.desc("postings"), F.asc("employer"))
    ranked = per_employer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.join(per_title, "searchTitle").select(
        "searchTitle",
        "rank",
        "employer",
        "postings",
        (F.col("postings") / F.col("__title_jobs")).alias("share"),
    )


# ---------------------------------------------------------------- locations


def distinct_cities_states(clean: DataFrame) -> DataFrame:
    """Distinct city and state counts by position in composed location text.

    Parts shift left when one is missing, and '' counts as a city, which is
    what the dashboard shows; :func:`raw_distinct_cities_states` gives the
    true counts.
    """
    city, state = pf.parse_location(F.col("location"))
    return clean.select(city.alias("city"), state.alias("state")).agg(
        F.count_distinct("city").alias("city"), F.count_distinct("state").alias("state")
    )


def raw_distinct_cities_states(clean_raw: DataFrame) -> DataFrame:
    """Distinct non-empty raw cities, states and (city, state) pairs."""
    city = F.nullif(F.col("job_city"), F.lit(""))
    state = F.nullif(F.col("job_state"), F.lit(""))
    return clean_raw.select(city.alias("c"), state.alias("s")).agg(
        F.count_distinct("c").alias("cities"),
        F.count_distinct("s").alias("states"),
        F.count_distinct("c", "s").alias("city_state_pairs"),
    )


def summary_statistics(clean: DataFrame) -> DataFrame:
    """Per (run_date, searchTitle): row count and mean salary midpoint, plus the
    date's distinct city and state counts over all titles.

    Salary and location are read back from the composed text, as the
    dashboard does.  One scan; every row is reduced map-side before a shuffle:

    1. to one row per (date, title, city, state) with partial sums;
    2. to one per (date, title), (date, city) and (date, state);
    3. to the titles' totals and two counts of places for each date, which
       a window over those few rows puts side by side.
    """
    low, high = pf.parse_salary(F.col("salary"))
    city, state = pf.parse_location(F.col("location"))
    sums = [F.sum(c).alias(c) for c in ("__n", "__s", "__c")]
    reduced = (
        clean.select(
            "run_date",
            "searchTitle",
            pf.midpoint_decimal(low, high).alias("__mid"),
            city.alias("__city"),
            state.alias("__state"),
        )
        .groupBy("run_date", "searchTitle", "__city", "__state")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__mid").alias("__s"), F.count("__mid").alias("__c"))
    )
    kinds = {"title": "searchTitle", "city": "__city", "state": "__state"}
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in kinds.items()]))
    distinct = (
        reduced.select("run_date", values.alias("__v"), "__n", "__s", "__c")
        .groupBy("run_date", F.col("__v.kind").alias("__kind"), F.col("__v.value").alias("__value"))
        .agg(*sums)
    )
    title = F.when(F.col("__kind") == "title", F.col("__value")).alias("searchTitle")
    totals = distinct.groupBy("run_date", "__kind", title).agg(*sums, F.count("__value").alias("__places"))
    day = Window.partitionBy("run_date")

    def places(kind: str):
        return F.max(F.when(F.col("__kind") == kind, F.col("__places"))).over(day)

    return (
        totals.withColumn("__cities", places("city"))
        .withColumn("__states", places("state"))
        .where(F.col("__kind") == "title")
        .select(
            "run_date",
            "searchTitle",
            F.col("__n").alias("total_jobs"),
            F.round(F.try_divide("__s", "__c"), 2).cast("double").alias("average_salary"),
            F.col("__cities").alias("city"),
            F.col("__states").alias("state"),
        )
    )


def statistics_report(stats: DataFrame) -> DataFrame:
    """Dashboard column names for a statistics table."""
    return stats.withColumnsRenamed(
        {
            "searchTitle": "Job Title",
            "total_jobs": "Total Number of Jobs",
            "average_salary": "Average Salary",
            "city": "Total Number of Cities",
            "state": "Total Number of States",
        }
    )


# ---------------------------------------------------------------- landing


def late_arrivals_report(raw: DataFrame) -> DataFrame:
    """Per run date: rows, rows fetched after that date, the longest delay, the late share."""
    delay = F.datediff(utc_date(F.col("fetched_at")), F.col("run_date"))
    return (
        raw.select("run_date", delay.alias("__delay"))
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__delay") > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("__delay") > 0, F.col("__delay"))), F.lit(0)).alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def posting_age_at_fetch(raw: DataFrame) -> DataFrame:
    """Rows per (search title, age bucket), age = run_date - posted date in days."""
    posted = pf.valid_date_prefix(F.col("job_posted_at_datetime_utc"))
    age = F.datediff(F.col("run_date"), posted)
    bucket = (
        F.when(posted.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 1, "0-1")
        .when(age <= 7, "2-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )
    return raw.groupBy("search_title", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def daily_posting_volume(raw: DataFrame) -> DataFrame:
    """Per (run_date, search_title): raw rows, clean rows, distinct and new postings.

    A posting is new on the earliest run_date it appears under any title.
    Rows are first reduced to one per (date, title, job) with partial counts;
    each job's first date is then a window over its reduced rows (at most
    dates x titles of them, however often the job was fetched), so the table
    is scanned once.
    """
    triples = raw.groupBy("run_date", "search_title", "job_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(is_complete()).alias("__clean")
    )
    first = F.min("run_date").over(Window.partitionBy("job_id"))
    return (
        triples.withColumn("__first", F.when(F.col("job_id").isNotNull(), first))
        .groupBy("run_date", "search_title")
        .agg(
            F.sum("__n").alias("raw_rows"),
            F.sum("__clean").alias("clean_rows"),
            F.count("job_id").alias("distinct_jobs"),
            F.count_if(F.col("run_date") == F.col("__first")).alias("new_jobs"),
        )
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON text: equal exactly when every column is equal.

    Nulls are written out (so they compare equal to each other only),
    timestamps keep their microseconds and lists keep their order.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*df.columns), options), 256)


def repeated_rows_report(raw: DataFrame) -> DataFrame:
    """Per run date: exact extra copies, re-seen postings and re-seen postings whose
    description changed since every earlier sighting.

    Copies come from one grouping on a SHA-256 digest of each whole row, so
    only the digest, not the row, is shuffled.
    Descriptions are compared by a 128-bit digest (null-safe), so long texts
    are not shuffled; each (job, description) pair's first date is reduced
    once and serves both the re-seen and the changed test.
    """
    copies = raw.select("run_date", row_digest(raw).alias("__row")).groupBy("run_date", "__row").agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_date = copies.groupBy("run_date").agg(
        F.sum("__n").alias("rows"), (F.sum("__n") - F.count(F.lit(1))).alias("extra_copies")
    )
    digest = F.when(F.col("job_description").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("text:"), F.md5(F.col("job_description")))
    )
    seen = raw.select("job_id", "run_date", digest.alias("__desc")).distinct()
    first_desc = seen.groupBy("job_id", "__desc").agg(F.min("run_date").alias("__first_desc"))
    first_job = first_desc.groupBy("job_id").agg(F.min("__first_desc").alias("__first_job"))
    per_job = (
        seen.join(first_desc, ["job_id", "__desc"])
        .join(first_job, "job_id")
        .where(F.col("job_id").isNotNull())
        .groupBy("run_date", "job_id")
        .agg(
            F.max(F.col("__first_job") < F.col("run_date")).alias("__reseen"),
            F.max(F.col("__first_desc") == F.col("run_date")).alias("__new_text"),
        )
    )
    reseen = per_job.groupBy("run_date").agg(
        F.count_if(F.col("__reseen")).alias("reseen_jobs"),
        F.count_if(F.col("__reseen") & F.col("__new_text")).alias("changed_jobs"),
    )
    return per_date.join(reseen, "run_date", "left").select(
        "run_date",
        "rows",
        "extra_copies",
        F.coalesce(F.col("reseen_jobs"), F.lit(0)).alias("reseen_jobs"),
        F.coalesce(F.col("changed_jobs"), F.lit(0)).alias("changed_jobs"),
    )


def search_title_overlap(raw: DataFrame) -> DataFrame:
    """Distinct postings found by each pair of search titles.

    Each job's title set is built with a partially aggregated ``collect_set``
    (bounded by the number of search titles), then its pairs are generated
    with array functions: no self-join.
    """
    sets = (
        raw.where(F.col("job_id").isNotNull() & F.col("search_title").isNotNull())
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_set("search_title")).alias("__titles"))
        .where(F.size("__titles") > 1)
    )
    pairs = F.flatten(
        F.transform(
            F.col("__titles"),
            lambda a: F.transform(
                F.filter(F.col("__titles"), lambda b: b > a), lambda b: F.struct(a.alias("title_a"), b.alias("title_b"))
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("__p"))
        .groupBy(F.col("__p.title_a").alias("title_a"), F.col("__p.title_b").alias("title_b"))
        .agg(F.count(F.lit(1)).alias("shared_jobs"))
    )


def title_supply_demand(plan: DataFrame, latest_raw: DataFrame, resumes: DataFrame) -> DataFrame:
    """Per planned title: distinct clean postings of the given date against resumes wanting it."""
    supply = (
        latest_raw.where(is_complete())
        .groupBy("search_title")
        .agg(F.count_distinct("job_id").alias("postings"))
    )
    demand = resumes.groupBy("search_title").agg(F.count(F.lit(1)).alias("resumes"))
    return (
        plan.select("search_title", "active")
        .join(supply, "search_title", "left")
        .join(demand, "search_title", "left")
        .select(
            "search_title",
            "active",
            F.coalesce(F.col("postings"), F.lit(0)).alias("postings"),
            F.coalesce(F.col("resumes"), F.lit(0)).alias("resumes"),
        )
        .withColumn("per_resume", F.when(F.col("resumes") > 0, F.try_divide(F.col("postings"), F.col("resumes"))))
    )


def skill_demand_by_title(raw: DataFrame) -> DataFrame:
    """Distinct postings listing each required skill, per search title (case-insensitive)."""
    skills = raw.select(
        "search_title",
        "job_id",
        F.explode(F.transform(F.col("job_required_skills"), lambda s: F.lower(F.trim(s)))).alias("skill"),
    ).where(F.col("skill").isNotNull() & (F.col("skill") != ""))
    return skills.groupBy("search_title", "skill").agg(F.count_distinct("job_id").alias("postings"))


# ---------------------------------------------------------------- boards and work mode


def remote_share_by_title(clean_raw: DataFrame) -> DataFrame:
    """Per (run_date, search_title): clean rows by work mode and the remote share.

    ``remote_share`` = remote / (remote + on-site); rows that do not say are
    counted as ``unknown`` and left out of the share (null when none say).
    """
    remote = F.col("job_is_remote")
    return (
        clean_raw.groupBy("run_date", "search_title")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(remote).alias("remote"),
            F.count_if(~remote).alias("onsite"),
            F.count_if(remote.isNull()).alias("unknown"),
        )
        .withColumn(
            "remote_share",
            F.when((F.col("remote") + F.col("onsite")) > 0, F.try_divide(F.col("remote"), F.col("remote") + F.col("onsite"))),
        )
    )


def salary_by_employment_type(clean_raw: DataFrame, period: str = "YEAR") -> DataFrame:
    """Midpoint statistics per (search title, employment type) for one pay period."""
    mid = pf.midpoint_decimal(F.col("job_min_salary"), F.col("job_max_salary"))
    return (
        clean_raw.where(F.col("job_salary_period") == period)
        .withColumn("__mid", mid)
        .where(F.col("__mid").isNotNull())
        .groupBy("search_title", F.col("job_employment_type").alias("employment_type"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            pf.mean_money(F.col("__mid")).alias("average_midpoint"),
            F.min("__mid").cast("double").alias("min_midpoint"),
            F.max("__mid").cast("double").alias("max_midpoint"),
        )
    )


def publisher_overlap(raw: DataFrame) -> DataFrame:
    """Per (run_date, search_title): distinct postings and those listed by more than one job board.

    Rows are reduced to distinct (date, title, job, board) first, then to one
    row per job with its board count, so a hot board or job is spread by the
    partial aggregates.
    """
    boards = (
        raw.where(F.col("job_id").isNotNull())
        .groupBy("run_date", "search_title", "job_id")
        .agg(F.count_distinct("job_publisher").alias("__boards"))
    )
    return boards.groupBy("run_date", "search_title").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("__boards") > 1).alias("multi_board_jobs"),
        F.max("__boards").cast("long").alias("max_boards"),
    )


def skill_salary_premium(clean_raw: DataFrame, period: str = "YEAR") -> DataFrame:
    """Mean midpoint of rows listing each skill against the title's mean midpoint.

    Over clean rows of one pay period with both bounds.  Skills are
    lower-cased and trimmed, counted once per row; ``postings`` says how many
    distinct postings of the title a skill's mean rests on.
    """
    mid = pf.midpoint_decimal(F.col("job_min_salary"), F.col("job_max_salary"))
    rows = (
        clean_raw.where(F.col("job_salary_period") == period)
        .withColumn("__mid", mid)
        .where(F.col("__mid").isNotNull())
    )
    title_mean = rows.groupBy("search_title").agg(pf.mean_money(F.col("__mid")).alias("title_average"))
    skills = F.array_distinct(
        F.filter(F.transform(F.col("job_required_skills"), lambda s: F.lower(F.trim(s))), lambda s: s.isNotNull() & (s != ""))
    )
    per_skill = (
        rows.select("search_title", "job_id", "__mid", F.explode(skills).alias("skill"))
        .groupBy("search_title", "skill")
        .agg(
            F.count_distinct("job_id").alias("postings"),
            F.count(F.lit(1)).alias("rows"),
            pf.mean_money(F.col("__mid")).alias("skill_average"),
        )
    )
    return per_skill.join(title_mean, "search_title").withColumn(
        "premium", F.round(F.col("skill_average") - F.col("title_average"), 2)
    )


def posting_lifetime(clean_raw: DataFrame) -> DataFrame:
    """How long postings stay listed, per search title.

    A posting's lifetime is the days from its first to its last sighting
    (any title); a title counts each distinct posting it found once.
    ``single_day_share`` is the share of those postings seen on one date only.
    """
    seen = clean_raw.where(F.col("job_id").isNotNull()).select("job_id", "search_title", "run_date")
    per_job = (
        seen.select("job_id", "run_date")
        .distinct()
        .groupBy("job_id")
        .agg(
            F.datediff(F.max("run_date"), F.min("run_date")).alias("__life"),
            F.count(F.lit(1)).alias("__days"),
        )
    )
    titles = seen.select("search_title", "job_id").distinct()
    return (
        titles.join(per_job, "job_id")
        .groupBy("search_title")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.round(F.avg("__life"), 2).alias("mean_lifetime_days"),
            F.max("__life").alias("max_lifetime_days"),
            F.round(F.avg((F.col("__days") == 1).cast("double")), 4).alias("single_day_share"),
        )
    )


def posting_history(clean_raw: DataFrame) -> DataFrame:
    """Every version of each posting, with the dates it was valid.

    A posting's state on a date is its last fetched row; equal times go to the
    smallest content, nulls first.  A version lasts until the content next
    changes, over dates without the posting too.  Built anew from all rows, so
    late rows correct it and repeated ones change nothing.
    """
    content = ["job_description", "job_title", "job_min_salary", "job_max_salary"]
    order = F.struct((-F.unix_micros("fetched_at")).alias("age"), *content)
    states = clean_raw.groupBy("job_id", "run_date").agg(F.min(order).alias("state"))
    fields = F.struct(*[F.col("state")[c].alias(c) for c in content])
    by_date = Window.partitionBy("job_id").orderBy("run_date")
    changed = ~F.lag("content").over(by_date).eqNullSafe(F.col("content"))
    versions = (
        states.select("job_id", "run_date", fields.alias("content"))
        .withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(by_date).cast("int"))
        .groupBy("job_id", "version")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.count(F.lit(1)).cast("int").alias("days_seen"),
            F.min("content").alias("content"),
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("version"))
    dates = ["valid_from", valid_to.alias("valid_to"), "days_seen"]
    pay_and_text = ["content.job_title", "content.job_description", "content.job_min_salary", "content.job_max_salary"]
    return versions.select("job_id", "version", *dates, *pay_and_text)
