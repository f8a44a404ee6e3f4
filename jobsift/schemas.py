"""Declared schemas of the datasets the jobs read and write.

Raw files are always read with these schemas: inference would scan the data
twice and would let one odd file change a column's type.
"""

from pyspark.sql import types as T

# The eleven posting fields a job-search API response carries and cleaning uses.
RAW_POSTING_FIELDS = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("employer_name", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_apply_link", T.StringType()),
        T.StructField("job_description", T.StringType()),
        T.StructField("job_city", T.StringType()),
        T.StructField("job_state", T.StringType()),
        T.StructField("job_country", T.StringType()),
        T.StructField("job_min_salary", T.DoubleType()),
        T.StructField("job_max_salary", T.DoubleType()),
        T.StructField("job_posted_at_datetime_utc", T.StringType()),
    ]
)

RAW_FIELD_NAMES = [f.name for f in RAW_POSTING_FIELDS.fields]

# The full landed raw posting table.
RAW_POSTINGS = T.StructType(
    RAW_POSTING_FIELDS.fields[:10]
    + [
        T.StructField("job_salary_currency", T.StringType()),
        T.StructField("job_salary_period", T.StringType()),
        T.StructField("job_posted_at_datetime_utc", T.StringType()),
        T.StructField("job_employment_type", T.StringType()),
        T.StructField("job_is_remote", T.BooleanType()),
        T.StructField("job_publisher", T.StringType()),
        T.StructField("job_required_skills", T.ArrayType(T.StringType())),
        T.StructField("search_title", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Clean posting columns, in their published order.
CLEAN_COLUMNS = [
    "id",
    "companyName",
    "title",
    "salary",
    "jobUrl",
    "location",
    "postedTime",
    "description",
    "searchTitle",
    "clean_description",
    "run_date",
]

CLEAN_POSTINGS = T.StructType([T.StructField(c, T.DateType() if c == "run_date" else T.StringType()) for c in CLEAN_COLUMNS])

# The four fields a posting must carry to be usable.
REQUIRED_RAW_FIELDS = ["employer_name", "job_title", "job_apply_link", "job_description"]

# OCR output file: one JSON document per page.
OCR_PAGE_FILE = T.StructType(
    [
        T.StructField(
            "responses",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "fullTextAnnotation",
                            T.StructType([T.StructField("text", T.StringType())]),
                        )
                    ]
                )
            ),
        )
    ]
)
