"""Reading resume uploads and OCR output files.

* :func:`scan_uploads` - every file one folder down, whatever its name, as
  uploads arrive: ``<resume_id>/<file name>``.
* :func:`scan_text_resumes` - text uploads read whole (one row per file),
  ``resume_id`` from the file name.
* :func:`scan_pdf_uploads` - PDF uploads as bytes, for an OCR service.
* :func:`scan_ocr_files` - OCR output JSON files (one document per page,
  possibly spanning lines), with ``resume_id`` and ``page`` from the path
  ``<resume_id>/output-<p>-to-<p>.json`` or ``<resume_id>/<p>.json``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from jobsift.operators.resumes import ocr_text
from jobsift.schemas import OCR_PAGE_FILE
from jobsift.session import ship_package_code

# Folders that one task lists and reads.
FOLDERS_PER_TASK = 1000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local or any store that Arrow knows) and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    system, root = fs.FileSystem.from_uri(path)
    return system, root.rstrip("/")


class UploadReader(DataSourceReader):
    """Lists the folders once; each task lists and reads the files of its own folders."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def partitions(self) -> list[InputPartition]:
        system, root = open_folder(self.path)
        found = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        folders = sorted(info.base_name for info in found if info.type == fs.FileType.Directory)
        # Few folders still make several tasks.
        size = min(FOLDERS_PER_TASK, max(1, len(folders) // 16))
        return [InputPartition(folders[at : at + size]) for at in range(0, len(folders), size)] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, root = open_folder(self.path)
        for folder in partition.value:
            for info in system.get_file_info(fs.FileSelector(f"{root}/{folder}")):
                if info.type == fs.FileType.File:
                    with system.open_input_stream(info.path, compression=None) as stream:
                        yield folder, info.base_name, stream.read()


class UploadSource(DataSource):
    """Files one folder down, with their folder and name as written."""

    @classmethod
    def name(cls) -> str:
        return "uploads"

    def schema(self) -> str:
        return "folder string, file_name string, content binary"

    def reader(self, schema) -> DataSourceReader:
        return UploadReader(self.options)


def scan_uploads(spark: SparkSession, path: str) -> DataFrame:
    """``(resume_id, file_name, resume_text)`` of every file ``<resume_id>/<file name>`` under ``path``.

    Spark's own file scans leave out names that start with ``_`` or ``.``; people
    name their files as they like, so this one takes every name.  Texts are
    returned whole and unchanged, except that invalid UTF-8 is replaced.
    """
    ship_package_code()
    spark.dataSource.register(UploadSource)
    files = spark.read.format("uploads").option("path", path).load()
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select(F.col("folder").try_cast("bigint").alias("resume_id"), "file_name", text.alias("resume_text"))


def decoded(path: Column) -> Column:
    """A file path or name as it was written; Spark's file metadata percent-encodes it."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def scan_text_resumes(spark: SparkSession, path: str) -> DataFrame:
    """``(resume_id, file_name, resume_text)`` of every text file under ``path``."""
    df = spark.read.text(path, wholetext=True).withColumn("file_name", decoded(F.col("_metadata.file_name")))
    return df.select(
        F.regexp_extract("file_name", r"^(.*?)(\.[^.]*)?$", 1).alias("resume_id"),
        "file_name",
        F.col("value").alias("resume_text"),
    )


def scan_pdf_uploads(spark: SparkSession, path: str) -> DataFrame:
    """``(resume_id, file_name, content)`` of every PDF under ``path``."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(path)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return df.select(F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1).alias("resume_id"), name.alias("file_name"), "content")


def scan_ocr_files(spark: SparkSession, path: str) -> DataFrame:
    """``(resume_id, page, uri, text)`` of every OCR output file under ``path``."""
    df = (
        spark.read.schema(OCR_PAGE_FILE)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(path)
        .withColumn("uri", F.col("_metadata.file_path"))
    )
    page = F.regexp_extract("uri", r"/(?:output-([0-9]+)-to-\1|([0-9]+))\.json$", 1)
    page_alt = F.regexp_extract("uri", r"/([0-9]+)\.json$", 1)
    return df.select(
        F.regexp_extract("uri", r"/([^/]+)/[^/]+$", 1).try_cast("bigint").alias("resume_id"),
        F.coalesce(F.nullif(page, F.lit("")), F.nullif(page_alt, F.lit(""))).try_cast("int").alias("page"),
        "uri",
        ocr_text().alias("text"),
    )
