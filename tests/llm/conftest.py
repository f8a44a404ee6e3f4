import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(*rows):
        rows = [(*row, None)[:3] for row in rows]
        rows = [(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")

    return make


@pytest.fixture
def table_folder(tmp_path):
    """Write a DataFrame as a table of a new folder and return the folder."""

    def write(name, df):
        df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
