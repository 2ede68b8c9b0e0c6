"""Small document tables for the text operators."""

import pytest

from odd_texts import ODD_TEXTS

@pytest.fixture
def table(spark, tmp_path):
    """Writes rows as one of the tables below a new folder and returns the folder."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


@pytest.fixture
def odd_documents(table):
    return lambda: table("documents", [(i, t, "en" if t else None) for i, t in ODD_TEXTS], "doc_id bigint, text string, lang string")
