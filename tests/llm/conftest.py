import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows."""
    def build(rows, schema=DOCUMENTS):
        width = schema.count(",") + 1
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)
    return build
