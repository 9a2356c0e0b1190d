import pytest


@pytest.fixture
def docs(table):
    """Build a documents DataFrame from texts (with IDs from 0) or (doc_id, text) rows."""

    def create_docs_df(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return table(rows, "doc_id bigint, text string").repartition(partitions)

    return create_docs_df
