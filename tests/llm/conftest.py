from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def corpus_dir(tmp_path) -> Callable[..., str]:
    """A factory that writes the ``documents`` and ``benchmark`` tables and returns their folder."""

    def write_corpus(texts: list, items: list = ()) -> str:
        for name, key, column in (
            ("documents", "doc_id", texts),
            ("benchmark", "item_id", items),
        ):
            ids = pa.array(range(len(column)), pa.int64())
            table = {
                key: ids,
                "text": pa.array(column, pa.string()),
                "source": ids.cast("string"),
            }
            pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus
