from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.tables import table_path


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in ("documents", "labels", "benchmark", "conversations"):
        schema = pq.read_schema(table_path(small_dir, name))
        pq.write_table(schema.empty_table(), table_path(output_dir, name))
    return output_dir
