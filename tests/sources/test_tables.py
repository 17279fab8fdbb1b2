from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.tables import load_table, read_parquet
from tests.support import assert_rows, make_raw_table


@pytest.mark.parametrize("n_files", [3, 40])
def test_missing_column_error_names_file_and_column(spark, tmp_path, n_files):
    input_dir = tmp_path / "100% odd name"
    input_dir.mkdir()
    for i in range(n_files):
        pq.write_table(pa.table({"ID": [i], "tips": [1.0]}), input_dir / f"{i}.parquet")
    assert (
        read_parquet(spark, str(input_dir), "id long, tips double").count() == n_files
    )
    pq.write_table(pa.table({"id": [1], "tip": [1.0]}), input_dir / "1.parquet")
    with pytest.raises(Exception, match="/1.parquet lacks the columns tips"):
        read_parquet(spark, str(input_dir), "id long, tips double")


def test_positive_filter_excludes_nan(spark, tmp_path):
    rows = [{"amount": amount} for amount in (float("nan"), None, 0.0, 2.0)]
    make_raw_table(spark, "game_purchases", rows).write.parquet(
        f"{tmp_path}/game_purchases.parquet"
    )
    paid_df = load_table(spark, str(tmp_path), "game_purchases", positive="amount")
    assert_rows(paid_df.select("amount"), [(2.0,)])
