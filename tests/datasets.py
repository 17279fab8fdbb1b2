"""Edge-case variants of the sample tables. All data quality issues here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.tables import SCHEMAS

UNIQUE_KEYS = {
    "flat_listings": "id",
    "players": "player_id",
    "games": "game_id",
    "game_purchases": "transaction_id",
    "game_reviews": "review_id",
    "startups": "line_no",
}
NON_NULL_COLUMNS = {
    **UNIQUE_KEYS,
    "audition": "audition_id",
    "book_content": "main_content_id",
    "ab_records": "record_kind",
    "accidents": "id",
}
# Columns in which a single hot key is assigned to a third of the rows.
SKEWED_COLUMNS = {
    "audition": ["main_content_id", "puid"],
    "game_purchases": ["game_id"],
    "achievement_history": ["player_id"],
    "startups": ["name", "market"],
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a "quote", a;b',
    "two\nlines",
    "back\\slash",
    "other",
    "Ёж.`1`",
]


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, adding nulls, NaN, edge-case strings, swapped values, duplicates and skew."""
    for name in SCHEMAS:
        rng = random.Random(name)
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for field in table.schema:
            if field.name == NON_NULL_COLUMNS.get(name):
                continue
            values = [row[field.name] for row in rows]
            hot_key = next(value for value in values if value is not None)
            for row in rows:
                if field.name in SKEWED_COLUMNS.get(name, ()) and rng.random() < 1 / 3:
                    row[field.name] = hot_key
                elif rng.random() < 0.03:
                    edge_case = _make_edge_case_value(field.type, row[field.name], rng)
                    row[field.name] = rng.choice([None, edge_case, rng.choice(values)])
        if name not in UNIQUE_KEYS:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _make_edge_case_value(
    data_type: pa.DataType, value: object, rng: random.Random
) -> object:
    if pa.types.is_string(data_type):
        return rng.choice(EDGE_CASE_STRINGS)
    if pa.types.is_floating(data_type):
        return rng.choice([float("nan"), 0.0, -0.0, -2.5])
    if pa.types.is_list(data_type):
        return [*(value or []), None, *(value or [])[:1]]
    return None
