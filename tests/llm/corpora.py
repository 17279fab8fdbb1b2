"""Small test corpora. All text is synthetic, including the corrupted and toxic examples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    """doc row line lines kept key size count score shard position digest window owner
    component_id copy_number toxic weight item_id""".split()
)
SCHEMA = "doc_id long, text string, " + ", ".join(
    f"{name} int" for name in COLLIDING_COLUMNS
)
EXTRA_VALUES = tuple(index or None for index in range(len(COLLIDING_COLUMNS)))

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra si to ve жа".split()


def corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    return make_df(
        spark, SCHEMA, [(*row, *EXTRA_VALUES) for row in documents]
    ).repartition(3)


def with_extra_columns(documents: Iterable[Document]) -> list[tuple]:
    return [(*row, *EXTRA_VALUES) for row in documents]


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(words(chance, count))


def edited(
    chance: random.Random, tokens: Sequence[str], num_edits: int, vocab: Sequence[str]
) -> list:
    """Return a copy of ``tokens`` with ``num_edits`` random insertions, deletions or replacements."""
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = chance.randrange(len(tokens) + 1)
        num_removed, num_added = chance.choice([(0, 1), (1, 0), (1, 1)])
        tokens[pos : pos + num_removed] = chance.choices(vocab, k=num_added)
    return tokens


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, very long texts and words, and duplicate ids and rows.

    Non-null ids start at 9000.
    """
    rng = random.Random("odd")
    duplicate_text = prose(rng, 90)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\n"),
        (None, None),
        (None, prose(rng, 40)),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9004, prose(rng, 30)),
        (9004, prose(rng, 30)),
        (9005, "\n".join(prose(rng, 25) for _ in range(800))),
        (9006, "z" * 20_000),
        (9007, "日本語 🙂 \x00\u00a0\u2028 naïve  two   spaces \n\n end "),
        (9008, "x"),
    ]
