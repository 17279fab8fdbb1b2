"""Tag coverage metrics for the book catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bround, count, count_if

from tallyhouse.functions.aggregates import mean_if
from tallyhouse.functions.arrays import has_tag, tag_count
from tallyhouse.functions.text import contains_ignoring_case
from tallyhouse.plans.books.labels import filter_books

# Catalogue tags for "magic" and "fiction".
MAGIC = "Магия"
FICTION = "Художественная литература"

_TAGS = "published_topic_title_list"


def tag_stats(content: DataFrame, tag: str = MAGIC) -> DataFrame:
    """Count books with ``tag`` and compare their mean tag count with that of all books."""
    is_tagged = has_tag(_TAGS, tag)
    num_tags = tag_count(_TAGS)
    return filter_books(content).agg(
        count("*").alias("books"),
        count_if(is_tagged).alias("tagged_books"),
        bround(mean_if(num_tags, is_tagged), 2).alias("avg_tags_tagged"),
        bround(avg(num_tags), 2).alias("avg_tags_all"),
    )


def count_untagged_books(
    content: DataFrame,
    keyword: str = MAGIC,
    excluded_tags: Sequence[str] = (MAGIC, FICTION),
) -> DataFrame:
    """Count books that have ``keyword`` in their title and none of ``excluded_tags``."""
    books = filter_books(content).filter(
        contains_ignoring_case("main_content_name", keyword)
    )
    for tag in excluded_tags:
        books = books.filter(~has_tag(_TAGS, tag))
    return books.agg(count("*").alias("untagged_books"))
