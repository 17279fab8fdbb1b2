"""Platform and book format labels used in the usage log and the catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

TEXT, AUDIO = "Book", "Audiobook"

PLATFORM = "usage_platform_ru"


@dataclass(frozen=True)
class Platforms:
    """Exact usage log labels for the two mobile apps and the web reader."""

    ios: str = "iOS"
    android: str = "Android"
    web: str = "Web"

    @property
    def mobile(self) -> tuple[str, str]:
        return self.ios, self.android


PLATFORMS = Platforms()


def platform() -> Column:
    return col(PLATFORM).alias("platform")


def on_platform(*names: str) -> Column:
    return col(PLATFORM).isin(*names)


def in_format(*formats: str) -> Column:
    return col("main_content_type").isin(*formats)


def filter_books(content: DataFrame) -> DataFrame:
    """Filter the catalogue to books and audiobooks, excluding comics, podcasts and other types."""
    return content.filter(in_format(TEXT, AUDIO))
