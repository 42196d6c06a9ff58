"""The interface that subjects implement for the report jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from landledger.sinks import wide_csv
from landledger.sinks.run_reports import headers_by_path
from landledger.sources.tables import Lookups
from landledger.vocabulary import BASE_YEAR

Frames = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Subject(ABC):
    """Base class for a group of reports built from the same file families.

    ``file_names`` overrides report file names, and ``titles`` overrides the headers of a report's
    leading columns. Both are keyed by the report's default file name.
    """

    name: ClassVar[str]
    families: ClassVar[tuple[str, ...]]

    lookups: Lookups
    base_year: int = BASE_YEAR
    file_names: Mapping[str, str] = field(default_factory=dict)
    titles: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @abstractmethod
    def facts(self, validated: DataFrame) -> Frames:
        """Build long-format fact tables from validated files, keyed by table name."""

    def derived_facts(self, facts: Frames) -> Frames:
        """Derive additional fact tables from the stored ones."""
        return {}

    @abstractmethod
    def results(self, facts: Frames) -> DataFrame:
        """Return all of the subject's report values as one long-format table."""

    @abstractmethod
    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        """Render each run's report files as text fragments."""

    def rejects(self, validated: DataFrame, facts: Frames) -> Frames:
        """Return the rows rejected from valid files, keyed by quarantine table name."""
        return {}

    def csv_files(self, cells: DataFrame) -> DataFrame:
        """Render cells as wide-format CSV fragments, applying any header overrides."""
        return wide_csv.render(cells, headers_by_path(self.titles))
