"""Settings for the CLI jobs, loaded from a TOML file."""

import tomllib
from dataclasses import dataclass, field

from holdfast.functions.delimited import CsvFormat
from holdfast.ml.features import ColumnRoles
from holdfast.ml.learners import Boosting, Learner
from holdfast.ml.tuning import Search
from holdfast.plans.ingestion import ALL_CUSTOMERS
from holdfast.plans.training import CANDIDATE_LEARNERS
from holdfast.sources.database import Database
from holdfast.sources.run_store import DEFAULT_EXPERIMENT
from holdfast.streaming.sinks import StreamConfig

_SECTIONS = {
    "csv": CsvFormat,
    "roles": ColumnRoles,
    "boosting": Boosting,
    "search": Search,
    "streams": StreamConfig,
    "database": Database,
}


@dataclass(frozen=True)
class Settings:
    """Job settings. Each TOML section is optional and maps to the fields of its config class."""

    experiment: str = DEFAULT_EXPERIMENT
    query: str = ALL_CUSTOMERS
    csv: CsvFormat = field(default_factory=CsvFormat)
    roles: ColumnRoles = field(default_factory=ColumnRoles)
    boosting: Boosting = field(default_factory=Boosting)
    search: Search = field(default_factory=Search)
    streams: StreamConfig = field(default_factory=StreamConfig)
    database: Database | None = None

    @classmethod
    def read(cls, path: str) -> "Settings":
        """Read a settings file. Unknown keys raise an error so that typos are caught."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for section in _SECTIONS.keys() & config.keys():
            values = {
                key: tuple(v) if isinstance(v, list) else v
                for key, v in config[section].items()
            }
            config[section] = _SECTIONS[section](**values)
        return cls(**config)

    def required_database(self) -> Database:
        """Return the configured database, or raise ``ValueError`` if there is none."""
        if self.database is None:
            raise ValueError("This job needs a [database] section in the settings file")
        return self.database

    def contenders(self) -> dict[str, Learner]:
        """Return the candidate learners, with the configured boosting learner as ``tuned``."""
        return {**CANDIDATE_LEARNERS, "tuned": self.boosting}
