"""Build the warehouse tables from an input folder."""

import logging
from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.plans.glossary import COLUMN_DESCRIPTIONS
from tallyhouse.plans.models import BUILD_ORDER, TABLES, Layer, all_models
from tallyhouse.quality.suite import CHECKS, Check, CheckResult, check_table
from tallyhouse.session import side_by_side
from tallyhouse.settings import Period
from tallyhouse.sources.inputs import SCHEMAS, Inputs
from tallyhouse.sources.scratch import materialise_to_scratch
from tallyhouse.sources.stretches import DailyIntervals
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when data fails validation in strict mode."""


@dataclass
class BuildReport:
    """Build summary: tables written, tables skipped due to failed checks, and check results."""

    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        """Whether every check that ran passed."""
        return all(result.passed for result in self.checks)


class Warehouse:
    """Access to the inputs and the tables built from them under `folder`, for a single run.

    `warehouse[name]` returns the DataFrame of an input table or model. It is a lazy plan over the
    inputs until the model is published, and reads the stored table afterwards. Assigning a batch or
    streaming DataFrame overrides that input or model for all downstream models.
    """

    def __init__(self, inputs: Inputs, period: Period, folder: str) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.period = period
        self.folder = folder
        self.models = all_models(self.spark, period)
        self.given: dict[str, DataFrame] = {}
        self._frames: dict[str, DataFrame] = {}
        self._on_disk: dict[str, DataFrame] = {}
        self._stretches: dict[str, Sequence[DailyIntervals]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._on_disk:
            return self._on_disk[name]
        if name not in self._frames:
            self._frames[name] = self._plan(name)
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        if name not in SCHEMAS and name not in self.models:
            raise ValueError(f"{name!r} is neither an input table nor a model.")
        self.given[name] = df
        self._forget_plans()

    def copy(
        self, period: Period | None = None, folder: str | None = None
    ) -> "Warehouse":
        """Return a copy with the same inputs and overrides, and an optional new period or folder."""
        other = Warehouse(self.inputs, period or self.period, folder or self.folder)
        other.given.update(self.given)
        return other

    def stored(self, name: str) -> DataFrame:
        """Read a model from its published table, or else materialise it to scratch storage."""
        if name not in self._on_disk:
            self._on_disk[name] = materialise_to_scratch(self[name], name)
        return self._on_disk[name]

    def table(self, name: str) -> Table:
        """Return the `Table` that stores a model."""
        model = self.models[name]
        path = f"{self.folder}/{model.layer}/{name}"
        return Table(
            self.spark,
            path,
            model.description,
            model.columns,
            model.partitions,
            model.searched_by,
        )

    def side_table(self, path: str, description: str = "", **partitions: str) -> Table:
        """Return a `Table` that has no model, at `path` relative to the warehouse folder."""
        path = f"{self.folder}/{path}"
        return Table(self.spark, path, description, COLUMN_DESCRIPTIONS, partitions)

    def publish(self, *names: str) -> DataFrame:
        """Overwrite only the named models' tables and return the last one named."""
        for step in BUILD_ORDER:
            self._write([name for name in step if name in names])
        return self[names[-1]]

    def build(self, tables: Sequence[str] = (), strict: bool = False) -> BuildReport:
        """Rebuild the selected tables (all by default) and their upstream dependencies.

        Staging models become temporary views named `staging_<model>`, and checks run on everything
        the build reads. If `strict`, tables downstream of a failed check are skipped and left
        unchanged.
        """
        if unknown := sorted(set(tables) - set(TABLES)):
            raise ValueError(
                f"Unknown tables {unknown}; there are {', '.join(TABLES)}."
            )
        self._forget_plans()
        required, report, failed = (
            self._with_sources(tables or TABLES),
            BuildReport(),
            set(),
        )
        pending, checks = required.intersection(TABLES), [
            c for c in CHECKS if c.table in required
        ]
        for step in BUILD_ORDER:
            if strict:
                ready = [
                    c
                    for c in checks
                    if pending.isdisjoint(self._with_sources([c.table]))
                ]
                checks = [check for check in checks if check not in ready]
                results = self.check(ready)
                failed |= {
                    c.table for c, r in zip(ready, results, strict=True) if not r.passed
                }
                report.checks += results
            to_write = [
                x for x in step if x in required and failed.isdisjoint(self._sources(x))
            ]
            self._write(to_write)
            pending.difference_update(to_write)
            report.written += to_write
        report.skipped = [name for name in TABLES if name in pending]
        if not strict:
            report.checks = self.check(checks)
        for name in required.intersection(self.models).difference(TABLES):
            self[name].createOrReplaceTempView(f"{Layer.STAGING}_{name}")
        return report

    def check(self, checks: Sequence[Check] = CHECKS) -> list[CheckResult]:
        """Run checks concurrently across tables, without writing anything."""
        jobs = (
            partial(
                check_table, self.__getitem__, [c for c in checks if c.table == table]
            )
            for table in {check.table for check in checks}
        )
        results_by_check = ChainMap(*side_by_side(self.spark, jobs))
        results = [results_by_check[check] for check in checks]
        for kind, target, count, passed, samples in results:
            if not passed:
                log.warning(
                    "%s:%s has %s violations. %s", kind, target, count, samples or ""
                )
        return results

    def create_views(self) -> None:
        """Create a temporary view for each existing table, named after its model."""
        for name in self._written_names():
            self.table(name).read().createOrReplaceTempView(name)

    def register(self, prefix: str) -> None:
        """Register each existing table in the catalog as `<prefix>_<layer>.<model>`."""
        for name in self._written_names():
            schema = f"{prefix}_{self.models[name].layer}"
            self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", args=[schema])
            self.table(name).register(f"{schema}.{name}")

    def _plan(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if name not in self.models:
            return self.inputs.read(name)
        model = self.models[name]
        inputs = (
            self.stored(x) if x in model.rereads else self[x] for x in model.inputs
        )
        return model.build(*inputs)

    def _is_daily(self, name: str) -> bool:
        return name in self.models and self.models[name].stretches is not None

    def _stretches_of(self, name: str) -> Sequence[DailyIntervals]:
        if name in self.given:
            return []
        if name not in self._stretches:
            model = self.models[name]
            inputs = (
                self._stretches_of(x) if self._is_daily(x) else self[x]
                for x in model.inputs
            )
            self._stretches[name] = model.stretches(*inputs)
        return self._stretches[name]

    def _forget_plans(self) -> None:
        self._frames, self._on_disk, self._stretches = {}, {}, {}

    def _written_names(self) -> list[str]:
        return [name for name in TABLES if self.table(name).exists()]

    def _sources(self, name: str) -> set[str]:
        """Return the models and input tables that `name` depends on, directly or transitively."""
        if name not in self.models or name in self.given:
            return set()
        return self._with_sources(self.models[name].inputs)

    def _with_sources(self, names: Collection[str]) -> set[str]:
        return set(names).union(*map(self._sources, names))

    def _write(self, names: Sequence[str]) -> None:
        """Write one build step's tables concurrently, parsing shared statements only once."""
        if {"ledger", "rejected_statement_rows"} <= set(names) - self.given.keys():
            self.stored("parsed_statements")
        writes = [partial(self._replace, name, self[name]) for name in names]
        self._on_disk.update(zip(names, side_by_side(self.spark, writes), strict=True))

    def _replace(self, name: str, df: DataFrame) -> DataFrame:
        get_intervals = (
            partial(self._stretches_of, name) if self._is_daily(name) else None
        )
        return self.table(name).replace(df, None, get_intervals)
