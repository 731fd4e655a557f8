"""Full refresh: rebuild Bronze, Silver, the model, Gold and the reports from a full extract."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame

from tillsift.operators.checks import GateFailure
from tillsift.operators.frames import create_small_dataframe
from tillsift.plans.bronze import audit_bronze, load_snapshot
from tillsift.plans.gold import build_gold_reports, rebuild_gold, load_scoring_model
from tillsift.plans.publishing import publish_reports
from tillsift.plans.silver import audit_silver, build_silver, read_silver_tables
from tillsift.reports.bronze import bronze_profile
from tillsift.reports.silver import reason_counts, silver_profile
from tillsift.retail.tables import CLEAN, RAW, SEGMENTS
from tillsift.sources.tables import PartitionLayout, Table
from tillsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class RefreshPipeline:
    """A full refresh of all layers. Each stage replaces its tables and must pass its checks.

    A failed check publishes its suite's report, raises `GateFailure` and stops the run.
    Rerunning with the same `run_id` resumes from the first incomplete stage. A stage is always
    rerun in full: both Silver tables, or training and scoring together.

    With `strict_source` disabled, source contract violations are reported but do not fail the run,
    and invalid rows are left for Silver to quarantine.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid4().hex)
    strict_source: bool = True
    layout: PartitionLayout | None = None
    seed: int = 0
    # The Bronze release that passed the source contract in this run, which guarantees unique ids.
    _sound_release: int | None = field(default=None, init=False)

    def from_csv(self, csv: str | DataFrame) -> None:
        """Refresh from CSV files, given as a path or a DataFrame of `file_name` and `content`."""
        self._run(lambda: load_snapshot(self.warehouse, csv))

    def from_rows(self, raw: DataFrame) -> None:
        """Refresh from an extract that is already split into the source columns."""
        self._run(lambda: self.warehouse.replace(RAW, raw))

    def _run(self, load_fn: Callable[[], None]) -> None:
        stages = {
            RAW: lambda: self._bronze(load_fn),
            CLEAN: self._silver,
            SEGMENTS: self._gold,
        }
        log.info("refreshing %s as run %s", self.warehouse.root, self.run_id)
        resuming = True
        for output, stage in stages.items():
            resuming = resuming and self.warehouse.files.exists(self._marker(output))
            if resuming:
                log.info("run %s has already built %s", self.run_id, output)
                continue
            try:
                stage()
            except GateFailure as error:
                self._report(error)
                raise
            self.warehouse.files.write_text(self._marker(output), "")
        self._profile()

    def _marker(self, output: Table) -> str:
        """Return a stage's completion marker path, valid only while its release is current."""
        release = self.warehouse.release(output.group).number
        return f"{self.warehouse.root}/_runs/{quote(self.run_id, safe='')}/{output}.{release}.done"

    def _bronze(self, load_fn: Callable[[], None]) -> None:
        load_fn()
        try:
            self._sound_release = audit_bronze(self.warehouse)
        except GateFailure as error:
            if self.strict_source:
                raise
            log.warning("%s; going on", error)
            self._report(error)

    def _silver(self) -> None:
        build_silver(self.warehouse, self.warehouse.read(RAW), self.layout)
        audit_silver(self.warehouse, self._sound_release)

    def _gold(self) -> None:
        rebuild_gold(self.warehouse, self.warehouse.read(CLEAN), self.seed, self.layout)

    def _profile(self) -> None:
        release = self.warehouse.release(RAW.group)
        raw, (clean, rejected) = self.warehouse.read(RAW, release), read_silver_tables(
            self.warehouse
        )
        reports = {
            "bronze_profile": bronze_profile(
                raw, release.number == self._sound_release
            ),
            "silver_profile": silver_profile(raw, clean, rejected),
            "reason_counts": reason_counts(rejected),
            **build_gold_reports(self.warehouse, load_scoring_model(self.warehouse)),
        }
        publish_reports(self.warehouse, reports)

    def _report(self, error: GateFailure) -> None:
        report = create_small_dataframe(
            self.warehouse.spark, error.report, error.schema
        )
        publish_reports(self.warehouse, {f"{error.suite}_failure": report})
