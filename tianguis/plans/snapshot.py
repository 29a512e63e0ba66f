"""A snapshot of the price store, updated incrementally by each scheduled run."""

import json
from datetime import date

from pyspark.sql import DataFrame

from tianguis.domain import REPORT_KEY
from tianguis.models import revisions, snapshots
from tianguis.sources.files import HadoopFiles
from tianguis.sources.store import (
    MONTH_PARTITION_COLUMNS,
    city_partitioner,
    month_partition_columns,
)
from tianguis.sources.tables import Partition, PartitionedTable


class Snapshot:
    """SCD Type 2 history of the store's prices as of the end of each run, partitioned by month.

    A report may contain prices dated in other months, so a small state file maps each report to
    every month it has ever covered, and a run reads only the relevant reports. The file also holds
    the date of the last run.
    """

    def __init__(self, store: PartitionedTable, path: str):
        schema = f"{snapshots.VERSIONS_SCHEMA}, anio int, mes_del_ano int"
        self._store = store
        self._files = HadoopFiles(store.spark)
        self._record = f"{path}/_RUNS"
        self._versions = PartitionedTable(
            store.spark, path, schema, [*MONTH_PARTITION_COLUMNS, "canal"]
        )

    def read(self) -> DataFrame:
        return self._versions.read().drop(*MONTH_PARTITION_COLUMNS)

    def start(self) -> None:
        """Seed the snapshot with a first version of each stored price, unless already initialised."""
        if self._files.exists(self._record):
            return
        stored_prices = self._store.read(bounded=True)
        partitioner = city_partitioner(self._versions)
        initial_versions = snapshots.extend(
            self._versions.read([]), stored_prices, None, partitioner
        )
        self._versions.seed(_with_month_partitions(initial_versions))
        self._save(date.min, _get_report_partition_pairs(stored_prices))

    def run(self, run_date: date, scrapes: DataFrame) -> None:
        """Store one day's latest scrapes and record the resulting updates, inserts and deletes.

        Rerunning the last run date recomputes it. Earlier dates are skipped.
        """
        self.start()
        state = json.loads(self._files.read_text(self._record))
        if run_date < date.fromisoformat(state["last_run"]):
            return
        latest_scrapes = revisions.get_latest_scrapes(scrapes)
        incoming_pairs = _get_report_partition_pairs(latest_scrapes)
        all_pairs = incoming_pairs | {
            (tuple(report), tuple(month)) for report, month in state["months"]
        }
        self._save(run_date, all_pairs)
        self._store.replace(latest_scrapes)

        replaced_reports = {report for report, _ in incoming_pairs}
        affected_months = {
            month for report, month in all_pairs if report in replaced_reports
        }
        prices = self._store.read(
            report for report, month in all_pairs if month in affected_months
        )
        prices = self._versions.within(_with_month_partitions(prices), affected_months)
        self._versions.update(
            sorted(affected_months),
            lambda versions: _with_month_partitions(
                snapshots.extend(versions, prices, run_date)
            ),
        )

    def _save(
        self, run_date: date, report_month_pairs: set[tuple[Partition, Partition]]
    ) -> None:
        state = {"last_run": run_date.isoformat(), "months": sorted(report_month_pairs)}
        self._files.write_text(self._record, json.dumps(state))


def _with_month_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns(month_partition_columns("fecha"))


def _get_report_partition_pairs(df: DataFrame) -> set[tuple[Partition, Partition]]:
    """Return the distinct (report, snapshot partition) pairs in ``df``."""
    rows = (
        df.select(*REPORT_KEY, *month_partition_columns("fecha").values())
        .distinct()
        .collect()
    )
    return {(row[:3], (*row[3:], row.canal)) for row in rows}
