"""Audited job and step execution, with support for resuming interrupted jobs.

A step that rejects its data is logged as FAILED, but the job continues and ends SUCCESSFUL. Any
other error is unexpected: it is also logged, but ends the job as FAILED, because later steps would
otherwise treat an unloaded delivery as loaded. The next run resumes that delivery. With
``stop_on_error``, a rejected load is treated like an unexpected error.
"""

import logging
import traceback
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Row

from tallyhouse.plans.errors import ErrorNumber, LoadRefused
from tallyhouse.schemas import FAILED, NO_OPERATION, PASSED, RUNNING, SUCCESSFUL
from tallyhouse.session import run_concurrently
from tallyhouse.sources.audit_trail import AuditTrail, utc_now
from tallyhouse.sources.scratch import WriteResult
from tallyhouse.sources.tables import VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A job step that loads one table."""

    layer: str
    table: str
    target: VersionedTable
    source_path: str
    load: Callable[["StepRun"], Any]
    verb: str = "load"

    @property
    def name(self) -> str:
        return f"{self.verb}_{self.layer}_{self.table}"

    @property
    def load_type(self) -> str:
        return "FULL" if self.layer == "bronze" else "INCREMENTAL"


@dataclass
class RowCounts:
    """Reconciliation counts for a step. Counts that the step never computed remain None."""

    rows_in_source: int | None = None
    rows_to_load: int | None = None
    rows_updated: int = 0
    rows_inserted: int = 0

    def as_columns(self) -> dict[str, int | None]:
        rows_loaded = self.rows_updated + self.rows_inserted
        rows_diff = (
            None if self.rows_to_load is None else self.rows_to_load - rows_loaded
        )
        return asdict(self) | {"rows_loaded": rows_loaded, "rows_diff": rows_diff}


class StepRun:
    """A single step attempt, used by the load function to record ``counts`` and publish rows."""

    def __init__(self, audit: AuditTrail, job_run_id: int, step: Step):
        self.step = step
        self.target = step.target
        self.counts = RowCounts()
        self.start_time = utc_now()
        self._audit = audit
        step_run_id = audit.next_id("etl_step_run", job_run_id)
        self._ids = {"job_run_id": job_run_id, "step_run_id": step_run_id}

    def publish(
        self,
        staged: WriteResult,
        *,
        replace_all: bool,
        inserted: int,
        updated: int = 0,
        **metadata: Any,
    ) -> None:
        """Publish staged rows to the target, together with this attempt's id and counts."""
        counts = replace(self.counts, rows_inserted=inserted, rows_updated=updated)
        commit = self.target.replace if replace_all else self.target.append
        commit(
            staged,
            step_run_id=self._ids["step_run_id"],
            counts=asdict(counts),
            **metadata,
        )
        self.counts = counts

    def record_checks(
        self, rows_checked: int, violation_counts: Mapping[str, int]
    ) -> None:
        """Log the number of rows that failed each data quality check for this job and step."""
        table_fields = {
            "dq_layer_name": self.step.layer,
            "dq_table_name": self.step.table,
        }
        common_fields = (
            self._ids
            | table_fields
            | {"dq_timestamp": utc_now(), "rows_checked": rows_checked}
        )
        results = (
            {
                "dq_check_name": name,
                "rows_failed": count,
                "dq_status": FAILED if count else PASSED,
            }
            for name, count in violation_counts.items()
        )
        self._audit.log(
            "etl_data_quality_check", *(common_fields | result for result in results)
        )

    def run(
        self, previous_run_ids: Sequence[int] = (), stop_on_error: bool = False
    ) -> Any:
        """Run the load, log its start and final status, and return its result.

        If an attempt in ``previous_run_ids`` published its rows but was interrupted before logging
        completion, only log its counts, so that the load is not applied twice.
        """
        self._log(RUNNING)
        result = None
        try:
            metadata = self.target.current.note
            if metadata.get("step_run_id") in previous_run_ids:
                self.counts = RowCounts(**metadata["counts"])
            else:
                result = self.step.load(self)
        except LoadRefused as error:
            self._log_failure(error.number, error)
            if stop_on_error:
                raise
        except Exception as error:
            self._log_failure(ErrorNumber.FAULT, error)
            raise
        else:
            self._log(NO_OPERATION if self.counts.rows_to_load == 0 else SUCCESSFUL)
        return result

    def _log(self, status: str) -> None:
        row = {
            "step_name": self.step.name,
            "load_type": self.step.load_type,
            "ingest_layer": self.step.layer,
            "ingest_table": self.step.table,
            "source_path": self.step.source_path,
            "step_status": status,
            "rows_in_table": self.target.current.row_count,
        }
        timing_fields = _build_timing_fields(
            self.start_time, "step_duration_seconds", status
        )
        self._audit.log(
            "etl_step_run", self._ids | row | timing_fields | self.counts.as_columns()
        )
        logger.info("Step %s %s: %s", self._ids["step_run_id"], self.step.name, status)

    def _log_failure(self, error_number: ErrorNumber, error: Exception) -> None:
        row = {
            "error_time_stamp": utc_now(),
            "step_status": FAILED,
            "err_procedure": self.step.name,
            "err_number": int(error_number),
            "err_message": str(error),
            "err_line": traceback.extract_tb(error.__traceback__)[-1].lineno,
        }
        self._audit.log("etl_step_run_error_log", self._ids | row)
        logger.warning("Error %d in %s: %s", error_number, self.step.name, error)
        self._log(FAILED)


class Job:
    """Context manager for an audited job. Logs RUNNING on entry and the final status on exit.

    ``attempts`` are the step runs of earlier interrupted jobs for the same delivery. The audit
    records of those jobs are left unchanged.
    """

    def __init__(
        self,
        audit: AuditTrail,
        scope: str,
        delivery_no: int | None = None,
        attempts: Sequence[Row] = (),
        stop_on_error: bool = False,
    ):
        self._audit = audit
        self._attempts = attempts
        self._stop_on_error = stop_on_error
        self._name = f"run_{scope.lower()}"
        self._row = {
            "job_name": self._name,
            "job_scope": scope,
            "delivery_no": delivery_no,
        }
        self._id = audit.next_job_id()
        self._start_time = utc_now()

    def __enter__(self) -> "Job":
        self._log(RUNNING)
        return self

    def __exit__(
        self, exc_type: type | None, exc: BaseException | None, exc_tb: object
    ) -> None:
        if exc is None:
            self._log(SUCCESSFUL)
        elif isinstance(exc, Exception):
            row = {
                "job_run_id": self._id,
                "error_timestamp": utc_now(),
                "job_status": FAILED,
                "err_procedure": self._name,
                "err_message": str(exc),
            }
            self._audit.log("etl_job_run_error_log", row)
            self._log(FAILED)

    def run(self, steps: Iterable[Step]) -> list[Any]:
        """Run independent steps concurrently, skipping those completed by an interrupted job."""
        completed = {
            attempt.step_name for attempt in self._attempts if self._settles(attempt)
        }
        previous_run_ids = [attempt.step_run_id for attempt in self._attempts]
        runs = [
            StepRun(self._audit, self._id, step)
            for step in steps
            if step.name not in completed
        ]
        loads = [
            partial(run.run, previous_run_ids, self._stop_on_error) for run in runs
        ]
        return run_concurrently(self._audit.spark, loads)

    def _settles(self, attempt: Row) -> bool:
        """Return whether the attempt's outcome lets this job skip the step instead of retrying."""
        if attempt.step_status == FAILED:
            return attempt.err_number != ErrorNumber.FAULT and not self._stop_on_error
        return attempt.step_status != RUNNING

    def _log(self, status: str) -> None:
        status_fields = {"job_run_id": self._id, "job_status": status}
        timing_fields = _build_timing_fields(
            self._start_time, "job_duration_seconds", status
        )
        self._audit.log("etl_job_run", status_fields | self._row | timing_fields)
        logger.info("Job %s %s: %s", self._id, self._name, status)


def _build_timing_fields(
    start: datetime, duration_column: str, status: str
) -> dict[str, Any]:
    if status == RUNNING:
        return {"start_time": start}
    end = utc_now()
    seconds = round((end - start).total_seconds())
    return {"start_time": start, "end_time": end, duration_column: seconds}
