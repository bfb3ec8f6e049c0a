"""Load history for restarts: completed deliveries and the step attempts of interrupted jobs."""

from collections.abc import Iterable

from pyspark.sql import Row
from pyspark.sql.functions import bool_or, col

from tallyhouse.schemas import SUCCESSFUL
from tallyhouse.sources.audit_trail import AuditTrail


class LoadHistory:
    """Progress of earlier jobs on the given deliveries, read from the audit trail.

    Only job runs are read up front. Step runs are queried on demand for interrupted deliveries.
    """

    def __init__(self, audit: AuditTrail, delivery_numbers: Iterable[int | None]):
        self._audit = audit
        self._finished: dict[tuple[str, int], bool] = {}
        delivery_numbers = [number for number in delivery_numbers if number is not None]
        if delivery_numbers and audit.has_rows("etl_job_run"):
            is_in_range = col("delivery_no").between(
                min(delivery_numbers), max(delivery_numbers)
            )
            grouped_jobs = (
                audit.read("etl_job_run")
                .filter(is_in_range)
                .groupBy("job_scope", "delivery_no")
            )
            outcomes = grouped_jobs.agg(
                bool_or(col("job_status") == SUCCESSFUL)
            ).collect()
            self._finished = {
                (scope, number): finished for scope, number, finished in outcomes
            }

    def finished(self, scope: str, delivery_no: int | None) -> bool:
        return self._finished.get((scope, delivery_no), False)

    def attempts(self, scope: str, delivery_no: int | None) -> list[Row]:
        """Return ``step_name, step_run_id, step_status, err_number`` rows for interrupted jobs."""
        if (scope, delivery_no) not in self._finished:
            return []
        read = self._audit.read
        return (
            read("etl_job_run")
            .filter((col("job_scope") == scope) & (col("delivery_no") == delivery_no))
            .join(read("etl_step_run"), "job_run_id")
            .join(
                read("etl_step_run_error_log").drop("step_status"),
                "step_run_id",
                "left",
            )
            .select("step_name", "step_run_id", "step_status", "err_number")
            .collect()
        )
