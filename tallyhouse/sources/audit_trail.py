"""The five audit tables: job runs, step runs, data quality checks and the two error logs.

A job writes a few rows at a time and must be able to log a failure with no executors available.
Rows are therefore appended as small JSON Lines files, which Spark reads back as tables.

Jobs may run concurrently, including across processes. Each reserves the next job ID by creating a
marker file with that name, and allocates its other row IDs from a range derived from the job ID.
"""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tallyhouse.schemas import AUDIT
from tallyhouse.sources.files import Folder

FIRST_JOB_ID = 1001
IDS_PER_JOB = 1000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


class AuditTrail:
    """Read and write the audit tables under ``path``. Concurrent steps may share one instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folders = {table: Folder(spark, f"{path}/{table}") for table in AUDIT}
        self._job_ids = Folder(spark, f"{path}/job_ids")
        self._ids_used: Counter[tuple[str, int]] = Counter()
        self._lock = Lock()
        self.jobs_begun: list[int] = []

    def read(self, table: str) -> DataFrame:
        """Return one row per ID. For jobs and steps, the end record supersedes the start record."""
        schema = AUDIT[table]
        if not self.has_rows(table):
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        df = self.spark.read.json(self._folders[table].path, schema, mode="FAILFAST")
        if "end_time" not in schema.names:
            return df
        latest = max_by(struct(*schema.names), col("end_time").isNotNull())
        return df.groupBy(schema.names[0]).agg(latest.alias("row")).select("row.*")

    def has_rows(self, table: str) -> bool:
        return self._folders[table].exists()

    def next_job_id(self) -> int:
        """Reserve and return a unique job ID, recording it in ``jobs_begun``."""
        job_id = (
            self._job_ids.last_number(
                str, max(self.jobs_begun, default=FIRST_JOB_ID - 1)
            )
            + 1
        )
        max_logged_id = 0
        if job_id == FIRST_JOB_ID and self.has_rows("etl_job_run"):
            # Backfill the marker files if the audit trail has logged jobs but no markers.
            max_logged_id = (
                self.read("etl_job_run").agg(F.max("job_run_id")).first()[0] or 0
            )
        while not self._job_ids.claim(str(job_id)) or job_id <= max_logged_id:
            job_id += 1
        self.jobs_begun.append(job_id)
        return job_id

    def next_id(self, table: str, job_run_id: int) -> int:
        """Allocate the next unused row ID for ``table`` from this job's ID range."""
        with self._lock:
            self._ids_used[table, job_run_id] += 1
            sequence_no = self._ids_used[table, job_run_id]
        if sequence_no >= IDS_PER_JOB:
            raise OverflowError(f"Job {job_run_id} has used up its ids for {table}")
        return job_run_id * IDS_PER_JOB + sequence_no

    def log(self, table: str, *rows: dict[str, Any]) -> None:
        """Append ``rows`` in a single write, assigning missing IDs from their job's ID range."""
        id_column = AUDIT[table].names[0]
        rows_with_ids = [
            (
                row
                if id_column in row
                else {id_column: self.next_id(table, row["job_run_id"]), **row}
            )
            for row in rows
        ]
        text = "".join(
            json.dumps(row, default=datetime.isoformat) + "\n" for row in rows_with_ids
        )
        self._folders[table].add_text(
            f"{rows_with_ids[0][id_column]}-{uuid.uuid4().hex}.json", text
        )
