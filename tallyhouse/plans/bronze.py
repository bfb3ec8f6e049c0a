"""Bronze layer: source files ingested as tables, fully refreshed by each accepted delivery."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.plans.audited import Step, StepRun
from tallyhouse.plans.errors import ErrorNumber, LoadRefused
from tallyhouse.schemas import ENTITIES
from tallyhouse.sources.delimited import get_line_number, parse_lines, read_data_lines
from tallyhouse.sources.landing import Delivery
from tallyhouse.sources.warehouse import Warehouse


def steps(
    warehouse: Warehouse, delivery: Delivery, entities: Sequence[str] = ENTITIES
) -> list[Step]:
    """Build the bronze load steps for one delivery."""
    load = partial(full_refresh, delivery)
    return [
        Step("bronze", name, warehouse.bronze[name], delivery.folder, load)
        for name in entities
    ]


def full_refresh(delivery: Delivery, run: StepRun) -> None:
    """Overwrite the table from the source files, unless there is no file or a line is malformed.

    Lines are parsed, validated and staged in one pass, without a shuffle.
    """
    target = run.target
    paths = delivery.paths[run.step.table]
    lines_df = read_data_lines(target.spark, paths) if paths else None
    if lines_df is None or not lines_df.inputFiles():
        raise LoadRefused(
            ErrorNumber.FILE_MISSING, f"The delivery has no {run.step.table} file."
        )

    parse_error = expr(
        "if(reason IS NULL, NULL, struct(file_name, split, position, reason))"
    )
    parsed_df = parse_lines(lines_df, target.schema).select(
        *target.schema.names, parse_error.alias("flaw")
    )
    with target.stage(
        parsed_df, malformed=count("flaw"), first=F.min("flaw")
    ) as staged:
        if first_error := staged.metrics["first"]:
            line_number = get_line_number(
                target.spark,
                paths,
                first_error.file_name,
                first_error.split,
                first_error.position,
            )
            raise LoadRefused(
                ErrorNumber.LINE_MALFORMED,
                f"{staged.metrics['malformed']} of {staged.count} lines are malformed, "
                f"first line {line_number} of {first_error.file_name}: {first_error.reason}.",
            )
        run.publish(
            staged, replace_all=True, inserted=staged.count, delivery_no=delivery.number
        )
