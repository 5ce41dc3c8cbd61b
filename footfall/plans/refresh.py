"""The full refresh: land the export, build the warehouse, export the marts."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.marts import MARTS, Marts
from footfall.plans.updates import rebuild
from footfall.plans.warehouse import TABLES, Warehouse
from footfall.session import held, create_small_dataframe
from footfall.sources.export import (
    get_landing_table,
    read_event_range,
    read_landed_events,
    write_event_shards,
)
from footfall.sources.replaced import ReplacedTable
from footfall.sources.tables import AGGREGATE_PUSHDOWN_SETTINGS
from footfall.vocabulary import Period, validate_names

logger = logging.getLogger(__name__)

STAGES = ("land", "build", "marts")


@dataclass(frozen=True)
class Folders:
    """Output directories of the batch jobs. Missing directories are created."""

    shards: str
    warehouse: str
    marts: str
    reports: str
    restated: str
    streams: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})


class StageOutput(NamedTuple):
    """A dataset written by a pipeline stage."""

    stage: str
    name: str
    storage: ReplacedTable
    read: Callable[[], DataFrame]


def list_outputs(spark: SparkSession, folders: Folders) -> list[StageOutput]:
    """List the pipeline outputs: the event shards, eight warehouse tables and twelve marts."""
    warehouse = Warehouse(spark, folders.warehouse)
    marts = Marts(spark, folders.marts)
    read_shards = partial(read_landed_events, spark, folders.shards)
    return [
        StageOutput(
            "land", "raw_events", get_landing_table(spark, folders.shards), read_shards
        )
    ] + [
        StageOutput(stage, name, store.storage(name), partial(store.table, name))
        for stage, store, names in (
            ("build", warehouse, TABLES),
            ("marts", marts, MARTS),
        )
        for name in names
    ]


def refresh(
    spark: SparkSession,
    folders: Folders,
    stages: str | Iterable[str] = STAGES,
    export: DataFrame | None = None,
    date_range: Period | None = None,
) -> DataFrame:
    """Run the selected stages in pipeline order and return the row count of each output.

    Each stage reads only the previous stage's stored output and overwrites its own. Stages can
    therefore run in separate processes, and an interrupted run can resume from the unfinished stage.
    Only the land stage needs ``export``; ``date_range`` limits the build to shards in that range.
    """
    selected_stages = validate_names(stages, STAGES, "stage")
    if "land" in selected_stages and export is None:
        raise ValueError("the land stage needs an export")
    row_counts = []
    for stage in sorted(selected_stages, key=STAGES.index):
        logger.info("%s: started", stage)
        for name, row_count in _run_stage(spark, stage, folders, export, date_range):
            logger.info("%s: %s holds %d rows", stage, name, row_count)
            row_counts.append((stage, name, row_count))
    return create_small_dataframe(
        spark, row_counts, "stage string, output_name string, row_count bigint"
    )


def _run_stage(
    spark: SparkSession,
    stage: str,
    folders: Folders,
    export: DataFrame | None,
    date_range: Period | None,
) -> list[tuple[str, int]]:
    if stage == "land":
        write_event_shards(export, folders.shards)
        with held(spark, AGGREGATE_PUSHDOWN_SETTINGS):
            return [("raw_events", read_landed_events(spark, folders.shards).count())]
    warehouse = Warehouse(spark, folders.warehouse)
    if stage == "build":
        if date_range:
            warehouse.build(read_event_range(spark, folders.shards, date_range))
        else:
            rebuild(warehouse, folders.shards)
        return warehouse.table_row_counts().select("table_name", "row_count").collect()
    marts = Marts(spark, folders.marts).export(warehouse)
    return marts.control_totals().select("mart_name", "row_count").collect()
