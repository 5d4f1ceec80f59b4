"""Rewriting the many small files that frequent flushes leave in a zone into few large ones."""

from functools import partial
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, pmod, xxhash64

from varve.operators.joins import lookup_join
from varve.sources.literals import create_literal_df
from varve.sources.zones import Zone

TARGET_FILE_BYTES = 64 * 1024**2

_MAX_PASSES = 4


class CompactionIncomplete(RuntimeError):
    """Folders whose files stay outside the size limits however often they are rewritten. They have all their rows."""


def compact_zone(
    zone: Zone, target_bytes: int = TARGET_FILE_BYTES, before: str | None = None
) -> None:
    """Rewrite the folders that have a file above twice the target, or several below a quarter of it.

    Small files compress badly, so their size can mislead about how many files a folder needs. What a pass wrote
    is therefore measured again; usually nothing is left to do. After a stop, call this again.

    Args:
        zone: The zone to compact.
        target_bytes: The file size to aim for.
        before: Leave alone this folder, such as ``year=2025/month=02/day=01``, and all that sort after it.
            Use it to keep away from the days that are still being written.

    Raises:
        CompactionIncomplete: If the limits cannot be met, as with a single row of over twice the target.
    """
    zone.recover()
    for passes in count():
        file_counts = _find_folders_to_compact(zone, target_bytes, before)
        if not file_counts:
            return
        if passes == _MAX_PASSES:
            raise CompactionIncomplete(
                f"files are still too large or too small in {', '.join(file_counts)}"
            )
        zone.rewrite(
            list(file_counts),
            arrange=partial(
                _repartition_by_file_count, zone=zone, file_counts=file_counts
            ),
        )


def _find_folders_to_compact(
    zone: Zone, target_bytes: int, before: str | None
) -> dict[str, int]:
    """The folders to rewrite, each with the number of files that it should have."""
    size = col("length")
    files = zone.file_sizes().select(zone.folder().alias("folder"), size)
    untidy = (
        files.where(lit(True) if before is None else col("folder") < before)
        .groupBy("folder")
        .agg(
            greatest(lit(1), F.round(F.sum(size) / target_bytes).cast("int")).alias(
                "files"
            ),
            (
                (F.max(size) > 2 * target_bytes)
                | (count_if(size < target_bytes / 4) > 1)
            ).alias("untidy"),
        )
        .where("untidy")
    )
    return dict(sorted(untidy.select("folder", "files").collect()))


def _repartition_by_file_count(
    rows: DataFrame, zone: Zone, file_counts: dict[str, int]
) -> DataFrame:
    """Deal each folder's rows evenly to as many tasks as the folder should have files."""
    first_tasks = accumulate(file_counts.values(), initial=0)
    layout = create_literal_df(
        rows.sparkSession,
        zip(file_counts, file_counts.values(), first_tasks, strict=False),
        "_folder string, _files int, _first_task int",
    )
    # Folders of a single file may share a task, but no two files of one folder may.
    shared_tasks = min(
        len(file_counts), rows.sparkSession.sparkContext.defaultParallelism
    )
    tasks = max(shared_tasks, sum(files for files in file_counts.values() if files > 1))
    # A row's place in its file tells even identical rows apart, and is the same when a task is run again.
    lot = xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = lookup_join(
        rows.withColumns({"_folder": zone.folder(), "_lot": lot}),
        layout,
        ["_folder"],
        "inner",
    )
    task = (col("_first_task") + pmod("_lot", "_files")) % tasks
    return placed.repartitionById(tasks, task.cast("int")).select(rows.columns)
