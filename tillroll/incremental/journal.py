"""Track which files have been loaded into a table so that later runs process only new data."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.operators.feeds import union_all
from tillroll.scratch import ScratchSpace
from tillroll.session import join_path
from tillroll.sinks.batches import BatchTable

FileReader = Callable[[Sequence[str]], DataFrame]

# A file overwritten at the same path is treated as a new file.
_FILE_SCHEMA = {"path": "string", "length": "bigint", "modified": "bigint"}
_ENTRY_SCHEMA = {**_FILE_SCHEMA, "loaded_through": "timestamp_ntz"}
_FULLY_LOADED_WATERMARK = datetime.max

log = logging.getLogger(__name__)


class LoadJournal:
    """Passes each input file's rows to ``apply_batch`` once, in batches numbered from 0.

    Progress is tracked per file, so a late-arriving file is loaded regardless of its row
    timestamps. A batch is committed only after it has been applied. If the load stops before the
    commit, the next batch reuses the batch ID and overwrites any partial output.

    ``files_df`` is a listing from ``list_data_files``, and ``read_files`` reads the given paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        apply_batch: Callable[[DataFrame, int], None],
    ) -> None:
        self._spark = spark
        self._apply = apply_batch
        self._table = BatchTable(
            spark, join_path(job_dir, "loaded_files"), _ENTRY_SCHEMA
        )
        self.batch_count = self._table.committed_count()

    def load(self, files_df: DataFrame, read_files: FileReader) -> None:
        """Load all pending files as a single batch."""
        with ScratchSpace(self._spark) as scratch:
            pending_df = self._pending(files_df, scratch)
            if paths := [file.path for file in pending_df.collect()]:
                self._load_batch(
                    read_files(paths),
                    pending_df,
                    timestamp_ntz_literal(_FULLY_LOADED_WATERMARK),
                )

    def catch_up(
        self, files_df: DataFrame, read_files: FileReader, batches: int
    ) -> None:
        """Load pending arrivals in batches that span equal ``arrived_at`` intervals."""
        if batches < 1:
            raise ValueError("at least one batch is needed")
        arrived_at = col("arrived_at")
        with ScratchSpace(self._spark) as scratch:
            pending_df = self._pending(files_df, scratch)
            paths_by_watermark = defaultdict(list)
            for file in pending_df.collect():
                paths_by_watermark[file.loaded_through].append(file.path)
            if not paths_by_watermark:
                return
            remaining_df = arrivals_df = union_all(
                (
                    read_files(paths).filter(
                        arrived_at > timestamp_ntz_literal(watermark)
                    )
                    if watermark
                    else read_files(paths)
                )
                for watermark, paths in paths_by_watermark.items()
            )
            agg_exprs = (
                F.min(arrived_at),
                F.max(arrived_at),
                count_if(arrived_at.isNull()),
            )
            min_ts, max_ts, null_count = arrivals_df.agg(*agg_exprs).first()
            if null_count:
                raise ValueError(f"{null_count} arrivals have no time of landing")
            for i in range(1, batches) if min_ts else ():
                cutoff = timestamp_ntz_literal(
                    min_ts + (max_ts - min_ts) * i // batches
                )
                self._load_batch(
                    remaining_df.filter(arrived_at <= cutoff), pending_df, cutoff
                )
                remaining_df = arrivals_df.filter(arrived_at > cutoff)
            self._load_batch(
                remaining_df, pending_df, timestamp_ntz_literal(_FULLY_LOADED_WATERMARK)
            )

    def _pending(self, files_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the files that are not fully loaded, with their ``loaded_through`` watermarks."""
        if not self.batch_count:
            return files_df.withColumn("loaded_through", lit(None))
        watermark = col("loaded_through")
        journal_df = self._table.rows(before=self.batch_count)
        watermarks_df = journal_df.groupBy(*_FILE_SCHEMA).agg(
            F.max(watermark).alias("loaded_through")
        )
        progress_df = files_df.join(watermarks_df, list(_FILE_SCHEMA), "left")
        return scratch.keep(
            progress_df.filter(
                ~watermark.eqNullSafe(timestamp_ntz_literal(_FULLY_LOADED_WATERMARK))
            )
        )

    def _load_batch(
        self, batch_df: DataFrame, files_df: DataFrame, watermark: Column
    ) -> None:
        self._apply(batch_df, self.batch_count)
        self._table.write(
            files_df.withColumn("loaded_through", watermark).coalesce(1),
            self.batch_count,
        )
        log.info("loaded batch %d", self.batch_count)
        self.batch_count += 1
