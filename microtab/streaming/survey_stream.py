"""Incremental landing of survey files: a restartable Structured Streaming job.

Survey lines (``line_id, file_name, line_no, line, received_at``) arrive as
Parquet files in a landing folder, in ``line_id`` order, in batches of any
size. Every micro-batch is one run of a
:class:`~microtab.sources.survey_store.SurveyStore`: it is merged into the
stored tables by key, rewriting only the buckets that it touches.

Exactly-once: a run is visible only once it is committed as a whole, under the
number of its batch. Spark replays a batch that did not reach its commit log
with the same lines and the same number; a batch that is stored already is
passed over, one that stopped halfway left nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from microtab.functions.codebooks import ALLUNITS_COLUMNS, OCCUPIED_COLUMNS, PERSON_COLUMNS
from microtab.plans.profiles import borough_profiles
from microtab.plans.survey import HousingSurvey
from microtab.sources.survey_store import SurveyStore

SURVEY_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP"

OUTPUTS = ("occupied", "allunits", "person", "quarantine", "arrivals", "profiles")


class SurveyStream:
    """Runs the landing stream from ``source`` with tables and progress under ``work``.

    ``source`` is a folder or glob of Parquet files of survey lines;
    ``work`` must be a shared folder (below ``spark.checkpoint.dir`` on a
    cluster). ``outputs`` selects which of :data:`OUTPUTS` to maintain;
    ``files_per_batch`` bounds the files taken per trigger.
    """

    def __init__(self, spark: SparkSession, source: str, work: str,
                 outputs: Iterable[str] = OUTPUTS, files_per_batch: int | None = None):
        self.outputs = set(outputs)
        if unknown := self.outputs - set(OUTPUTS):
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        if "profiles" in self.outputs:
            self.outputs |= {"occupied", "allunits", "person"}
        self.spark, self.source, self.work, self.files_per_batch = spark, source, work.rstrip("/"), files_per_batch
        self.store = SurveyStore(spark, f"{self.work}/tables")

    def committed_versions(self) -> list[int]:
        """Numbers of the batches whose whole output is stored, ascending."""
        return self.store.runs()

    def current(self, table: str) -> DataFrame:
        """The stored table as of the latest committed batch."""
        if not self.committed_versions():
            raise LookupError(f"no batch has been committed under {self.work}")
        df = self.store.read(table)
        if table in ("occupied", "allunits"):
            return df.drop("line_id", "file_name")
        return df

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of lines into the tables as run ``batch_id``, unless that is stored."""
        if batch_id in self.committed_versions():
            return
        # The batch is read twice from its files, once for few columns; caching all its text would cost more.
        change = self.store.apply(batch, batch_id, self.outputs)
        if "profiles" in self.outputs:
            survey = HousingSurvey.from_frames(change.read("occupied").select(*OCCUPIED_COLUMNS), change.read("allunits").select(*ALLUNITS_COLUMNS),
                                               change.read("person").select(*PERSON_COLUMNS))
            change.replace("profiles", borough_profiles(survey))
        change.commit()

    # Running -----------------------------------------------------------------

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the stream; by default process what has landed and stop."""
        # A file moved into the folder keeps its old time, so no age may hide it.
        reader = self.spark.readStream.schema(SURVEY_LINE_SCHEMA).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_batch))
        writer = (reader.parquet(self.source).writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.work}/progress"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        """Process every landed file, then stop (a restart picks up from here)."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
