"""Streaming ingestion of uploaded files into a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tonemill.config import CorpusColumns
from tonemill.session import cached, run_concurrently
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.uploads import (
    get_latest_records,
    get_latest_uploads,
    parse_uploads,
    rejections,
)
from tonemill.streaming.job import StreamJob


@dataclass(frozen=True)
class LiveCorpus(StreamJob):
    """Maintains the records of the accepted upload with the highest ``file_id`` for each file name."""

    columns: CorpusColumns = CorpusColumns()

    @property
    def corpus(self) -> KeyedTables:
        return KeyedTables(
            self.spark,
            f"{self.path}/corpus",
            index="files",
            key=("file_name",),
            rank_by="file_id",
        )

    @property
    def quarantine(self) -> KeyedTables:
        return KeyedTables(
            self.spark,
            f"{self.path}/quarantine",
            index="rejections",
            key=("file_id", "record_no"),
        )

    def table(self) -> DataFrame:
        records_df = self.corpus.read("records")
        return records_df.select(
            "file_name", "record_no", "file_id", self.columns.text, self.columns.label
        )

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        yield self._appending(stream_df, self._merge, self.corpus, self.quarantine)

    def _merge(self, uploads_df: DataFrame) -> None:
        with cached(parse_uploads(uploads_df, self.columns)) as parsed_df:
            writes = [
                lambda: self.corpus.upsert(
                    files=get_latest_uploads(parsed_df),
                    records=get_latest_records(parsed_df),
                ),
                lambda: self.quarantine.upsert(rejections=rejections(parsed_df)),
            ]
            run_concurrently(self.spark, writes)
