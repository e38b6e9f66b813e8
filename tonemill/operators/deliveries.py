"""Deduplication for inputs with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.session import spread


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, assuming rows with the same id are identical.

    Spark deduplicates map-side before the shuffle for batch queries, but not for streaming ones.
    Streams are therefore deduplicated per Arrow batch first, so a hot key cannot overload a single
    task. Streaming state retains every id, because a watermark would drop late-arriving texts.
    """
    if not df.isStreaming:
        return spread(df.dropDuplicates([id_column]))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[id_column].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])
