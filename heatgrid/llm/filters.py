"""Filters over documents that look at nothing but the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatgrid.llm.encoder import forget_encoders

#: Texts that a task judges at a time, so that few of them are held as Python strings.
TEXTS = 2_000


def keep_rows(docs: DataFrame, good: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows whose text is good, with all columns; ids play no part, so they may repeat or be null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            yield batch.filter(pa.array(good(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
