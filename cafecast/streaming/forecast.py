"""Forecast messages to the current forecast table, one row per location and date.

The fold (last arrival sets the measures, first arrival the coordinates) runs
as a streaming aggregation whose state lives in the checkpoint.  Every batch
emits the forecasts it changed, which replace those stored under the same keys;
all others stay, also when the stream starts again with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cafecast.operators.forecast import KEYS, expand_fold, fold_aggregates, usable_forecasts
from cafecast.sources.messages import decode_forecasts
from cafecast.streaming.common import start, upsert_batch


def forecast_upsert_stream(spark: SparkSession, feed: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None):
    """Start the streaming upsert of decoded forecasts into ``table_path``."""
    folded = usable_forecasts(decode_forecasts(feed)).groupBy(*KEYS).agg(*fold_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(expand_fold(batch, keep_ids=True), table_path, KEYS)

    writer = folded.writeStream.outputMode("update").foreachBatch(write).queryName("forecast_upsert")
    return start(writer, checkpoint, available_now, processing_time)
