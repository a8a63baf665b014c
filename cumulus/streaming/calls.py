"""The calculator as a stream: calls are validated and answered as they arrive, retried
calls are answered once across batches, and refused calls go to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans.calculator import answer, parse_calls
from cumulus.session import store_path
from cumulus.streaming.common import read_batches, run_to_end, table_stream, write_batch

ANSWER_SCHEMA = ("call_id bigint, received_at timestamp, operacion string, nums array<bigint>, "
                 "result_int bigint, result double")
REJECT_SCHEMA = "call_id bigint, received_at timestamp, payload string, reason string"


def answer_stream(calls: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Deduplicate calls by call_id (streaming state keyed by call_id), then write each
    batch's answers and refusals."""
    unique = calls.dropDuplicates(["call_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_calls(batch).persist()
        write_batch(answer(parsed.filter(F.col("reason").isNull())), f"{out_dir}/answers", batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull())
                    .select("call_id", "received_at", "payload", "reason"), f"{out_dir}/rejects", batch_id)
        parsed.unpersist()

    run_to_end(unique.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def calculator_calls_stream(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the calculator stream over ``data_dir``'s calls; return all answers so far."""
    base = store_path(spark, "streams", "calculator_calls", data_dir)
    answer_stream(table_stream(spark, data_dir, "calc_calls", max_files_per_trigger),
                  f"{base}/out", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out/answers", ANSWER_SCHEMA)


def calculator_rejects_stream(spark: SparkSession, data_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The quarantine table of the calculator stream."""
    base = store_path(spark, "streams", "calculator_calls", data_dir)
    answer_stream(table_stream(spark, data_dir, "calc_calls", max_files_per_trigger),
                  f"{base}/out", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out/rejects", REJECT_SCHEMA)
