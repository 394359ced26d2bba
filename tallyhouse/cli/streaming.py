"""Commands that run streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.common import (
    MULTILINE_OPTION,
    Arguments,
    CommandGroup,
    option,
    required_option,
)
from tallyhouse.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from tallyhouse.sources.inputs import BATCH_BYTES, read_folder_stream
from tallyhouse.sources.uploads import read_uploads_stream
from tallyhouse.streaming import alerts, audit, ingest, ledger, metrics, redeliveries
from tallyhouse.streaming.job import StreamJob

commands = CommandGroup()

# Maps each job name to its class and the schema of its Parquet input.
STREAMS = {
    "messages": (ingest.MessageIngestion, MESSAGE_SCHEMA),
    "staging": (ledger.LiveStaging, RAW_SCHEMA),
    "balances": (ledger.LiveBalances, RAW_SCHEMA),
    "change-adjustments": (ledger.ChangeAdjustments, CHANGE_SCHEMA),
    "redeliveries": (redeliveries.RedeliveryFilter, RAW_SCHEMA),
    "hourly-flows": (metrics.HourlyFlows, RAW_SCHEMA),
    "provisional-flows": (metrics.ProvisionalFlows, RAW_SCHEMA),
    "quality": (metrics.QualityMetrics, RAW_SCHEMA),
    "overdrafts": (alerts.OverdraftAlerts, RAW_SCHEMA),
    "payout-velocity": (alerts.PayoutVelocity, RAW_SCHEMA),
    "refund-bursts": (alerts.RefundBursts, RAW_SCHEMA),
}
UPLOAD_STREAM = "uploads"

JOB = option("job", "the job to run", choices=[*STREAMS, UPLOAD_STREAM])
JOB |= required_option(
    "--inbox", "folder to watch: CSV files for uploads, otherwise Parquet"
)
STATE = required_option("--state", "folder for the job's checkpoint and tables")
SIDES = required_option("--changes", "folder to watch for the change log, as Parquet")
SIDES |= required_option("--messages", "folder to watch for the live topic, as Parquet")
PACE = option(
    "--every", "keep running at this interval, e.g. '1 minute'; else catch up and stop"
)
PACE |= option(
    "--batch-bytes", "most Parquet input per batch", type=int, default=BATCH_BYTES
)


@commands.add(JOB | STATE | PACE | MULTILINE_OPTION)
def stream(spark: SparkSession, args: Arguments) -> bool:
    """Run a streaming job on files as they arrive in a directory."""
    if args.job == UPLOAD_STREAM:
        job_class = ingest.UploadIngestion
        source = read_uploads_stream(spark, args.inbox, args.multiline)
    else:
        job_class, schema = STREAMS[args.job]
        source = read_folder_stream(spark, args.inbox, schema, args.batch_bytes)
    return _run(job_class(spark, args.state), source, args.every)


@commands.add(SIDES | STATE | PACE)
def audit_deliveries(spark: SparkSession, args: Arguments) -> bool:
    """Maintain a table of created events that are missing or duplicated in the live topic."""
    job = audit.DeliveryAudit(spark, args.state)
    changes_df = read_folder_stream(
        spark, args.changes, CHANGE_SCHEMA, args.batch_bytes
    )
    messages_df = read_folder_stream(
        spark, args.messages, MESSAGE_SCHEMA, args.batch_bytes
    )
    return _run(job, job.merged(changes_df, messages_df), args.every)


def _run(job: StreamJob, source: DataFrame, interval: str | None) -> bool:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    job.start(source, **trigger).awaitTermination()
    return True
