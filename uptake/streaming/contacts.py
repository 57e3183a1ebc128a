"""Campaign contacts prepared and scored as their export files arrive.

Both jobs read the campaign export as a file stream with the declared
schema, drop lines already seen (state keyed by line number, kept in the
checkpoint, so a re-delivered line counts once across batches and restarts),
join each batch to the static mortgage export on the line number and derive
the model features with the same projection as the batch preparation. Output
goes to a parquet table whose commit log, together with the checkpoint,
makes a restart resume exactly where the last committed batch ended.

The trigger processes every file available at start and stops
(``availableNow``); run again when more files have landed. The checkpoint
and the table live under the shared checkpoint folder, one stable folder per
input folder, so a later run continues the earlier one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.operators.quantiles import quantile
from uptake.plans.model import SCORE_KEYS, score_rows, train
from uptake.plans.prepare import align_lines, cap_above, derive_features
from uptake.saved import write_table
from uptake.session import job_folder
from uptake.sources.rules import load_config
from uptake.sources.tables import CAMPAIGN_SCHEMA, mortgage, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep the seen-lines state on disk (RocksDB) unless the session already chose a store.

    The state holds one key per distinct line ever seen, which grows with the
    data; an in-memory store would have to hold all of it on the executors.
    """
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def contact_source(spark: SparkSession, root: str, source: str | None) -> tuple[str, str | None]:
    """The folder to watch and the file-name pattern to take from it.

    Without ``source`` the export of ``root`` itself is streamed: a folder of part
    files as it is, a single file by its name in ``root``, as a file
    stream watches a folder. With ``source`` every parquet file landing in that
    folder is a new part of the export.
    """
    if source:
        return source, None
    path = table_path(root, "campaign_contacts")
    folder, name = path.rsplit("/", 1)
    first = spark.read.format("binaryFile").load(path).select("path").first()
    return (folder, name) if first and first["path"].endswith(f"/{name}") else (path, None)


def contact_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The campaign export as a stream with its declared schema, one row per line number."""
    reader = spark.readStream.schema(CAMPAIGN_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).dropDuplicates([P.KEY])


def prepared_stream(spark: SparkSession, root: str, source: str | None, files_per_batch: int | None = None) -> DataFrame:
    """Streamed contacts joined to the static mortgage export, features derived, salary not yet capped."""
    config = load_config(spark, root)
    folder, pattern = contact_source(spark, root, source)
    joined = align_lines(contact_stream(spark, folder, pattern, files_per_batch), mortgage(spark, root))
    return derive_features(joined, config)


def run_to_table(stream: DataFrame, table: str, checkpoint: str, name: str) -> None:
    """Write every available input batch of ``stream`` to a parquet table, then stop."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start(table))
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def stream_prepare_contacts(spark: SparkSession, root: str, source: str | None = None,
                            folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Prepared labelled contacts over every contact file streamed so far.

    The stream stores each new joined line uncapped; the salary cap is an
    exact quantile over all stored lines, applied when the table is read, so
    the result equals the batch preparation over the same input.
    """
    _use_disk_state(spark)
    base = folder or job_folder(spark, root, "stream_prepare")
    table = f"{base}/table"
    run_to_table(prepared_stream(spark, root, source, files_per_batch), table, f"{base}/checkpoint",
                 "prepare_contacts")
    stored = spark.read.parquet(table)
    cap = quantile(stored, "annual_salary", P.SALARY_CAP_Q)
    columns = stored.columns
    capped = stored.select(*[cap_above(c, cap) if c == "annual_salary" else F.col(c) for c in columns])
    return spark.read.parquet(write_table(capped.where(F.col(P.LABEL).isNotNull()), "streamed"))


def stream_score_contacts(spark: SparkSession, root: str, source: str | None = None,
                          folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The saved decision tree's 0/1 class for each streamed, never-contacted, joined line.

    The model and the salary cap are those saved by the last training on
    ``root``, whatever has arrived since; each micro-batch is capped and scored row by row, so a line's
    class equals its batch prediction.
    """
    _use_disk_state(spark)
    trained = train(spark, root, any_version=True)
    cap, model = trained["salary_cap"], PipelineModel.load(trained["path"])
    base = folder or job_folder(spark, root, "stream_score")
    table = f"{base}/table"
    prepared = prepared_stream(spark, root, source, files_per_batch)
    capped = prepared.select(*[cap_above(c, cap) if c == "annual_salary" else F.col(c) for c in prepared.columns])
    scored = score_rows(model, capped.where(F.col(P.LABEL).isNull()))
    run_to_table(scored, table, f"{base}/checkpoint", "score_contacts")
    return spark.read.parquet(table).select(P.KEY, *SCORE_KEYS, F.col("predict").cast("int"))
