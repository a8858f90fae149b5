"""Jobs that import and export catalog records as MARC exchange files (ISO 2709)."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently
from shelfready.functions import iso2709, marc
from shelfready.operators.copy_reports import overlays
from shelfready.operators.skew import skew_safe_join
from shelfready.sources import exchange_files
from shelfready.sources.tables import Tables
from shelfready.sources.versioned import VersionedTable
from shelfready.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Each version includes a manifest of the records the catalog will hold after loading its files.
_DELIVERED_RECORDS_PATH = "_delivered/records"


def catalog_load_file(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    records_per_file: int = 100_000,
    since_version: int | None = None,
) -> DataFrame:
    """Export the merged member copy as exchange files that a catalog can load.

    The files are published atomically as the next version of the workspace's ``load_files``,
    replacing the previous one. Records that cannot be encoded are quarantined in ``load_records``
    and never truncated. Returns each bib's ``outcome``, and its record if written.

    For an incremental export, set ``since_version`` to the version the catalog last loaded. Records
    byte-identical to those delivered as of that version are skipped as ``unchanged``. Later
    versions that were never loaded are ignored, so a rerun or a skipped load loses no changes.
    """
    workspace = Workspace(spark, work_dir)
    baseline_dir = (
        None if since_version is None else workspace.load_files.numbered(since_version)
    )
    control_fields = (
        "array(('001' AS tag, oclcnum AS value), ('008' AS tag, f008 AS value))"
    )
    merged = overlays(workspace.with_live_log(Tables(spark, data_dir))).selectExpr(
        "bib_id", f"(leader, {control_fields} AS controlfields, datafields) AS marc"
    )
    marc_if_rejected = F.expr("if(record IS NULL, marc, null)")
    encoded = materialize(iso2709.encode(merged).withColumn("marc", marc_if_rejected))
    rejected_records = encoded.where("record IS NULL").select(
        "bib_id", "outcome", "marc"
    )
    workspace.quarantine("load_records", rejected_records)
    records = encoded.drop("marc").withColumn("digest", F.unhex(F.sha2("record", 256)))
    manifest = records.where("record IS NOT NULL").select("bib_id", "digest")
    if baseline_dir:
        baseline_manifest = spark.read.parquet(
            (baseline_dir / _DELIVERED_RECORDS_PATH).path
        )
        records = materialize(_mask_known_records(records, baseline_manifest))
    with workspace.load_files.next_version() as output_dir:
        exchange_files.write_records(records, output_dir.path, records_per_file)
        manifest.write.parquet((output_dir / _DELIVERED_RECORDS_PATH).path)
    log.info("wrote the load files to %s", output_dir.path)
    return records.drop("digest")


def load_exchange_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a directory of exchange files into ``loaded_records`` and return one row per record.

    Corrupt records are written to ``damaged_records`` with their raw bytes. Both tables skip files
    whose content was already loaded under any name, so an interrupted load is safe to retry.
    """
    workspace = Workspace(spark, work_dir)
    decoded = iso2709.decode(exchange_files.read_records(spark, data_dir))
    content_columns = {
        "n_bytes": F.length("content"),
        "content": F.expr("if(marc IS NULL, content, null)"),
    }
    bib_id = marc.first_control("marc", "001").try_cast("bigint")
    records = materialize(decoded.withColumns({**content_columns, "bib_id": bib_id}))
    run_concurrently(
        spark,
        partial(
            _append_new_files,
            workspace.loaded_records,
            records.where("marc IS NOT NULL"),
        ),
        partial(
            _append_new_files, workspace.damaged_records, records.where("marc IS NULL")
        ),
    )
    outcome_expr = "if(marc IS NULL, 'damaged', 'loaded') AS outcome"
    return records.selectExpr(outcome_expr, "n_bytes", "bib_id", "marc.*")


def _mask_known_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    flagged = records.join(
        manifest.withColumn("is_known", F.lit(True)), ["bib_id", "digest"], "left"
    )
    overrides = {"outcome": "'unchanged'", "n_bytes": "null", "record": "null"}
    return flagged.withColumns(
        {
            name: F.expr(f"if(is_known, {value}, {name})")
            for name, value in overrides.items()
        }
    ).select(records.columns)


def _append_new_files(table: VersionedTable, records: DataFrame) -> None:
    stored_digests, incoming_digests = (
        df.select("file_digest").distinct() for df in (table.read(), records)
    )
    duplicate_digests = stored_digests.join(incoming_digests, "file_digest")
    if not duplicate_digests.isEmpty():
        records = skew_safe_join(records, duplicate_digests, "file_digest", "left_anti")
    if not incoming_digests.subtract(duplicate_digests).isEmpty():
        table.add(records)
