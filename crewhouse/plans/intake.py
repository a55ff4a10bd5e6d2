"""Ingestion of raw CSV files from branch sites: parse typed rows, quarantine rejects and archive processed files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.operators import intake
from crewhouse.session import cached, run_in_parallel
from crewhouse.sources.feeds import FEEDS
from crewhouse.sources.landing import Landing
from crewhouse.warehouse import Warehouse, tables
from crewhouse.warehouse.ledger import encode_file_name


def ingest_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append valid lines to one typed table per feed, and quarantine rejected files and invalid lines."""
    with cached(intake.validate_lines(files)) as validated_lines:
        outputs = [
            (tables.accepted_rows(feed), intake.parse_valid_rows(validated_lines, feed))
            for feed in FEEDS
        ]
        outputs.append(
            (tables.QUARANTINE, intake.get_rejected_rows(files, validated_lines))
        )
        run_in_parallel(
            warehouse.spark,
            *[partial(warehouse.table(spec).append_missing, df) for spec, df in outputs]
        )


def archive_files(warehouse: Warehouse, files: DataFrame, ledger: DataFrame) -> None:
    """Record each file's state and copy processed files to the archive unchanged, skipping those already archived."""
    file_states = warehouse.table(tables.FILE_STATES)
    file_states.replace(intake.file_states(files, ledger))
    archive = warehouse.table(tables.FILE_ARCHIVE)
    unarchived = (
        file_states.read()
        .filter(F.col("times_loaded") > 0)
        .join(archive.read(), "file_path", "left_anti")
    )
    pending_files = files.join(unarchived, "file_path", "left_semi")
    # A lower bound on modification time lets the scan skip files that were archived long ago.
    min_modified_micros = pending_files.agg(
        F.unix_micros(F.min("modified_at"))
    ).first()[0]
    if min_modified_micros is not None:
        archive.append(
            pending_files.filter(
                F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_micros))
            )
        )


def archive_landing(warehouse: Warehouse, landing: Landing) -> None:
    """Archive the files ingested by this warehouse's own loads, without modifying the landing zone."""
    files = landing.whole_files(warehouse.ledger.site_id).withColumn(
        "file_name", encode_file_name("file_path")
    )
    archive_files(warehouse, files, warehouse.ledger.processed_files())
