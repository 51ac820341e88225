"""Jobs that diagnose faults from raw bus logs and retrain the fault model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.learning.bundle import fit_bundle
from gaugeflow.learning.classifiers import Classifier
from gaugeflow.learning.splits import Fractions, assign_labelled_split
from gaugeflow.operators import diagnosis
from gaugeflow.operators.frames import (
    filter_decodable_frames,
    find_skewed_logs,
    filter_malformed_rows,
    parse_frames,
    parse_and_store_frames,
)
from gaugeflow.operators.resampling import Grid, LinkedPoints
from gaugeflow.operators.uploads import parse_rows_with_header_status
from gaugeflow.session import checkpoint_dataframe, run_concurrently, new_work_folder
from gaugeflow.sources import storage
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.sources.files import read_parquet_like, append_rejects

# Row limit for diagnosing an upload. Diagnoser.logs has no such limit.
ROWS_PER_DIAGNOSIS = 10_000
# Caps the broadcast that joins verdicts to upload bodies, at about 60 bytes per upload.
UPLOADS_PER_GROUP = 4_000_000


@dataclass(frozen=True)
class Diagnoser:
    """Classifies a log as faulty if its mean fault probability exceeds ``threshold_pct`` percent."""

    catalog: SignalCatalog
    model: Classifier
    grid: Grid = Grid()
    threshold_pct: float = 80.0
    rows_per_upload: int = ROWS_PER_DIAGNOSIS

    def seconds(self, rows_df: DataFrame) -> DataFrame:
        """Return the model's unscaled features for every second of every log."""
        frames_df = filter_decodable_frames(parse_frames(rows_df), self.catalog)
        points = self._points(frames_df, self.grid.block_ms, find_skewed_logs(rows_df))
        return diagnosis.resample_features_per_second(points, self.model.inputs)

    def logs(self, parsed_df: DataFrame) -> DataFrame:
        """Return ``log_id, status, serial, n_seconds, fault_pct, verdict`` from parsed log rows."""
        frames_df = filter_decodable_frames(parsed_df, self.catalog)
        points = self._points(
            frames_df, self.grid.block_ms, find_skewed_logs(parsed_df)
        )
        return self._judge(parsed_df.select("log_id").distinct(), points)

    def parse_uploads(self, uploads_df: DataFrame) -> DataFrame:
        """Parse whole CSV logs in a single scan and store the rows in the shared work folder."""
        return _parse_uploads(uploads_df, self.rows_per_upload)

    def uploads(self, uploads_df: DataFrame) -> DataFrame:
        """Return ``upload_id, status, serial, fault_pct, verdict`` for whole CSV logs."""
        return self.parsed_uploads(self.parse_uploads(uploads_df))

    def parsed_uploads(self, parsed_df: DataFrame) -> DataFrame:
        """Same as :meth:`uploads`, but takes the output of :meth:`parse_uploads`."""
        headers_df = parsed_df.filter("nvl(row_no, 0) = 0").selectExpr(
            "upload_id log_id", "header_status"
        )
        return self._judge(
            headers_df, self._points(_extract_frames(parsed_df, self.catalog))
        ).selectExpr(
            "log_id AS upload_id",
            "if(header_status = 'ok', status, header_status) AS status",
            "serial",
            "fault_pct",
            "verdict",
        )

    def _points(
        self,
        frames_df: DataFrame,
        block_ms: int | None = None,
        skewed_log_ids: Sequence[int] = (),
    ) -> LinkedPoints:
        features = self.model.inputs
        points_df = diagnosis.extract_feature_points(
            frames_df, self.catalog, features, block_ms, skewed_log_ids
        )
        return LinkedPoints.of(points_df, self.grid)

    def _judge(self, logs_df: DataFrame, points: LinkedPoints) -> DataFrame:
        features_df = diagnosis.resample_features_per_second(points, self.model.inputs)
        fault_pct_df = _compute_fault_percentages(features_df, self.model)
        return diagnosis.classify_logs(
            logs_df, points, fault_pct_df, self.threshold_pct
        )


@dataclass(frozen=True)
class DiagnosisTables:
    """The full output tables, read back from a diagnosis folder."""

    results: DataFrame
    archive: DataFrame
    malformed: DataFrame


def diagnose_and_archive(
    uploads_df: DataFrame,
    diagnoser: Diagnoser,
    folder: str,
    subfolder: str = "",
    uploads_per_group: int = UPLOADS_PER_GROUP,
) -> DiagnosisTables:
    """Diagnose uploads and append to the :class:`DiagnosisTables` at ``<folder>/<table><subfolder>``.

    The archive is partitioned by verdict and holds the full body of each diagnosed upload. Bodies
    are read twice, for parsing and for archiving, and are never shuffled. Results are written last
    and act as completion markers, so a rerun processes only new or unfinished uploads.
    """
    spark = uploads_df.sparkSession
    results_path, archive_path, malformed_path = (
        f"{folder}/{table.name}{subfolder}" for table in fields(DiagnosisTables)
    )

    def process_group(group_df: DataFrame) -> DiagnosisTables:
        if storage.exists(spark, results_path):
            ids_df = group_df.select("upload_id")
            new_ids_df = ids_df.join(
                read_parquet_like(ids_df, results_path), "upload_id", "left_anti"
            )
            group_df = group_df.join(
                F.broadcast(checkpoint_dataframe(new_ids_df)), "upload_id", "left_semi"
            )
        parsed_df = diagnoser.parse_uploads(group_df)
        unarchived_df = results_df = checkpoint_dataframe(
            diagnoser.parsed_uploads(parsed_df)
        )
        if storage.exists(spark, archive_path):
            archived_ids_df = read_parquet_like(
                results_df.select("upload_id"), archive_path
            )
            unarchived_df = results_df.join(archived_ids_df, "upload_id", "left_anti")
        entries_df = diagnosis.build_archive_entries(group_df, unarchived_df)
        malformed_df = filter_malformed_rows(
            parsed_df.filter("row_no IS NOT NULL")
        ).drop("header_status")
        _, malformed_df = run_concurrently(
            spark,
            lambda: entries_df.write.mode("append")
            .partitionBy("verdict")
            .parquet(archive_path),
            lambda: append_rejects(
                malformed_df, malformed_path, ["upload_id", "row_no"]
            ),
        )
        results_df.write.mode("append").parquet(results_path)
        return DiagnosisTables(
            read_parquet_like(results_df, results_path),
            read_parquet_like(entries_df, archive_path),
            malformed_df,
        )

    for group_df in _split_upload_groups(uploads_df, uploads_per_group):
        tables = process_group(group_df)
    return tables


def _split_upload_groups(
    uploads_df: DataFrame, max_uploads: int
) -> Iterator[DataFrame]:
    """Split uploads into groups of at most about ``max_uploads``, by source file where possible.

    Filtering on the file path prunes the other files, so the groups together scan the input once.
    """
    n_buckets = math.ceil(2 * uploads_df.count() / max_uploads)
    if n_buckets <= 2:
        yield uploads_df
        return
    try:
        bucket_key = uploads_df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        bucket_key = F.col("upload_id")
    bucket_col = F.pmod(F.xxhash64(bucket_key), F.lit(n_buckets))
    for bucket_id, n_uploads in sorted(
        uploads_df.groupBy(bucket_col).count().collect()
    ):
        n_parts = math.ceil(n_uploads / max_uploads)
        for part in range(n_parts):
            is_in_part = F.pmod(F.hash("upload_id"), F.lit(n_parts)) == part
            yield uploads_df.filter((bucket_col == bucket_id) & is_in_part)


def diagnose_logs(rows_df: DataFrame, diagnoser: Diagnoser, folder: str) -> DataFrame:
    """Diagnose logs of any length using all of their rows.

    The rows are parsed in a single scan and written to ``folder``, which must be new. Malformed
    rows end up in the ``status`` partitions other than ``ok``.
    """
    return diagnoser.logs(parse_and_store_frames(rows_df, folder))


def retrain_fault_model(
    uploads_df: DataFrame,
    catalog: SignalCatalog,
    bundle_folder: str,
    fractions: Fractions = Fractions(),
) -> DataFrame:
    """Fit and save a new model bundle from the uploads with a ``found_faulty`` label of 0 or 1.

    The data is split by upload rather than by second, so no log leaks across splits. Returns
    ``upload_id, split, found_faulty, fault_pct`` for every diagnosable upload, using the new model.
    """
    frames_df = _extract_frames(_parse_uploads(uploads_df, ROWS_PER_DIAGNOSIS), catalog)
    split_col = assign_labelled_split(
        "upload_id", F.expr("found_faulty IN (0, 1)"), fractions
    )
    labels_df = uploads_df.select(
        F.expr("upload_id AS log_id"), split_col.alias("split"), "found_faulty"
    )
    train_frames_df = frames_df.join(
        labels_df.filter("split = 'train'"), "log_id", "left_semi"
    )
    features = diagnosis.list_catalog_features(
        catalog
    ) + diagnosis.find_unlisted_indicators(train_frames_df, catalog)
    points = LinkedPoints.of(
        diagnosis.extract_feature_points(frames_df, catalog, features)
    )
    # A diagnosed log spans at most one day, which bounds the number of rows per join key.
    examples_df = checkpoint_dataframe(
        diagnosis.resample_features_per_second(points, features).join(
            labels_df, "log_id"
        )
    )

    # Samples from the same log are highly correlated, so regularise more strongly than the default.
    train_df = examples_df.filter("split = 'train'")
    fit_result = fit_bundle(
        train_df, features, "found_faulty", fill=0.0, penalty=0.05, tolerance=1e-4
    )
    fit_result.bundle.save(uploads_df.sparkSession, bundle_folder)
    return labels_df.join(
        _compute_fault_percentages(examples_df, fit_result.bundle), "log_id"
    ).selectExpr("log_id AS upload_id", "split", "found_faulty", "fault_pct")


def _parse_uploads(uploads_df: DataFrame, max_rows: int) -> DataFrame:
    return parse_and_store_frames(
        parse_rows_with_header_status(uploads_df, max_rows),
        new_work_folder(uploads_df.sparkSession, "rows"),
    )


def _extract_frames(parsed_df: DataFrame, catalog: SignalCatalog) -> DataFrame:
    rows_df = parsed_df.withColumnRenamed("upload_id", "log_id")
    # The row limit bounds skew, so the next three steps can safely share one shuffle on log_id.
    return filter_decodable_frames(rows_df, catalog).repartition("log_id")


def _compute_fault_percentages(features_df: DataFrame, model: Classifier) -> DataFrame:
    return diagnosis.compute_fault_percentages(model.with_probability(features_df))
