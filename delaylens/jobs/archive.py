"""Jobs that archive collected data and validate the archive before and after an analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, octet_length

from delaylens.jobs.inputs import Inputs
from delaylens.operators.profile import diff_digests
from delaylens.operators.reshape import union_by_name
from delaylens.plans import archive
from delaylens.storage.loose_files import unpack_files
from delaylens.storage.results import ResultStore
from delaylens.storage.scratch import materialize

RUN_ARCHIVE = "run_archive"


def archive_collection_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive both snapshot files of each new, complete run and add the run to the manifest exactly once.

    Each release contains the newly added files and the full manifest, where ``archived_in`` identifies
    each run's release. Files and manifest are published atomically, so restarts are idempotent.
    The returned status is always relative to the input manifest.
    """
    inputs = Inputs(spark, data_dir)
    store = ResultStore(spark, out_dir)
    manifest = inputs["collection_manifest"]
    with store.publish(RUN_ARCHIVE) as release:
        decisions = release.write(
            "decisions",
            archive.decide_archive_status(inputs["snapshot_files"], manifest),
        )
        if previous_release := store.current(RUN_ARCHIVE):
            previous_manifest = previous_release.read("manifest")
            manifest = union_by_name(
                [
                    previous_manifest,
                    manifest.join(previous_manifest, "departure_file", "left_anti"),
                ]
            )
        new_runs = (
            decisions.filter("status = 'archived'")
            .join(manifest, "departure_file", "left_anti")
            .withColumns(
                {
                    "archived_at": current_timestamp(),
                    "archived_in": lit(release.folder.name),
                }
            )
            .drop("status")
        )
        release.write_all(
            {
                "files": archive.filter_files_by_runs(
                    inputs["snapshot_files"], new_runs
                ),
                "manifest": union_by_name([manifest, new_runs]),
            }
        )
    return decisions


def archive_raw_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the latest successful board response per run and stop, byte for byte, under a sanitized name.

    Files are written on the executors. Responses with an invalid file name are stored in the
    ``unnameable_responses`` table instead.
    """
    inputs = Inputs(spark, data_dir)
    files = archive.build_response_files(inputs["board_responses"], inputs["stops"])
    with ResultStore(spark, out_dir).publish("raw_responses") as release:
        index = release.write("index", unpack_files(files, release.attach("responses")))
        invalid_name_responses = index.filter("content IS NOT NULL")
        if not invalid_name_responses.isEmpty():
            release.write("unnameable_responses", invalid_name_responses)
    return index.drop("content")


def check_input_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that the departure, weather and coordinate inputs are all present and contain no empty files.

    Inputs and analysis results are not modified; only the list of empty files is written.
    """
    inputs = Inputs(spark, data_dir)
    files = archive.select_input_files(
        inputs["snapshot_files"], inputs["weather_files"]
    )
    file_sizes = materialize(
        files.withColumn("byte_count", octet_length("content")).drop("content")
    )
    with ResultStore(spark, out_dir).publish("input_readiness") as release:
        release.write(
            "empty_files",
            file_sizes.filter("byte_count = 0").select("input_group", "file_path"),
        )
    return archive.readiness(file_sizes, inputs["hub_coordinates"])


def record_input_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the digest of every input file to ``recorded_inputs`` as the baseline for later integrity checks."""
    with ResultStore(spark, out_dir).publish("recorded_inputs") as release:
        return release.write(
            "recorded_inputs", _compute_input_digests(Inputs(spark, data_dir))
        )


def verify_recorded_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files that were added, removed or changed since their digests were recorded."""
    inputs = Inputs(spark, data_dir)
    return diff_digests(
        inputs["recorded_inputs"], _compute_input_digests(inputs), "file_path", "sha256"
    )


def _compute_input_digests(inputs: Inputs) -> DataFrame:
    return archive.compute_input_digests(
        inputs["snapshot_files"], inputs["weather_files"]
    )
