"""Sequential pipeline runner that resumes from the first unfinished stage after a restart."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from curbcast.sources.files import Journal

log = logging.getLogger(__name__)

RAN, SKIPPED = "ran", "skipped"


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that depends on the previous stage, external ``inputs`` and ``settings``."""

    name: str
    run: Callable[[], object]
    inputs: Sequence[str] = ()
    settings: object = None


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[Stage]
) -> dict[str, str]:
    """Run unfinished or stale stages and return each stage's status (ran or skipped).

    A stage is marked as started before it writes anything, then as finished along with a
    fingerprint of its dependencies. Running a stage invalidates all downstream stages.
    """
    statuses = {}
    previous_run_id = None
    for stage in stages:
        journal = Journal(spark, f"{folder}/_stages/{stage.name}")
        fingerprint = {
            "after": previous_run_id,
            "inputs": {
                location: _hash_file_metadata(spark, location)
                for location in stage.inputs
            },
            "settings": repr(stage.settings),
        }
        version, record = journal.latest()
        if record and record["finished"] and record["basis"] == fingerprint:
            statuses[stage.name] = SKIPPED
        else:
            journal.write(version + 1, {"finished": False})
            stage.run()
            record = {"finished": True, "basis": fingerprint, "run": uuid.uuid4().hex}
            journal.write(version + 2, record)
            statuses[stage.name] = RAN
        log.info("stage %s: %s", stage.name, statuses[stage.name])
        previous_run_id = record["run"]
    return statuses


def _hash_file_metadata(spark: SparkSession, location: str) -> int | None:
    """Hash the file paths, sizes and modification times at a location without reading contents."""
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
