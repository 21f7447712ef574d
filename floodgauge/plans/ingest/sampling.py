"""Random samples of the raw capture files, for trial runs and quick estimates."""

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, sqrt, xxhash64

from floodgauge.functions.text import traffic_type
from floodgauge.operators.reshape import inline_rows
from floodgauge.schema import DDOS, LEGIT, PROTOCOLS
from floodgauge.sources.captures import (
    SAMPLE_SUFFIX,
    list_capture_names,
    read_capture_lines,
)
from floodgauge.sources.catalog import copy_catalog
from floodgauge.sources.files import Location
from floodgauge.sources.text_lines import read_text_lines
from floodgauge.sources.wire import decode_records
from floodgauge.sources.workspace import (
    resolve_job_folder,
    create_local_dataframe,
    stored,
)

SAMPLE_FRACTION = 0.1
_HASH_RANGE = 2**53


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return a Bernoulli sample of the lines.

    Sampling hashes the line ID, so it is deterministic across repartitioning and task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    line_hash = pmod(xxhash64(lit(seed), "line_id"), lit(_HASH_RANGE))
    return lines.filter(line_hash < int(fraction * _HASH_RANGE))


def build_sample_names(file_names: Sequence[str]) -> list[str]:
    """Map `name.csv` to `name-sampled`, adding a checksum of the file name on collision."""
    # Sanitise names from the data to prevent path traversal and folders Spark treats as hidden.
    safe_names = (re.sub("[/:]", "_", name) for name in file_names)
    stems = [re.sub(r"^[._]+|\.csv(\.gz|\.bz2)?$", "", name) for name in safe_names]
    stem_counts = Counter(stems)
    return [
        (stem if stem_counts[stem] == 1 else f"{stem}-{crc32(name.encode()):08x}")
        + SAMPLE_SUFFIX
        for stem, name in zip(stems, file_names, strict=True)
    ]


def write_samples(
    sample: DataFrame,
    file_names: Sequence[str],
    folder: Location,
    single_file: bool = False,
) -> list[Location]:
    """Write each file's sample, even if empty, as text to its own new folder in a single pass.

    `single_file` sends each file's sample through one task, so it suits only small samples.
    """
    sample_dirs = [folder / name for name in build_sample_names(file_names)]
    if existing_dir := next(filter(Location.exists, sample_dirs), None):
        raise FileExistsError(str(existing_dir))
    sample_ids = create_local_dataframe(
        folder.spark, enumerate(file_names), "sample int, file_name string"
    )
    lines = sample.join(sample_ids, "file_name").select("sample", "line")
    if single_file:
        lines = lines.repartition("sample")
    staging_dir = folder / f"_writing-{uuid.uuid4().hex}"
    lines.write.partitionBy("sample").text(str(staging_dir))
    for sample_id, target_dir in enumerate(sample_dirs):
        partition_dir = staging_dir / f"sample={sample_id}"
        if not partition_dir.exists():
            (partition_dir / "part-00000.txt").write_text("")
        partition_dir.move_to(target_dir)
    staging_dir.remove()
    return sample_dirs


def estimate_population_counts(
    sampled_records: DataFrame, fraction: float
) -> DataFrame:
    """Return the sample count, population estimate and standard error per class and protocol."""
    group_counts = [
        {
            "traffic_type": class_name,
            "protocol": protocol,
            "sampled_records": count_if(
                (traffic_type() == class_name) & (col("protocol") == protocol)
            ),
        }
        for class_name in (DDOS, LEGIT)
        for protocol in PROTOCOLS
    ]
    count = col("sampled_records")
    scale = 1 / fraction
    return sampled_records.agg(inline_rows(group_counts)).withColumns(
        {
            "estimated_records": F.round(count * scale).cast("bigint"),
            "standard_error": sqrt(count * (scale * (scale - 1))),
        }
    )


def capture_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
    single_file: bool = False,
) -> DataFrame:
    """Write a random sample (10% by default) of each capture file, for trial runs of the analyses.

    The port catalogue is also copied, so the output folder can be used as an input folder.
    """
    folder = resolve_job_folder(spark, "capture_sample", output_dir)
    sample = stored(sample_lines(read_capture_lines(spark, input_dir), fraction, seed))
    write_samples(sample, list_capture_names(spark, input_dir), folder, single_file)
    copy_catalog(input_dir, folder)
    return sample


def sampled_study_estimates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Estimate record counts per class and protocol, decoding only the sample files."""
    folder = resolve_job_folder(spark, "capture_sample", output_dir)
    sample = sample_lines(read_capture_lines(spark, input_dir), fraction, seed)
    sample_dirs = write_samples(sample, list_capture_names(spark, input_dir), folder)
    lines = read_text_lines(spark, sample_dirs) if sample_dirs else sample
    return estimate_population_counts(decode_records(lines), fraction)
