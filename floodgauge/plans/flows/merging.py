"""A persistent table of flow totals, updated incrementally as capture files arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, every, isnotnull, lit, try_sum, when

from floodgauge.functions.features import flow_variables
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.schema import FLOW_KEY, FLOW_KEY_SCHEMA, FLOW_VARIABLES, TOTALS
from floodgauge.sources.captures import list_capture_names, read_named_captures
from floodgauge.sources.files import Location
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.workspace import resolve_job_folder

_PARTIAL_TOTALS_SCHEMA = (
    f"{FLOW_KEY_SCHEMA}, is_ddos boolean, files bigint, records bigint, total_packets bigint, "
    "total_bytes bigint, total_duration double"
)


def _aggregate_per_file(records: DataFrame) -> DataFrame:
    partial_totals = aggregate_flows(records, ["file_name"]).drop(
        "file_name", *FLOW_VARIABLES
    )
    return partial_totals.withColumn("files", lit(1).cast("bigint"))


def _sum_partial_totals(col_name: str) -> Column:
    """Sum partial totals; return null on overflow, including null partials that `sum` ignores."""
    return when(every(isnotnull(col_name)), try_sum(col_name)).alias(col_name)


class FlowTotals:
    """Per-flow totals and rates across all files merged so far.

    Each file appends one row of partial totals per flow. These are summed on read, so merge cost
    is independent of table size. The rows and file names are committed atomically: an interrupted
    merge leaves the table unchanged and is safe to retry.
    """

    def __init__(self, folder: Location):
        self.table = VersionedTable(folder)

    def merged_files(self) -> list[str]:
        return self.table.inputs()

    def merge(self, input_dir: str, file_names: list[str] | None = None) -> bool:
        """Merge all captures, or only `file_names`, in one pass. Return False if none are new."""
        spark = self.table.folder.spark
        return self.table.add_inputs(
            list_capture_names(spark, input_dir) if file_names is None else file_names,
            lambda new_files: _aggregate_per_file(
                read_named_captures(spark, input_dir, new_files)
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per flow. Totals that overflow, and rates derived from them, are null."""
        sums = [_sum_partial_totals(name) for name in ("files", "records", *TOTALS)]
        flows = self.table.read_or_empty(_PARTIAL_TOTALS_SCHEMA).groupBy(*FLOW_KEY)
        return flows.agg(bool_or("is_ddos").alias("is_ddos"), *sums).withColumns(
            flow_variables()
        )

    def compact(self) -> None:
        """Rewrite the table with one row per flow to reduce read cost."""
        compacted = self.read().drop(*FLOW_VARIABLES)
        metadata = {"inputs": self.merged_files()}
        self.table.replace(compacted, self.table.next_version(), metadata)


def flow_totals_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge unprocessed capture files into a persistent table of flow totals and rates."""
    totals = FlowTotals(resolve_job_folder(spark, "flow_totals", output_dir))
    totals.merge(input_dir)
    if compact:
        totals.compact()
    return totals.read()
