"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step reconnects nodes to the minimum node in their neighbourhood. The edge count never increases,
and the number of steps is logarithmic in a component's size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from floodgauge.operators.hot_keys import join_lookup
from floodgauge.operators.reshape import inline_rows
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.workspace import create_scratch_folder, stored


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    node = col("node")
    neighbour = col("neighbour")
    directions = [
        {"node": node, "neighbour": neighbour},
        {"node": neighbour, "neighbour": node},
    ]
    return links.select(inline_rows(directions))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as `least`.

    The minimum is partially aggregated in each task and then joined back, so the edges of a
    high-degree node can be spread across tasks.
    """
    min_neighbours = stored(
        links.groupBy("node").agg(F.min("neighbour").alias("least"))
    )
    return join_lookup(links, min_neighbours, ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(links))
        .filter(col("neighbour") > col("node"))
        .select(
            col("neighbour").alias("node"), least("node", "least").alias("neighbour")
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = col("neighbour") == col("least")
    source_node = when(is_min_neighbour, col("node")).otherwise(col("neighbour"))
    new_edges = _with_min_neighbour(links).select(source_node, "least")
    return new_edges.toDF("node", "neighbour").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_leaf"),
        )
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    The minimum node itself is omitted from the result. `edges` must have two non-null columns;
    edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns))
    links = oriented_edges.toDF("node", "neighbour").filter(
        col("node") != col("neighbour")
    )
    checkpoint = VersionedTable(create_scratch_folder(edges.sparkSession))
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            checkpoint.replace(
                step(links), checkpoint.next_version(), keep_previous=True
            )
            links = checkpoint.read()
    return links.withColumnRenamed("neighbour", "component")
