"""An exact Jaccard self-join on word shingles, returned as groups of near duplicates.

Identical sets are deduplicated into one node. Nodes that share a prefix signature are candidate
pairs, and a pair becomes an edge when the intersection of its sets is large enough. To avoid an
all-pairs comparison, the nodes of a signature are first compared with its most typical node. After
that only cross-component pairs are checked, as no other edge can change the result.

Aggregates are materialised before they are joined back, since only then can Spark split a hot key.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from floodgauge.llm.frames import (
    ROW_KEY,
    with_deterministic_order,
    row_key,
    materialise,
    temp_column_name,
)
from floodgauge.llm.prefix_signatures import SKETCH_WORDS, PrefixScheme, ShingleSets
from floodgauge.llm.probing import Probes, bucket_count, find_repeated_keys
from floodgauge.llm.words import to_list_array, rebatch_by_text_bytes
from floodgauge.operators.components import connected_components
from floodgauge.operators.hot_keys import with_key_aggregates

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
FREQUENCY_CLASS_LIMITS = (64, 16_384)

# Target number of a signature's nodes per join key. Also the factor by which the sample of nodes
# compared with them grows on each iteration.
NODES_PER_TILE = 1024

Batches = Iterator[pa.RecordBatch]


def _summarise_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        sets = ShingleSets.of(batch["text"], width)
        with_sizes = batch.drop_columns("text").append_column(
            "size", pa.array(sets.sizes)
        )
        yield with_sizes.append_column("digest", sets.digests())


def _build_token_probes(batch: pa.RecordBatch, width: int) -> Probes:
    sets = ShingleSets.of(batch["text"], width)
    routes = np.repeat(batch["route"].to_numpy(), sets.sizes)
    return Probes(sets.tokens, {"key": sets.tokens, "route": routes})


def _tokenise(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        sets = ShingleSets.of(batch["text"], width)
        sketches = to_list_array(
            np.arange(len(batch) + 1) * SKETCH_WORDS, sets.sketches().ravel()
        )
        tokens = to_list_array(sets.bounds, sets.tokens.view(np.int64))
        with_sketches = batch.drop_columns("text").append_column("sketch", sketches)
        yield with_sketches.append_column("tokens", tokens)


def _compute_signatures(batches: Batches, scheme: PrefixScheme) -> Batches:
    for batch in batches:
        rows = []
        for size, shared in zip(batch["size"].to_pylist(), batch["shared"]):
            frequencies, tokens = (
                field.to_numpy() for field in shared.values.flatten()
            )
            order = np.lexsort((tokens, frequencies))
            entries = scheme.signatures(
                size, tokens[order].tolist(), frequencies[order].tolist()
            )
            signatures, overlap_bounds = np.fromiter(entries, (np.int64, 2)).T.copy()
            rows.append(
                (np.log(frequencies[order]).sum() / size, signatures, overlap_bounds)
            )
        columns = dict(
            zip(("typicality", "signature", "reach"), map(pa.array, zip(*rows)))
        )
        yield pa.record_batch({"node": batch["node"], "size": batch["size"]} | columns)


def _build_nodes(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct set whose prefix shares a token with another document."""
    build_probes = partial(_build_token_probes, width=width)
    shared_tokens = find_repeated_keys(
        texts.select("route", "text"),
        build_probes,
        {"key": "int", "route": "int"},
        bucket_count(texts),
    )
    shared_tokens = materialise(shared_tokens.groupBy("route").count())
    first_member = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY))
    distinct_sets = (
        members.filter("size > 0")
        .join(shared_tokens, "route")
        .filter(col("count") >= col("least_overlap"))
        .groupBy("digest", "size")
        .agg(first_member.alias("first"))
    )
    keyed_sets = distinct_sets.select(
        "*", *(col("first")[name].alias(name) for name in ROW_KEY)
    )
    schema = f"{distinct_sets.schema.toNullable().toDDL()}, sketch array<long>, tokens array<long>"
    return materialise(
        keyed_sets.join(texts.drop("doc_id").dropDuplicates(ROW_KEY), ROW_KEY)
        .drop(*ROW_KEY)
        .mapInArrow(partial(_tokenise, width=width), schema)
        .withColumn("node", monotonically_increasing_id())
    )


def _build_signature_index(nodes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build an inverted index with one row for each signature of each node."""
    tokens = nodes.select("node", "size", explode("tokens").alias("token"))
    schema = "node long, size long, typicality double, signature array<long>, reach array<long>"
    return materialise(
        with_key_aggregates(tokens, ["token"], {"frequency": count("*")})
        .filter("frequency > 1")
        .groupBy("node", "size")
        .agg(collect_list(struct("frequency", "token")).alias("shared"))
        .mapInArrow(partial(_compute_signatures, scheme=scheme), schema)
        .select("node", "size", "typicality", inline(arrays_zip("signature", "reach")))
    )


def _meets_similarity_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets `a` and `b` meet the Jaccard threshold given `overlap` shared tokens."""
    return overlap * (100 + percent) >= (col("a.size") + col("b.size")) * percent


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, as `low` and `high` node ids."""
    endpoints = least(*pairs.columns).alias("low"), greatest(*pairs.columns).alias(
        "high"
    )
    overlap = F.size(array_intersect("a.tokens", "b.tokens")).cast("long")
    return materialise(
        pairs.select(*endpoints)
        .filter("low < high")
        .distinct()
        .join(nodes.alias("a"), col("high") == col("a.node"))
        .join(nodes.alias("b"), col("low") == col("b.node"))
        .filter(_meets_similarity_threshold(overlap, percent))
        .select("low", "high")
    )


def _generate_star_pairs(index: DataFrame) -> DataFrame:
    """Pair each node of a signature with the node whose tokens are the most frequent."""
    centres = index.groupBy("signature").agg(
        F.max(struct("typicality", "node")).alias("best")
    )
    centres = materialise(centres.select("signature", col("best.node").alias("centre")))
    return index.join(centres, "signature").select("node", "centre")


def _find_cross_component_entries(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the index entries of signatures that span multiple components.

    `outsiders` counts a signature's entries outside its `largest` component.
    """
    entries = index.drop("typicality").join(labels, "node")
    spanning_signatures = (
        entries.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            max_by("component", struct("count", "component")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.sum("count").alias("entries"),
        )
        .filter("outsiders > 0")
    )
    return materialise(entries.join(materialise(spanning_signatures), "signature"))


def _generate_cross_component_pairs(
    entries: DataFrame, sample_size: int, tile_nodes: int, percent: int
) -> DataFrame:
    """Pair a sample of each signature's nodes with its nodes in other components.

    About `sample_size` nodes are sampled from outside the signature's largest component. Pairs are
    pruned if the overlap bound from their `reach` or sketches rules out a match.
    """
    num_tiles = ceil(col("entries") / tile_nodes)
    is_sampled = pmod(xxhash64("node"), col("outsiders")) < sample_size
    probe_side = entries.filter((col("component") != col("largest")) & is_sampled)
    probe_side = probe_side.withColumn(
        "tile", explode(sequence(lit(0).cast("long"), num_tiles - 1))
    )
    index_side = entries.withColumn("tile", pmod(F.hash("node"), num_tiles))
    sketch_a = col("a.sketch")
    sketch_b = col("b.sketch")
    xor_words = [sketch_a[i].bitwiseXOR(sketch_b[i]) for i in range(SKETCH_WORDS)]
    max_overlap = (
        col("a.size") + col("b.size") - reduce(add, map(bit_count, xor_words))
    ) / 2
    return (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["signature", "tile"])
        .filter(col("a.component") != col("b.component"))
        .filter(_meets_similarity_threshold(least("a.reach", "b.reach"), percent))
        .filter(_meets_similarity_threshold(max_overlap, percent))
        .select(col("a.node").alias("seeker"), col("b.node").alias("partner"))
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and relabel their nodes."""
    mapping = connected_components(edges).toDF("component", "target")
    joined = labels.join(mapping, "component", "left")
    return materialise(
        joined.select("node", coalesce("target", "component").alias("component"))
    )


def _label_components(
    nodes: DataFrame, scheme: PrefixScheme, tile_nodes: int
) -> DataFrame:
    """Label every `node` with its `component`.

    A signature's final iteration samples every node outside its largest component.
    """
    index = _build_signature_index(nodes, scheme)
    labels = nodes.select("node", col("node").alias("component"))
    labels = _merge_components(
        labels, _verify_pairs(_generate_star_pairs(index), nodes, scheme.percent)
    )
    sample_size = tile_nodes
    while not index.isEmpty():
        entries = _find_cross_component_entries(index, labels)
        with_sketches = entries.join(nodes.select("node", "sketch"), "node")
        pairs = _generate_cross_component_pairs(
            with_sketches, sample_size, tile_nodes, scheme.percent
        )
        edges = _verify_pairs(pairs, nodes, scheme.percent)
        if not edges.isEmpty():
            edges = edges.join(labels.toDF("low", "one"), "low")
            edges = edges.join(labels.toDF("high", "other"), "high")
            labels = _merge_components(
                labels, materialise(edges.select("one", "other").distinct())
            )
        index = entries.filter(col("outsiders") > sample_size)
        index = index.select("node", "size", "signature", "reach")
        sample_size *= tile_nodes
    return labels


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Return each document's id, row key, `size` and group representative (`first`).

    `first` is null for documents that were ruled out as candidates.
    """
    if not 0 < percent <= 100 or shingle_words < 1 or tile_nodes < 2:
        raise ValueError(
            "expected 0 < percent <= 100, shingle_words >= 1 and tile_nodes >= 2"
        )
    texts = with_deterministic_order(docs.select("doc_id", *row_key(), "text"))
    schema = (
        f"{texts.drop('text').schema.toNullable().toDDL()}, size long, digest binary"
    )
    members = materialise(
        texts.mapInArrow(partial(_summarise_shingle_sets, width=shingle_words), schema)
    )
    min_overlap = expr(f"(size * {percent} + 99) div 100")
    nodes = _build_nodes(
        texts, members.withColumn("least_overlap", min_overlap), shingle_words
    )
    labels = _label_components(nodes, PrefixScheme(percent, class_limits), tile_nodes)
    labelled_nodes = nodes.select("node", "digest", "first").join(labels, "node")
    representatives = materialise(
        labelled_nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups = (
        labelled_nodes.drop("first")
        .join(representatives, "component")
        .select("digest", "first")
    )
    return members.join(groups, "digest", "left")


def near_duplicate_groups(docs: DataFrame, **settings) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. `component_id` is the smallest id in the connected component. `class_limits`
    and `tile_nodes` affect performance but never the result.

    A null or blank text has an empty set and matches nothing; long texts are not truncated. Rows
    are compared by their own text, so duplicate rows and reused ids each get an output row. Rows
    with null ids match normally, but `component_id` is null only if the component has no non-null
    id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, **settings).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    Rows with the same id and text are deduplicated too, even if the text is blank.
    """
    is_duplicate = struct(*ROW_KEY) != struct(*(f"first.{name}" for name in ROW_KEY))
    join_keys = [temp_column_name() for _ in ROW_KEY]
    duplicates = (
        _assign_duplicate_groups(docs, **settings)
        .filter(isnotnull("first") & is_duplicate)
        .select(ROW_KEY)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key()))).dropDuplicates(
        join_keys
    )
    return keyed_docs.join(duplicates.toDF(*join_keys), join_keys, "left_anti").drop(
        *join_keys
    )
