"""Brute-force reference implementations of the library's computations, on lists of dicts."""

from collections import Counter, defaultdict
from statistics import fmean, pstdev

from floodgauge.schema import FLOW_KEY


def group_by_key(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def flow_of(row: dict) -> tuple:
    return tuple(row[name] for name in FLOW_KEY)


def group_values_by_series(records) -> dict[tuple[str, str], list[float]]:
    """Return the sorted values for each (class, record variable) pair."""
    series = defaultdict(list)
    for row in records:
        values = {name: float(row[name]) for name in ("packets", "bytes", "rate")}
        if row["duration"] > 0:
            values["byte_rate"] = row["bytes"] / row["duration"]
        for variable, value in values.items():
            series["DDoS" if row["is_ddos"] else "Legit", variable].append(value)
    return {key: sorted(values) for key, values in series.items()}


def remove_iqr_outliers(sorted_values: list[float]) -> list[float]:
    q1 = sorted_values[len(sorted_values) // 4]
    q3 = sorted_values[3 * len(sorted_values) // 4]
    return [
        value
        for value in sorted_values
        if q1 - 1.5 * (q3 - q1) < value < q3 + 1.5 * (q3 - q1)
    ]


def fit_scorer(records):
    """Fit the detector on the records and return its scoring function."""
    attacks = [row for row in records if row["is_ddos"]]
    port_counts = Counter(row["destination_port"] for row in attacks)
    bytes_by_host = Counter()
    for row in attacks:
        bytes_by_host[row["destination_address"]] += row["bytes"]
    top_ports = sorted(port_counts, key=lambda port: (-port_counts[port], port))[:1]
    top_hosts = sorted(bytes_by_host, key=lambda host: (-bytes_by_host[host], host))[:4]

    samples = defaultdict(list)
    for (_, variable), values in group_values_by_series(attacks).items():
        samples[variable] = remove_iqr_outliers(values)
    for flow in group_by_key(
        (row for row in records if row["duration"] > 0), flow_of
    ).values():
        if any(row["is_ddos"] for row in flow):
            duration = sum(row["duration"] for row in flow)
            samples["flow_rate"].append(sum(row["packets"] for row in flow) / duration)
            samples["flow_byte_rate"].append(
                sum(row["bytes"] for row in flow) / duration
            )
    gaussians = {
        name: (fmean(values), pstdev(values))
        for name, values in samples.items()
        if values
    }

    def score(row: dict) -> float:
        weights = [
            row["destination_port"] in top_ports,
            row["destination_address"] in top_hosts,
        ]
        for name, (mean, stddev) in gaussians.items():
            weights.append(
                1 - min(abs(row[name] - mean) / (3 * stddev), 1) if stddev else 0
            )
        return sum(weights) / 8

    return score


def compute_confusion_matrix(rows, is_flagged) -> tuple[int, int, int, int]:
    counts = Counter((is_flagged(row), row["is_ddos"]) for row in rows)
    return (
        counts[True, True],
        counts[True, False],
        counts[False, True],
        counts[False, False],
    )


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
