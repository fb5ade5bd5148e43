"""Entity resolution: cluster listings linked transitively by shared phones and websites."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.records import normalize_phone
from hoplake.operators.skew import lookup_join, with_group_aggregates
from hoplake.scratch import materialize


def build_contact_edges(listings: DataFrame) -> DataFrame:
    """Return edges ``a``-``b`` that connect all ids with the same phone or website.

    Each id is linked to the lowest id that shares the value: n - 1 edges for n ids, not all pairs.
    """
    contacts = F.array(
        normalize_phone(), F.nullif(F.lower(F.trim("website_url")), F.lit(""))
    )
    shared_contacts = with_group_aggregates(
        listings.select("id", F.posexplode(contacts).alias("kind", "contact")).dropna(),
        ["kind", "contact"],
        F.min("id").alias("lowest"),
        F.count("*").alias("n_ids"),
        spread_by="id",
        having=F.col("n_ids") > 1,
    )
    edges = shared_contacts.select(F.col("lowest").alias("a"), F.col("id").alias("b"))
    return edges.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``label`` per ``node`` in ``edges``; nodes share a label if and only if connected.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the neighbour with the lowest hash, or keeps its label
    if its own hash is lower. Each iteration removes a constant fraction of the nodes on average, so
    the graph keeps shrinking and the iteration count is logarithmic even for long chains. On
    alternate iterations every node must pick a neighbour, merging all leaves of a star at once.
    """
    label_mappings = []
    for seed in count():
        endpoints = materialize(_choose_labels(edges, seed), "link-ends")
        label_mappings.append(endpoints.select("node", "label").distinct())
        edges = (
            endpoints.groupBy(F.least("node", "other"), F.greatest("node", "other"))
            .agg(F.min("label").alias("a"), F.max("label").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .select("a", "b")
            .distinct()
        )
        edges = materialize(edges, "links")
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    while label_mappings:
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined = lookup_join(
            label_mappings.pop(), final_labels, ["label"], spread_by="node", how="left"
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return materialize(labels, "labels")


def listing_clusters(listings: DataFrame) -> DataFrame:
    """Return each id with its cluster's lowest id and size. Expects one row per id."""
    contacts = materialize(listings.select("id", "phone", "website_url"), "contacts")
    clusters = with_group_aggregates(
        connected_components(materialize(build_contact_edges(contacts), "links")),
        ["label"],
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        spread_by="node",
    )
    return contacts.join(clusters, F.col("id") == F.col("node"), "left").select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return both endpoints of every edge, each with the ``label`` of the node it merges into."""
    endpoints = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("node", "other")
    )
    label = F.min(F.least(node_key, neighbour_key) if seed % 2 else neighbour_key)[
        "label"
    ]
    return with_group_aggregates(
        endpoints, ["node"], label.alias("label"), spread_by="other"
    )
