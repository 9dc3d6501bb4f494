"""Provider networks: providers linked through shared patients, and the
connected components of that graph.

Two providers are linked when they share at least ``min_shared`` distinct
patients. Counting shared patients pair by pair would emit every pair of
providers within each patient, which is quadratic for a patient seen by very
many providers. So patients are split by how many providers they saw:

* a *light* patient (at most ``heavy_after`` providers) emits its provider
  pairs, bounded by heavy_after squared per patient;
* a *heavy* patient emits no pairs. Instead each provider carries the sorted
  list of its heavy patients. A light pair adds the heavy patients both share
  to its count; providers sharing ``min_shared`` heavy patients and no light
  one are found by grouping providers on every ``min_shared``-subset of
  their heavy patients: everyone in such a group shares those patients, so
  each is linked to the group's smallest provider (a star, not all pairs).

Components are then found by min-label propagation with pointer jumping;
each round is checkpointed, so the lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _subsets(arr: str, size: int) -> F.Column:
    """All ``size``-element subsets (as arrays) of a sorted array column."""
    if size != 3:
        raise ValueError("only subsets of three are supported")
    return F.expr(
        f"flatten(transform(sequence(0, size({arr}) - 3), i -> flatten(transform(sequence(i + 1, size({arr}) - 2),"
        f" j -> transform(sequence(j + 1, size({arr}) - 1), k -> array({arr}[i], {arr}[j], {arr}[k]))))))"
    )


def shared_patient_links(incidences: DataFrame, min_shared: int = 3, heavy_after: int = 512) -> DataFrame:
    """Links (src < dst) between providers sharing at least ``min_shared``
    distinct patients, or star links to a group's smallest provider that
    connect the same components. ``incidences`` holds distinct
    (patient_id, provider_npi) rows."""
    if min_shared != 3:
        raise ValueError("links are defined for three shared patients")
    degree = incidences.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_providers"))
    tagged = incidences.join(degree, "patient_id")
    light = tagged.where(F.col("_providers") <= heavy_after).select("patient_id", "provider_npi")
    heavy = tagged.where(F.col("_providers") > heavy_after).select("patient_id", "provider_npi")

    a, b = light.alias("a"), light.alias("b")
    light_pairs = (
        a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.provider_npi") < F.col("b.provider_npi")))
        .groupBy(F.col("a.provider_npi").alias("src"), F.col("b.provider_npi").alias("dst"))
        .agg(F.count(F.lit(1)).alias("_light"))
    )
    heavy_sets = heavy.groupBy("provider_npi").agg(F.array_sort(F.collect_list("patient_id")).alias("_heavy"))
    hs, hd = heavy_sets.alias("hs"), heavy_sets.alias("hd")
    counted = (
        light_pairs.join(hs, F.col("src") == F.col("hs.provider_npi"), "left")
        .join(hd, F.col("dst") == F.col("hd.provider_npi"), "left")
        .select("src", "dst", (F.col("_light") + F.coalesce(
            F.size(F.array_intersect(F.col("hs._heavy"), F.col("hd._heavy"))), F.lit(0))).alias("_shared"))
    )
    pair_links = counted.where(F.col("_shared") >= min_shared).select("src", "dst")
    triples = heavy_sets.where(F.size("_heavy") >= 3).select(
        "provider_npi", F.explode(_subsets("_heavy", 3)).alias("_triple"))
    hubs = triples.groupBy("_triple").agg(F.min("provider_npi").alias("_hub"))
    star_links = (
        triples.join(hubs, "_triple")
        .where(F.col("provider_npi") != F.col("_hub"))
        .select(F.col("_hub").alias("src"), F.col("provider_npi").alias("dst"))
    )
    return pair_links.unionByName(star_links).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the
    node's connected component; every node of ``nodes`` appears."""
    edges = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        nbr = edges.join(labels, edges.dst == labels.node).groupBy("src").agg(F.min("label").alias("_nbr"))
        step = labels.join(nbr, labels.node == nbr.src, "left").select(
            "node", F.least("label", F.coalesce("_nbr", "label")).alias("label"))
        parent = step.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = step.join(parent, step.label == parent._p, "left").select(
            "node", F.least("label", F.coalesce("_pl", "label")).alias("label")).checkpoint(eager=True)
        old = labels.select("node", F.col("label").alias("_old"))
        changed = jumped.join(old, "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def provider_components(silver: DataFrame, min_shared: int = 3) -> DataFrame:
    """Per provider NPI: its component (smallest NPI in it), the component's
    size and the provider's distinct patients."""
    rows = silver.where(F.col("provider_npi").isNotNull() & F.col("patient_id").isNotNull())
    incidences = rows.select("patient_id", "provider_npi").distinct().checkpoint(eager=True)
    nodes = incidences.groupBy(F.col("provider_npi").alias("node")).agg(F.count(F.lit(1)).alias("patients"))
    components = connected_components(nodes.select("node"), shared_patient_links(incidences, min_shared))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        components.join(sizes, "component").join(nodes, "node")
        .select(F.col("node").alias("provider_npi"), "component", "component_size", "patients")
    )
