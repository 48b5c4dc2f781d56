"""Customer identity resolution: customer ids that share an email, document or
phone, directly or through chains, form one cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.operators.graph import connected_components
from snapwright.operators.latest import current_snapshots, valid_snapshots
from snapwright.sources.tables import order_events


def identity_values(snapshots: DataFrame) -> DataFrame:
    """(customer id, tagged normalised value) for every usable email,
    document and phone a snapshot shows."""
    c = F.col("objt_clie")
    email = F.lower(F.trim(c["nom_ende_emai_clie"]))
    email = F.when((email != "") & (email != "n/a"), F.concat(F.lit("email:"), email))
    doc = F.regexp_replace(c["nom_tipo_docm"], "[^0-9]", "")
    doc = F.when(doc != "", F.concat(F.lit("document:"), doc))
    tel = c["objt_tel_clie"]
    phone = F.regexp_replace(F.concat(tel["cod_area_tel"], tel["num_tel_clie"]), "[^0-9]", "")
    phone = F.when(phone != "", F.concat(F.lit("phone:"), phone))
    return (
        snapshots.select(
            c["cod_rfrc_clie"].alias("customer_id"), F.explode(F.array(email, doc, phone)).alias("value")
        )
        .where(F.col("customer_id").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id of the current snapshots: its cluster (least id) and size."""
    events = order_events(spark, tables_dir)
    nodes = (
        current_snapshots(events)
        .select(F.col("objt_clie")["cod_rfrc_clie"].alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    links = identity_values(valid_snapshots(events)).join(nodes, "customer_id")
    comps = connected_components(links, node="customer_id", value="value")
    labelled = nodes.join(comps, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
