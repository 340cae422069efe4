"""Identity resolution: find accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tillhouse.functions.text import normalize_email, normalize_name, normalize_phone
from tillhouse.operators.components import connected_components
from tillhouse.operators.similarity import similar_texts
from tillhouse.operators.skew import detach_key, tiled_join
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

CONTACT_COLUMNS = ("customer_id", "email", "phone")


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared email or phone number.

    Accounts sharing a contact are linked to their minimum id instead of pairwise, so the edge
    count stays linear even when millions of accounts share a contact.
    """
    contacts = materialize(
        accounts.where("customer_id IS NOT NULL")
        .select(*CONTACT_COLUMNS)
        .distinct()
        .select(
            "customer_id",
            array(normalize_email("email"), normalize_phone("phone")).alias("keys"),
        ),
        "contacts",
    )
    exploded_contacts = contacts.selectExpr(
        "customer_id", "explode(array_compact(keys)) AS contact"
    )
    id_ranges = exploded_contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder"),
        F.max("customer_id").alias("last_holder"),
    )
    shared_contacts = detach_key(
        id_ranges.where("first_holder < last_holder"), "contact"
    )
    edges = exploded_contacts.join(shared_contacts, "contact").select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges)
    sizes = detach_key(components.groupBy("component").count(), "component")
    clustered = components.join(sizes, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        contacts.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS cluster_id",
            "coalesce(count, 1) AS cluster_size",
        )
    )


def fuzzy_matches(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match customers at the same address by name edit distance, ignoring case and accents."""
    blocking_keys = ["address", "zipcode"]
    with_address = materialize(
        customers.where("trim(address) != ''").select(
            "customer_id", "customer_name", *blocking_keys
        ),
        "residents",
    )
    shared_addresses = detach_key(
        with_address.groupBy(*blocking_keys).count().where("count > 1"), *blocking_keys
    )
    candidates = materialize(
        with_address.join(shared_addresses, blocking_keys, "left_semi").select(
            *blocking_keys, "customer_id", normalize_name("customer_name").alias("name")
        ),
        "housemates",
    )

    def alias_candidates(side: str) -> DataFrame:
        return candidates.selectExpr(
            *blocking_keys, f"name AS text_{side}", f"customer_id AS {side}"
        )

    name_pairs = materialize(
        similar_texts(candidates, blocking_keys, "name", max_edits), "similar-names"
    )
    right_matches = materialize(
        tiled_join(name_pairs, alias_candidates("b"), [*blocking_keys, "text_b"]),
        "partners",
    )
    return (
        tiled_join(alias_candidates("a"), right_matches, [*blocking_keys, "text_a"])
        .where("distance > 0 OR a < b")
        .selectExpr(
            "least(a, b) AS customer_id_a",
            "greatest(a, b) AS customer_id_b",
            "distance AS name_distance",
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an identity cluster to every account in bronze or the prior customer dimension."""
    dataset = Dataset(spark, data_dir)
    prior = dataset.table("prior_customers").select(*CONTACT_COLUMNS)
    return identity_clusters(dataset.bronze().select(*CONTACT_COLUMNS).union(prior))


def customer_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the customer dimension: same address and a similar name."""
    return fuzzy_matches(Dataset(spark, data_dir).customers())
