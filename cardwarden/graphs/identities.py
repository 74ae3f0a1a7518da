"""Entity resolution for clients with shared passports or phones, or near-duplicate names.

A placeholder phone number can be shared by a large fraction of all clients. Clients are therefore
linked through the shared value, never pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import full_name
from cardwarden.operators.graph import connected_components, find_nearest_seeds
from cardwarden.operators.joins import skew_join
from cardwarden.operators.similarity import find_one_edit_pairs
from cardwarden.session import get_shuffle_partitions
from cardwarden.storage.scratch import materialize

NAME_KEY_COLUMNS = ["date_of_birth", "name"]
CLIENTS_PER_SALT = 100


def find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return one row per `client_id` and shared `identifier`.

    `anchor` is the smallest client id with that identifier. Null and empty values are ignored, and
    a passport never matches a phone.
    """
    client_identifiers = (
        clients.unpivot("client_id", ["passport_num", "phone"], "kind", "value")
        .filter("value != ''")
        .selectExpr("client_id", "concat(kind, ':', value) AS identifier")
    )
    shared_identifiers = (
        client_identifiers.groupBy("identifier")
        .agg(F.min("client_id").alias("anchor"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    return skew_join(
        client_identifiers, shared_identifiers, ["identifier"], "inner", "client_id"
    )


def find_identity_rings(clients: DataFrame) -> DataFrame:
    """Find connected components over shared identifiers; `ring_id` is the smallest client id."""
    edges = find_shared_identifiers(clients).select("client_id", "anchor")
    members = connected_components(edges).toDF("client_id", "ring_id")
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return skew_join(members, sizes, ["ring_id"], "inner", "client_id")


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client's nearest blacklisted client and the distance in shared identifiers.

    The search treats identifiers as nodes and each client as an edge between its passport and its
    phone. A client who is not blacklisted is one hop further than its nearest identifier.
    """
    blacklisted = clients.join(blacklist, "passport_num", "left_semi").select(
        "client_id"
    )
    identifiers = materialize(
        find_shared_identifiers(clients).selectExpr("client_id", "identifier AS node"),
        "identifiers",
    )
    edges = identifiers.groupBy("client_id").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    seeds = identifiers.join(blacklisted, "client_id").withColumnRenamed(
        "client_id", "origin"
    )
    node_distances = find_nearest_seeds(edges.filter("a != b").select("a", "b"), seeds)
    client_distances = skew_join(
        identifiers, node_distances, ["node"], "inner", "client_id"
    )
    return (
        blacklisted.selectExpr("client_id", "0 AS hops", "client_id AS nearest_listed")
        .union(client_distances.selectExpr("client_id", "hops + 1", "origin"))
        .groupBy("client_id")
        .agg(F.min(F.struct("hops", "nearest_listed")).alias("nearest"))
        .select("client_id", "nearest.*")
    )


def find_near_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs with the same birth date and lowercased names within edit distance 1.

    Matching runs on distinct names, and only matching names are joined back to clients, so the
    cost scales with the output size rather than the number of clients per birth date.
    """
    persons = clients.dropna(subset=["date_of_birth", "last_name"]).select(
        "client_id", "passport_num", "date_of_birth", F.lower(full_name()).alias("name")
    )
    name_counts = materialize(persons.groupBy(*NAME_KEY_COLUMNS).count(), "spellings")
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "date_of_birth", "name AS name_a", "name AS name_b", "0 AS distance"
    )
    fuzzy_matches = find_one_edit_pairs(name_counts, *NAME_KEY_COLUMNS).withColumn(
        "distance", F.lit(1)
    )
    pairs = _expand_to_clients(
        exact_matches.unionByName(fuzzy_matches), persons, name_counts
    )
    return pairs.filter("distance = 1 OR client_id_a < client_id_b").selectExpr(
        "least(client_id_a, client_id_b) AS client_a",
        "greatest(client_id_a, client_id_b) AS client_b",
        "distance",
        "coalesce(passport_num_a = passport_num_b, false) AS same_passport",
    )


def _expand_to_clients(
    matches: DataFrame, persons: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Expand each pair of matching names into pairs of clients.

    A name shared by many clients produces a large output from a small input, which adaptive query
    execution cannot predict. The join is therefore salted to spread those clients across tasks.
    """

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        columns = ("client_id", "passport_num", "name")
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})

    salt_counts = name_counts.select(
        *NAME_KEY_COLUMNS, F.ceil(F.col("count") / CLIENTS_PER_SALT).alias("shares")
    )
    salted_persons = persons.join(salt_counts, NAME_KEY_COLUMNS).withColumn(
        "share", F.pmod(F.xxhash64("client_id"), F.col("shares"))
    )
    join_keys = ["date_of_birth", "name_b", "share"]
    return (
        matches.join(add_suffix(salt_counts, "b"), ["date_of_birth", "name_b"])
        .join(add_suffix(persons, "a"), ["date_of_birth", "name_a"])
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .repartition(get_shuffle_partitions(matches.sparkSession), *join_keys)
        .join(add_suffix(salted_persons, "b"), join_keys)
    )
