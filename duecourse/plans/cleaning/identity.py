"""Identity resolution: group customer records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from duecourse.functions.amounts import null_to_zero
from duecourse.functions.text import trim_or_null
from duecourse.operators.components import connected_components
from duecourse.operators.joins import join_dimension, with_known_size
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import CUSTOMERS
from duecourse.sources.workspace import materialize


def resolve_customer_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign the same group to customer records that are transitively linked by person ids.

    Nearly all records have a single person id and add no edges. Only records with several ids
    feed the iterative connected components step, as edges between person ids. The remaining
    records inherit the component of their person id.
    """
    id_pairs = raw_customers.select(
        trim_or_null(col("customer_id")).alias("customer_id"),
        trim_or_null(col("customer_unique_id")).alias("claimed"),
    ).where(col("customer_id").isNotNull())
    customers = materialize(
        id_pairs.groupBy("customer_id").agg(
            F.min("claimed").alias("person"),
            (F.min("claimed") < F.max("claimed")).alias("merges"),
        )
    )
    multi_id_customers = with_known_size(customers.where("merges").drop("merges"))
    edges = join_dimension(
        id_pairs, multi_id_customers, ["customer_id"], census=id_pairs
    ).select("person", "claimed")
    components = connected_components(edges).toDF("person", "root")

    members = join_dimension(
        customers.where(col("person").isNotNull()),
        components,
        ["person"],
        "left",
        census=customers,
    ).select("customer_id", coalesce("root", "person").alias("root"))
    groups = (
        members.groupBy("root")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("record_count"))
        .join(components.groupBy("root").count(), "root", "left")
        .withColumn("person_id_count", null_to_zero(col("count")) + 1)
    )
    anonymous_df = customers.where(col("person").isNull()).select(
        "customer_id",
        col("customer_id").alias("group_id"),
        lit(1).cast("long").alias("record_count"),
        lit(0).cast("long").alias("person_id_count"),
    )
    return (
        join_dimension(members, groups, ["root"])
        .select(*anonymous_df.columns)
        .unionByName(anonymous_df)
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer records by person, using the links that deduplication would discard.

    Each group is identified by its smallest customer id and includes record and person id counts.
    """
    return resolve_customer_identities(Source(spark, source).table(CUSTOMERS))
