"""Finding people recorded under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components

# White space of any script, no-break spaces included, at either end of a text.
OUTER_SPACE = r"^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$"


def comparable(c: Column) -> Column:
    """Text without white space at its ends and without case; NULL if nothing is left.

    Going up, down and up again gives one form to letters whose capital has
    several small forms or is written as two letters.
    """
    text = F.regexp_replace(c, OUTER_SPACE, "")
    return F.when(text != "", F.upper(F.lower(F.upper(text))))


def match_customers(customer: DataFrame) -> DataFrame:
    """Per Silver customer: the person it stands for and how many records that person has.

    Customers match if their first names, their last names, and their email
    addresses or phone numbers agree, and matches chain.  A person's id is the
    smallest customer id among the records.  Every record is linked to the first
    one with the same values, so a value that very many records share gives one
    link a record.
    """
    contact = F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), comparable(F.col("email_address")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), comparable(F.col("phone")).alias("value")),
    ))
    values = customer.select(
        "customer_id", comparable(F.col("first_name")).alias("first"), comparable(F.col("last_name")).alias("last"), contact.alias("contact"),
    ).select("customer_id", "first", "last", "contact.*").dropna()
    same = ["first", "last", "kind", "value"]
    shared = values.groupBy(*same).agg(F.min("customer_id").alias("b"), F.count("customer_id").alias("held")).where("held > 1")
    links = values.join(shared, same).select(F.col("customer_id").alias("a"), "b")
    people = connected_components(customer.sparkSession, links)
    sizes = people.groupBy("component").agg(F.count("node").alias("records"))
    known = people.join(sizes, "component")
    return customer.join(known, customer["customer_id"] == known["node"], "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("person_id"),
        F.coalesce("records", F.lit(1)).cast("bigint").alias("record_count"),
    )
