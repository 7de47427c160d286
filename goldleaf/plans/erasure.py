"""Erasing people from every stored layer.

A person is known by the SHA-256 digest of the standardized customer id, so layers
that hold ids and layers that hold pseudonyms are searched in the same way.
Layers that hold people are partitioned by the start of that digest: all rows of a
person are in one folder of each layer, and only the folders of files that hold somebody to be
erased are written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.functions.privacy import sha256_hex
from goldleaf.plans import sales
from goldleaf.plans.customers import CUSTOMER_GOLD, PROFILES, PROFILES_BRONZE, customer_gold, merge_profiles, read_profiles
from goldleaf.plans.orders import clean_orders, read_drops
from goldleaf.plans.privacy import ERASURE_TABLES, bronze_orders, resolve_subjects, tokenize
from goldleaf.sources.storage import Checked, Layers, new_workspace, remove_folder
from goldleaf.sources.tables import read_source

ORDERS_BRONZE, ORDERS_SILVER = "bronze/sales/orders", "silver/sales/orders"
PROFILE_RECORDS = "silver/sales/customer_profiles"
EMAIL_TOKENS = "tokens/customer_email"
# Every table that holds people, with the column that names them and whether it holds digests.
PEOPLE_COLUMNS = {
    PROFILES_BRONZE: ("customer_id", False),
    PROFILE_RECORDS: ("customer_id", False),
    PROFILES: ("customer_id", False),
    CUSTOMER_GOLD: ("customer_id_hash", True),
    ORDERS_BRONZE: ("customer_id", False),
    ORDERS_SILVER: ("customer_id", False),
}
LAYERS = {"customers_bronze": PROFILES_BRONZE, "customers_silver": PROFILES, "customers_gold": CUSTOMER_GOLD,
          "orders_bronze": ORDERS_BRONZE, "orders_silver": ORDERS_SILVER}
# Partition column of layers that hold people.
BUCKET = "person_bucket"


def person(column: str, hashed: bool = False) -> Column:
    """The digest that stands for a person, null where a row names nobody."""
    return F.lower(F.trim(column)) if hashed else sha256_hex(F.nullif(parse.std_key(column), F.lit("")))


def store_people(store: Layers, df: DataFrame, table: str, digits: int = 1) -> DataFrame:
    """Write ``table`` in folders by the first hex ``digits`` of each person's digest; more rows call for more digits."""
    bucket = F.concat(F.lit("p"), F.substring(person(*PEOPLE_COLUMNS[table]), 1, digits))
    return store.replace(df.withColumn(BUCKET, bucket), table, (BUCKET,))


def list_people(store: Layers, people: DataFrame) -> Checked:
    """The people's digests, stored, so that their size is known and joins send them to the rows instead of shuffling these.

    The caller removes the list, since it names people.
    """
    return store.check(people.select("person").where("person is not null").distinct(), "people")


def erase_people(store: Layers, people: DataFrame) -> dict[str, Checked]:
    """Remove people (column ``person``) from all tables of the store that hold any.

    Returns per table what was found: person, the name they go by there, file, the
    table's partition value and ``rows``.  Folders without these people keep their files.  The caller removes
    the findings, since they name people.
    """
    listed = list_people(store, people)
    people, found = listed.rows, {}
    for table, (column, hashed) in PEOPLE_COLUMNS.items():
        if not store.exists(table):
            continue
        rows = store.read(table, evolved=True)
        part = store.partition(table)
        value = F.col(part) if part else F.lit(None).cast("string")
        held = rows.select(person(column, hashed).alias("person"), F.col(column).alias("name"),
                           F.col("_metadata.file_path").alias("file"), value.alias("part"))
        found[table] = store.check(held.join(people, "person", "left_semi").groupBy("person", "name", "file", "part").agg(
            F.count(F.lit(1)).alias("rows")), table)
        if not found[table].count:
            continue
        names = found[table].rows.select(F.col("name").alias(column)).distinct()
        kept = rows.join(names, column, "left_anti").select(*rows.columns)
        if part is None:
            store.replace(kept, table)
            continue
        erased = {row["part"]: row["rows"] for row in found[table].rows.groupBy("part").agg(F.sum("rows").alias("rows")).collect()}
        touched = F.col(part).isin([*erased])
        before = {row[part]: row["count"] for row in rows.where(touched).groupBy(part).count().collect()}
        total = sum(before.values())
        store.write_parts(kept.where(touched), table, part, [p for p, n in before.items() if n == erased[p]],
                          total - sum(erased.values()), total)
    remove_folder(store.spark, listed.path)
    return found


def forget_tokens(store: Layers, profiles: str) -> None:
    """Drop e-mail tokens whose address no stored profile has any more."""
    if store.exists(EMAIL_TOKENS) and store.exists(profiles):
        emails = store.read(profiles).select(F.col("customer_email").alias("value"))
        store.replace(store.read(EMAIL_TOKENS).join(emails, "value", "left_semi"), EMAIL_TOKENS)


def rows_per_person(found: dict[str, Checked], names: dict[str, str]) -> DataFrame:
    """person, table_name and the rows found, for tables under the given names."""
    return reduce(DataFrame.unionByName, [
        found[table].rows.groupBy("person").agg(F.sum("rows").alias("rows")).withColumn("table_name", F.lit(name))
        for name, table in names.items() if table in found])


def log_of(asked: DataFrame, found: dict[str, Checked], names: dict[str, str]) -> DataFrame:
    """One row for each row of ``asked`` and table name, with the rows deleted (0 if none)."""
    each = asked.select("*", F.explode(F.array(*map(F.lit, names))).alias("table_name"))
    return each.join(rows_per_person(found, names), ["person", "table_name"], "left").select(
        *[c for c in each.columns if c != "person"], F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_deleted"))


def landing_files_with(people: DataFrame, drops: DataFrame) -> DataFrame:
    """Landing files that still hold somebody, for whoever looks after the landing zone: file and rows."""
    return drops.select(person("customer_id").alias("person"), "source_file").join(people.select("person"), "person", "left_semi").groupBy(
        "source_file").agg(F.count(F.lit(1)).alias("rows"))


def finish_erasure(store: Layers, people: DataFrame, drops: DataFrame, found: dict[str, Checked], log: DataFrame,
                   table: str, profiles: str) -> DataFrame:
    """What follows an erasure: tokens, sales gold, the report on landing files and the deletion log, which is returned."""
    forget_tokens(store, profiles)
    sales.publish_daily_revenue(store, store.read(ORDERS_SILVER))
    listed = list_people(store, people)
    store.replace(landing_files_with(listed.rows, drops), "audit/landing_files_with_people")
    remove_folder(store.spark, listed.path)
    files = [found[t].rows.select(F.lit(t).alias("table_name"), "file").distinct() for t in found]
    store.replace(reduce(DataFrame.unionByName, files), "audit/erased_files")
    out = store.replace(log, table)
    for each in found.values():
        remove_folder(store.spark, each.path)
    return out


def people_asked_for(requests: DataFrame) -> DataFrame:
    """request_id and the person it names, by customer id or else by digest; null if by neither."""
    return requests.select("request_id", F.coalesce(person("customer_id"), F.nullif(
        person("customer_id_sha256", hashed=True), F.lit(""))).alias("person"))


def erase_requested(store: Layers, requests: DataFrame, drops: DataFrame) -> DataFrame:
    """Erase everybody named in ``requests`` from all layers; returns the deletion log, five rows a request.

    Requests that name the same person report equal counts; those that name nobody, zeros.
    """
    asked = people_asked_for(requests)
    found = erase_people(store, asked)
    return finish_erasure(store, asked, drops, found, log_of(asked, found, LAYERS), "audit/erasure_requests", PROFILES)


def erase_subjects(store: Layers, subjects: DataFrame, drops: DataFrame) -> DataFrame:
    """Erase resolved subjects (``customer_id``) from all tables of the store.

    Returns the deletion log of the profile records and of bronze and silver orders,
    one row per subject and table.
    """
    asked = subjects.select("customer_id").where("customer_id is not null").distinct().withColumn("person", person("customer_id"))
    found = erase_people(store, asked)
    names = dict(zip(ERASURE_TABLES, (PROFILE_RECORDS, ORDERS_BRONZE, ORDERS_SILVER)))
    return finish_erasure(store, asked, drops, found, log_of(asked, found, names), "audit/erased_subjects", PROFILE_RECORDS)


def build_order_layers(store: Layers, drops: DataFrame) -> DataFrame:
    """Store bronze and silver orders by person, and sales gold; returns silver."""
    store_people(store, bronze_orders(drops), ORDERS_BRONZE)
    silver = store_people(store, clean_orders(drops), ORDERS_SILVER)
    sales.publish_daily_revenue(store, silver)
    return silver


def people_in_files(store: Layers, people: DataFrame) -> DataFrame:
    """Stored files that hold any of ``people``, in clear or by digest: table_name and file."""
    tables = [store.read(table, evolved=True).select(F.lit(table).alias("table_name"), F.col("_metadata.file_path").alias("file"),
                                                     person(column, hashed).alias("person"))
              for table, (column, hashed) in PEOPLE_COLUMNS.items() if store.exists(table)]
    return reduce(DataFrame.unionByName, tables).join(people.select("person"), "person", "left_semi").select("table_name", "file").distinct()


# -- jobs ------------------------------------------------------------------

def erase_all_layers_job(spark, data_dir, store=None):
    """Store all layers of the customer and sales products, then carry out all erasure requests on them."""
    store = store or Layers(spark, new_workspace(spark, "erasure"))
    drops, records = read_drops(spark, data_dir), read_profiles(spark, data_dir)
    silver = build_order_layers(store, drops)
    store_people(store, records, PROFILES_BRONZE)
    profiles = store_people(store, merge_profiles(None, records), PROFILES)
    store_people(store, customer_gold(profiles, silver), CUSTOMER_GOLD)
    tokenize(profiles, "customer_email", store, EMAIL_TOKENS, "email_token")
    return erase_requested(store, read_source(spark, data_dir, "erasure_requests"), drops)


def erase_subjects_job(spark, data_dir, store=None):
    """Store profile records and orders, then erase the subjects of all requests that can be resolved."""
    store = store or Layers(spark, new_workspace(spark, "erasure"))
    drops, records = read_drops(spark, data_dir), read_profiles(spark, data_dir)
    build_order_layers(store, drops)
    tokenize(store_people(store, records, PROFILE_RECORDS), "customer_email", store, EMAIL_TOKENS, "email_token")
    return erase_subjects(store, resolve_subjects(read_source(spark, data_dir, "erasure_requests"), records), drops)
