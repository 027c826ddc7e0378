"""Parse fuel catalogues from landed JSON snapshots whose fuel names are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind
from gridtide.functions.documents import parse_data_records, json_string
from gridtide.functions.names import clean_name
from gridtide.functions.numbers import parse_number
from gridtide.schemas import SERIES_KEY, SNAPSHOT_ORDER
from gridtide.sources.verdicts import NAME_CLASH, is_usable, with_verdict


def inspect_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Add each snapshot's parsed ``records`` and its ``verdict``, without a shuffle.

    Each record is an array of structs with ``fuel`` (the cleaned name), ``text`` (the value, if it
    is a string or number), ``gco2_value`` (the value, if it parses as a number) and ``is_string``.
    """

    def parse_entry(entry: Column) -> Column:
        fuel = clean_name(entry["key"])
        text = entry["value"].cast("string")

        def build_struct(numeric_value: Column) -> Column:
            string_value = json_string(entry["value"])
            return F.struct(
                fuel.alias("fuel"),
                F.when(numeric_value.isNotNull(), text)
                .otherwise(string_value)
                .alias("text"),
                numeric_value.alias("gco2_value"),
                string_value.isNotNull().alias("is_string"),
            )

        return bind(parse_number(text), build_struct)

    def has_duplicate_fuels(record: Column) -> Column:
        return F.size(F.array_distinct(record["fuel"])) < F.size(record)

    records = F.transform(
        parse_data_records(F.col("body"), "map<string, variant>"),
        lambda record: F.transform(F.map_entries(record), parse_entry),
    )
    return with_verdict(
        snapshots_df, records, NAME_CLASH, F.exists("records", has_duplicate_fuels)
    )


def filter_usable_snapshots(inspected_df: DataFrame) -> DataFrame:
    """Return the snapshots eligible to replace a stored catalogue, with their ``records``."""
    return inspected_df.filter(is_usable()).select(
        *SERIES_KEY, *SNAPSHOT_ORDER, "records"
    )


def explode_snapshot_members(inspected_df: DataFrame) -> DataFrame:
    """Explode usable snapshots into one row per record and fuel entry."""
    id_cols = ("snapshot_id", *SERIES_KEY, "fetched_at")
    records_df = filter_usable_snapshots(inspected_df).select(
        *id_cols, F.posexplode("records").alias("record_pos", "record")
    )
    return records_df.select(*id_cols, "record_pos", F.inline("record")).drop(
        "text", "is_string"
    )


def extract_fuel_lists(inspected_df: DataFrame) -> DataFrame:
    """Return each usable snapshot with a ``fuels`` array of (``fuel``, ``gco2_value``) structs.

    A fuel's factor is its first numeric value in record order. Fuels without one are omitted.
    """
    numeric_entries = F.filter(
        F.flatten("records"), lambda entry: entry["gco2_value"].isNotNull()
    )
    sorted_entries = F.sort_array(
        F.transform(
            numeric_entries,
            lambda entry, index: F.struct(
                entry["fuel"].alias("fuel"),
                index.alias("place"),
                entry["gco2_value"].alias("gco2_value"),
            ),
        )
    )

    def deduplicate_fuels(entries: Column) -> Column:
        return F.filter(
            entries, lambda x, i: ~x["fuel"].eqNullSafe(F.get(entries, i - 1)["fuel"])
        )

    fuels = F.transform(
        bind(sorted_entries, deduplicate_fuels), lambda entry: entry.dropFields("place")
    )
    return (
        filter_usable_snapshots(inspected_df).withColumn("fuels", fuels).drop("records")
    )
