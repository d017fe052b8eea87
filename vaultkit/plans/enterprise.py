"""Loading models into staging and promoting staged tables to the enterprise layer.

Promotion renames ``BDS`` to ``BDE`` in table names (case-sensitive) and
appends gzip Parquet under a root given by the caller, registering each table.
A plain promotion keeps every row, so a replay doubles the table; the
insert-only promotion appends only new hub and link keys and only satellite
rows that differ from the key's stored latest, so a replay adds nothing.
Allow-listed column transformations are checked before anything is written.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.audit import DEFAULT_LOAD_TS, LOAD_TIME, RECORD_SOURCE
from vaultkit.functions.derive import TRANSFORMATIONS, check_transformations
from vaultkit.operators.history import first_by, load_satellite_batch, new_keys
from vaultkit.operators.staging import satellite
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.model import Model, load_model, model_from_dict, stage_entity, table_counts
from vaultkit.session import new_run_dir
from vaultkit.sources.catalog import Layer, layer_table, register_external, store_table
from vaultkit.sources.files import source_path

STAGING_PREFIX = "BDS_"


def enterprise_name(table: str) -> str:
    """The enterprise name of a staged table: every 'BDS' becomes 'BDE' (case-sensitive)."""
    return table.replace("BDS", "BDE")


def promote(df: DataFrame, table: str, layer: Layer, transformations=()) -> DataFrame:
    """Append a staged table to the enterprise layer, applying allow-listed transformations.

    ``transformations`` holds ``(column, name)`` pairs; an unknown name raises
    before anything is written. Returns the enterprise table read back.
    """
    pairs = check_transformations(transformations)
    out = df.withColumns({c: TRANSFORMATIONS[name](c) for c, name in pairs}) if pairs else df
    return store_table(out, layer, enterprise_name(table), mode="append")


def promote_insert_only(df: DataFrame, table: str, layer: Layer, kind: str, hash_key: str,
                        attributes=()) -> None:
    """Promote without duplicates, appending in one job per table.

    Hubs and links: one row per hash key, new keys only. Satellites: one row
    per key and load time (smallest attribute text), appended only when later
    than and different from the key's stored latest row.
    """
    target = enterprise_name(table)
    if kind in ("hub", "link"):
        order = [LOAD_TIME, RECORD_SOURCE, *[c for c in df.columns if c not in (hash_key, LOAD_TIME, RECORD_SOURCE)]]
        # Stored keys go first, so that a replay has nothing left to reduce.
        stored = layer_table(df.sparkSession, layer, target)
        fresh = df if stored is None else new_keys(df, stored, hash_key)
        store_table(first_by(fresh, [hash_key], order, df.columns), layer, target, mode="append")
        return
    if kind != "satellite":
        raise ValueError(f"unknown table kind {kind!r}")
    stored = layer_table(df.sparkSession, layer, target)
    stored = df.limit(0) if stored is None else stored
    new_rows, _late = load_satellite_batch(stored, df, hash_key, LOAD_TIME, list(attributes), carry=[RECORD_SOURCE])
    store_table(new_rows.select(*df.columns), layer, target, mode="append")


def staged_vault_model() -> Model:
    """The flight vault with staging table names prefixed ``BDS_``."""
    entities = tuple(replace(e, hub_table=STAGING_PREFIX + e.hub_table, satellite_table=STAGING_PREFIX + e.satellite_table)
                     for e in fs.FLIGHT_VAULT.entities)
    links = tuple(replace(lk, table=STAGING_PREFIX + lk.table) for lk in fs.FLIGHT_VAULT.links)
    return Model(entities, links)


def load_flight_vault(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                      root: str | None = None) -> DataFrame:
    """Load airports and flights into hubs and satellites, then the departure link; count each table."""
    tables = load_model(fs.FLIGHT_VAULT, lambda name: fs.read(spark, source_dir, name),
                        fs.staging_layer(spark, "flight-vault", root), load_ts)
    return table_counts(tables)


def load_declared_model(spark: SparkSession, source_dir: str, description=None, load_ts: str = DEFAULT_LOAD_TS,
                        root: str | None = None) -> DataFrame:
    """Load a model declared as plain data (entities, then links); count each stored table.

    A source named ``database.table`` is read from the catalog, any other from ``source_dir``.
    """
    model = model_from_dict(description or fs.FLIGHT_SEARCH_DESCRIPTION)
    tables = load_model(model, lambda name: spark.table(name) if "." in name else fs.read(spark, source_dir, name),
                        fs.staging_layer(spark, "declared-model", root), load_ts)
    return table_counts(tables)


def catalog_model(database: str) -> dict:
    """Airports, airlines and flights from catalog tables; flights linked to both, and split by whether their airport is known."""
    flights_by_airport = {"left": "Flight", "right": "Airport", "on": [["DepartureAirportCode", "AirportCode"]]}
    return {
        "entities": [
            {"name": "Airport", "source": f"{database}.airport", "record_source": fs.AIRPORT.record_source,
             "keys": fs.AIRPORT.keys, "attributes": fs.AIRPORT.attributes},
            {"name": "Airline", "source": f"{database}.airline", "record_source": fs.AIRLINE.record_source,
             "keys": fs.AIRLINE.keys, "attributes": fs.AIRLINE.attributes},
            {"name": "Flight", "source": f"{database}.flight", "record_source": fs.FLIGHT_SOURCE,
             "keys": fs.FLIGHT.keys, "attributes": fs.FLIGHT.attributes},
        ],
        "links": [
            {**flights_by_airport, "table": "linkFlightAirportAirline", "hash_key": "LinkFlightAirportAirlineHashKey",
             "more": [{"entity": "Airline", "on": [["AirlineCode", "AirlineCode"]]}]},
            {**flights_by_airport, "table": "linkFlightKnownAirport", "hash_key": "LinkFlightKnownAirportHashKey", "how": "semi"},
            {**flights_by_airport, "table": "linkFlightUnknownAirport", "hash_key": "LinkFlightUnknownAirportHashKey", "how": "anti"},
        ],
    }


def load_catalog_model(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Register the sources as catalog tables, load the declared model over them, and count each table's rows per hash key."""
    layer = fs.staging_layer(spark, "catalog-model", root)
    database = "sources_" + new_run_dir(spark, "sources").rsplit("-", 1)[-1]
    for name in ("airport", "airline", "flight"):
        register_external(spark, database, name, source_path(source_dir, name))
    model = model_from_dict(catalog_model(database))
    tables = load_model(model, spark.table, layer, load_ts)
    keys = {t: e.hash_key for e in model.entities for t in (e.hub_table, e.satellite_table)} | {lk.table: lk.hash_key for lk in model.links}
    counts = [df.groupBy(F.col(keys[name]).alias("HashKey")).agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "HashKey", "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _staged_vault(spark, source_dir, load_ts, root):
    model = staged_vault_model()
    return model, load_model(model, lambda name: fs.read(spark, source_dir, name),
                             fs.staging_layer(spark, "promote-staging", root), load_ts)


def promote_enterprise_append(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                              times: int = 2, root: str | None = None, enterprise_root: str | None = None) -> DataFrame:
    """Promote the five staged vault tables ``times`` times by plain append; count each enterprise table."""
    _, staged = _staged_vault(spark, source_dir, load_ts, root)
    layer = fs.enterprise_layer(spark, "promote-append", enterprise_root)
    promoted = {}
    for _ in range(times):
        for table, df in staged.items():
            promoted[enterprise_name(table)] = promote(df, table, layer)
    return table_counts(promoted)


def promote_enterprise_insert_only(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                                   times: int = 2, root: str | None = None, enterprise_root: str | None = None) -> DataFrame:
    """Promote the staged vault tables ``times`` times without duplicates; count each enterprise table."""
    model, staged = _staged_vault(spark, source_dir, load_ts, root)
    layer = fs.enterprise_layer(spark, "promote-insert-only", enterprise_root)
    kinds = {}
    for e in model.entities:
        kinds[e.hub_table] = ("hub", e.hash_key, ())
        kinds[e.satellite_table] = ("satellite", e.hash_key, e.attributes)
    for lk in model.links:
        kinds[lk.table] = ("link", lk.hash_key, ())
    for _ in range(times):
        for table, df in staged.items():
            kind, key, attrs = kinds[table]
            promote_insert_only(df, table, layer, kind, key, attrs)
    return table_counts({enterprise_name(t): spark.table(layer.name(enterprise_name(t))) for t in staged})


def promote_enterprise_transformed(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                                   transformations=(("PayloadBytes", "transformBytesToKBytes"),),
                                   enterprise_root: str | None = None) -> DataFrame:
    """Promote the flight satellite (with PayloadBytes) applying allow-listed transformations."""
    staged = stage_entity(fs.read(spark, source_dir, "flight"), fs.FLIGHT, load_ts)
    sat = satellite(staged, fs.FLIGHT.hash_key, [*fs.FLIGHT.attributes, "PayloadBytes"])
    layer = fs.enterprise_layer(spark, "promote-transformed", enterprise_root)
    return promote(sat, STAGING_PREFIX + fs.FLIGHT.satellite_table, layer, transformations)


def promote_hub_satellite(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                          root: str | None = None, enterprise_root: str | None = None) -> DataFrame:
    """Promote the staged hubs and satellites of the flight vault once; count each enterprise table."""
    model, staged = _staged_vault(spark, source_dir, load_ts, root)
    layer = fs.enterprise_layer(spark, "promote-hub-satellite", enterprise_root)
    names = [t for e in model.entities for t in (e.hub_table, e.satellite_table)]
    return table_counts({enterprise_name(t): promote(staged[t], t, layer) for t in names})


def promote_link(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                 root: str | None = None, enterprise_root: str | None = None) -> DataFrame:
    """Promote the staged departure link of the flight vault once; count the enterprise table."""
    model, staged = _staged_vault(spark, source_dir, load_ts, root)
    layer = fs.enterprise_layer(spark, "promote-link", enterprise_root)
    return table_counts({enterprise_name(lk.table): promote(staged[lk.table], lk.table, layer) for lk in model.links})
