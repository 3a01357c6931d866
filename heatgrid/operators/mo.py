"""Managed-object snapshots: attribute queries, unit inventory, antennas and energy meters.

A snapshot row is one managed object of one node: ``(enm, ne, ne_type, ldn,
mo_class, attrs)`` where ``ldn`` is the comma path of the object and
``attrs`` maps attribute names to text.  Snapshots hold repeated rows, so
every job reduces to one row per object with a grouping keyed by the object
path; partial aggregation removes repeats before the shuffle, and the key is
one object, so no key is hot however many units a site carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_KEYS = ["enm", "ne", "ldn"]
DEFAULT_CLASS = "FieldReplaceableUnit"
DEFAULT_ATTRIBUTES = ("productName", "serialNumber")

# Unit attributes of the inventory and the columns they fill.
UNIT_ATTRIBUTES = {
    "production_date": "productionDate",
    "product_name": "productName",
    "product_number": "productNumber",
    "product_revision": "productRevision",
    "serial_number": "serialNumber",
}
# Antenna tilt-unit attributes: text columns, then integer columns.
ANTENNA_TEXT = {
    "antenna_unit_number": "antennaUnitNumber",
    "unique_id": "uniqueId",
    "serial_number": "serialNumber",
    "calibration_status": "calibrationStatus",
    "operational_state": "operationalState",
}
ANTENNA_INT = {"tilt": "electricalAntennaTilt", "min_tilt": "minTilt", "max_tilt": "maxTilt"}
ANTENNA_CLASS = "RetSubUnit"
# Units of the inventory: the last path component names a BB or RRU unit.
UNIT_RDN_PATTERN = "^FieldReplaceableUnit=(BB|RRU)"
# Units whose energy meter is reported, and the meter's path below a unit.
ENERGY_UNIT_MARKS = ("=RRU-", "=BB-")
METER_SUFFIX = ",EnergyMeter=1"
METER_ATTRIBUTES = {"power": "pmPowerConsumption", "voltage": "pmVoltage"}


def attr(name: str) -> Column:
    """One attribute of an object, NULL when absent."""
    return F.try_element_at(F.col("attrs"), F.lit(name))


def objects(snapshot: DataFrame, mo_class: str, columns: dict[str, Column], keys: Sequence[str] = OBJECT_KEYS) -> DataFrame:
    """One row per object of a class with the given columns.

    Repeated rows are merged with ``max``, which ignores NULLs and is
    computed partially before the shuffle.
    """
    rows = snapshot.where(F.col("mo_class") == mo_class).select(*keys, *[c.alias(n) for n, c in columns.items()])
    return rows.groupBy(*keys).agg(*[F.max(n).alias(n) for n in columns])


def mo_attribute_query(
    snapshot: DataFrame,
    mo_class: str = DEFAULT_CLASS,
    attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
    ne_type: str | None = None,
) -> DataFrame:
    """Named attributes of the objects of a class, one row per object and attribute.

    Columns enm, ne, ldn, attribute, value.  ``ne_type`` restricts the nodes.
    """
    rows = snapshot.where(F.col("mo_class") == mo_class)
    if ne_type is not None:
        rows = rows.where(F.col("ne_type") == ne_type)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), attr(a).alias("value")) for a in attributes])
    long = rows.select(*OBJECT_KEYS, F.inline(pairs))
    return long.groupBy(*OBJECT_KEYS, "attribute").agg(F.max("value").alias("value"))


def node_attributes(snapshot: DataFrame) -> DataFrame:
    """Per node: siteLocation and network of its ManagedElement object."""
    return objects(
        snapshot, "ManagedElement", {"site": attr("siteLocation"), "network": attr("network")}, keys=["enm", "ne"]
    )


def fru_inventory(snapshot: DataFrame, run_date: str) -> DataFrame:
    """BB and RRU units of every node with site, node and product data."""
    rdn = F.substring_index(F.col("ldn"), ",", -1)
    units = objects(
        snapshot.where(rdn.rlike(UNIT_RDN_PATTERN)),
        DEFAULT_CLASS,
        {name: attr(a) for name, a in UNIT_ATTRIBUTES.items()},
    )
    out = units.join(node_attributes(snapshot), ["enm", "ne"], "left")
    return out.select(
        "enm", "ne", "site", "network", F.lit(run_date).alias("date"),
        F.substring_index(F.col("ldn"), ",", -1).alias("rdn"),
        *UNIT_ATTRIBUTES,
    )


def antenna_inventory(snapshot: DataFrame) -> DataFrame:
    """Antenna tilt units: identity, tilt and its limits (integers), calibration and state."""
    cols = {name: attr(a) for name, a in ANTENNA_TEXT.items()}
    cols.update({name: attr(a).try_cast("int") for name, a in ANTENNA_INT.items()})
    out = objects(snapshot, ANTENNA_CLASS, cols)
    return out.select(
        *OBJECT_KEYS, "antenna_unit_number", "unique_id", "serial_number", "tilt", "min_tilt", "max_tilt",
        "calibration_status", "operational_state",
    )


def energy_readings(snapshot: DataFrame, minute: str) -> DataFrame:
    """Power and voltage of every BB and RRU unit, read from the unit's energy meter.

    Meters are joined on (enm, meter path); values stay text, as stored.
    """
    ldn = F.col("ldn")
    is_unit = F.lit(False)
    for mark in ENERGY_UNIT_MARKS:
        is_unit = is_unit | ldn.contains(mark)
    units = objects(snapshot.where(is_unit), DEFAULT_CLASS, {"product_name": attr("productName")})
    meters = snapshot.where(ldn.endswith(METER_SUFFIX)).select(
        "enm", ldn.alias("meter_ldn"), *[attr(a).alias(n) for n, a in METER_ATTRIBUTES.items()]
    )
    meters = meters.groupBy("enm", "meter_ldn").agg(*[F.max(n).alias(n) for n in METER_ATTRIBUTES])
    keyed = units.withColumn("meter_ldn", F.concat(ldn, F.lit(METER_SUFFIX)))
    out = keyed.join(meters, ["enm", "meter_ldn"], "left")
    return out.select("enm", "ne", F.lit(minute).alias("minute"), "product_name", "ldn", "power", "voltage")


# Standing queries: which objects, and parts of the attribute names wanted.
SLOT_PARTS = ("product", "serial")
TILT_PARTS = ("availabilitystatus", "calibrationstatus", "electricalantennatilt", "operationalstate")
UNIQUE_PARTS = ("uniqueid",)


def collection_query(snapshot: DataFrame) -> DataFrame:
    """Attributes that the standing queries select from each server's collection of nodes.

    'slot' takes first slots of ERBS and RBS nodes, 'ret' antenna tilt units,
    'unique' every object.  Attribute names match by part, whatever their case.
    """
    slot = (F.substring_index("ldn", ",", -1) == "Slot=1") & F.col("ne_type").isin("ERBS", "RBS")
    chosen = {"slot": (slot, SLOT_PARTS), "ret": (F.col("mo_class") == ANTENNA_CLASS, TILT_PARTS), "unique": (F.lit(True), UNIQUE_PARTS)}
    name = F.lower("attribute")
    rows = snapshot.select("enm", "ne", "ne_type", "ldn", "mo_class", F.explode("attrs").alias("attribute", "value"))
    queries = F.array(*[F.when(objects & name.rlike("|".join(parts)), F.lit(q)) for q, (objects, parts) in chosen.items()])
    rows = rows.withColumn("query", F.explode(F.array_compact(queries)))
    collection = F.concat(F.lit("All_"), F.col("enm")).alias("collection")
    return rows.select(collection, "query", "enm", "ne", "ldn", "attribute", "value").distinct()


PRODUCT = ["production_date", "product_number", "product_name", "product_revision"]


def both_inventories(exported: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Hardware units of the export and of the tree: side, network_element, serial_number and product."""
    unit = (F.col("mo_class") == DEFAULT_CLASS) & F.substring_index("ldn", ",", -1).rlike(UNIT_RDN_PATTERN)
    rows = snapshot.where((unit | (F.col("mo_class") == "PlugInUnit")) & F.col("ne").rlike("^M[OSCR][0-9]{4}"))
    tree = rows.select(F.lit("tree").alias("side"), F.col("ne").alias("network_element"), *[attr(a).alias(n) for n, a in UNIT_ATTRIBUTES.items()])
    columns = ["side", "network_element", "serial_number", *PRODUCT]
    return exported.withColumn("side", F.lit("export")).select(*columns).unionByName(tree.select(*columns))


def _numbered() -> Column:
    return F.coalesce(~F.col("serial_number").isin("", "ND"), F.lit(False))


def unnumbered_units(units: DataFrame) -> DataFrame:
    """Units without a serial number, by side."""
    return units.where(~_numbered()).groupBy("side").agg(F.count(F.lit(1)).alias("units"))


def reconciled(units: DataFrame) -> DataFrame:
    """One row per node and serial number: which sides know it, and whether they agree on the product."""
    product = F.struct(*PRODUCT)
    sides = [F.sort_array(F.collect_set(F.when(F.col("side") == side, product))).alias(side) for side in ("export", "tree")]
    both = units.where(_numbered()).groupBy("network_element", "serial_number").agg(*sides)
    in_export, in_tree = F.size("export") > 0, F.size("tree") > 0
    status = F.when(~in_tree, "export_only").when(~in_export, "tree_only").when(F.col("export") == F.col("tree"), "same").otherwise("differs")
    return both.select(
        "network_element", "serial_number", in_export.alias("in_export"), in_tree.alias("in_tree"), status.alias("status")
    )
