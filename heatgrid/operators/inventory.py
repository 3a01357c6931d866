"""Serial-number inventory from management-server export rows.

Export rows are pipe-delimited text whose shape depends on the query that
produced them.  Two shapes carry inventory:

* structured rows (4 or 5 fields) whose last field is a product-data struct
  ``{productionDate=.., productName=.., productNumber=.., productRevision=..,
  serialNumber=..}``;
* flat auxiliary-unit rows (9 fields) holding the same values as columns.

Both parse to the same seven text columns.  Parsing is per row with array
functions on the executors: no shuffle, and rows are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.functions.sites import INVENTORY_NODE_PATTERN
from heatgrid.functions.text import fields

INVENTORY_COLUMNS = [
    "network_element",
    "equipment",
    "serial_number",
    "production_date",
    "product_number",
    "product_name",
    "product_revision",
]
# Export queries whose rows carry the product-data struct.
STRUCT_QUERIES = ("aux_unit_data", "fru_data", "slot_data_erbs", "slot_data_rbs")
# Export query whose rows are the flat nine-field auxiliary-unit form.
FLAT_QUERY = "aux_unit_attrs"
# Struct keys and the inventory columns they fill.
STRUCT_KEYS = {
    "serial_number": "serialNumber",
    "production_date": "productionDate",
    "product_number": "productNumber",
    "product_name": "productName",
    "product_revision": "productRevision",
}
# Value written for every field of a struct that holds 'null'.
NOT_DEFINED = "ND"
PAIR_SEPARATOR = ", "


def _pairs(struct: Column) -> Column:
    return F.split(F.translate(struct, "{}", ""), PAIR_SEPARATOR, -1)


def _key(pair: Column) -> Column:
    return F.substring_index(pair, "=", 1)


def _value(pair: Column) -> Column:
    """Text between the first and the second '=' (or to the end)."""
    return F.get(F.split(pair, "=", -1), 1)


def _last_value(pairs: Column, key: str) -> Column:
    """Value of the last pair with this key, NULL when the key is absent."""
    return F.try_element_at(F.transform(F.filter(pairs, lambda p: _key(p) == key), _value), F.lit(-1))


def _struct_rows(mo_exports: DataFrame) -> DataFrame:
    """Structured rows passing the name and width tests, with equipment, struct and pairs."""
    rows = mo_exports.where(F.col("query").isin(*STRUCT_QUERIES)).select(
        "enm", "query", "line", fields(F.col("line")).alias("f")
    )
    width = F.size("f")
    rows = rows.where(F.get("f", 0).rlike(INVENTORY_NODE_PATTERN) & width.isin(4, 5))
    struct = F.when(width == 4, F.get("f", 3)).otherwise(F.get("f", 4))
    equipment = F.when(width == 4, F.get("f", 2)).otherwise(F.lit("DU"))
    return rows.select(
        "enm", "query", "line",
        F.get("f", 0).alias("network_element"),
        equipment.alias("equipment"),
        struct.alias("struct"),
    ).withColumn("pairs", _pairs(F.col("struct")))


def _struct_status(struct: Column, pairs: Column) -> Column:
    """'nd' for a struct holding 'null', 'bad_pair', 'missing_key' or 'ok'."""
    keys = F.transform(pairs, _key)
    missing = F.exists(F.array(*[F.lit(k) for k in STRUCT_KEYS.values()]), lambda k: ~F.array_contains(keys, k))
    return (
        F.when(struct.contains("null"), "nd")
        .when(F.exists(pairs, lambda p: ~p.contains("=")), "bad_pair")
        .when(missing, "missing_key")
        .otherwise("ok")
    )


def inventory_struct_parse(mo_exports: DataFrame) -> DataFrame:
    """Inventory rows of structured export rows; rejected rows are left out (see ``inventory_rejects``)."""
    rows = _struct_rows(mo_exports).withColumn("_status", _struct_status(F.col("struct"), F.col("pairs")))
    rows = rows.where(F.col("_status").isin("nd", "ok"))
    nd = F.col("_status") == "nd"
    values = {
        col: F.when(nd, F.lit(NOT_DEFINED)).otherwise(_last_value(F.col("pairs"), key)).alias(col)
        for col, key in STRUCT_KEYS.items()
    }
    return rows.select("network_element", "equipment", *[values[c] for c in INVENTORY_COLUMNS[2:]])


def inventory_rejects(mo_exports: DataFrame) -> DataFrame:
    """Structured rows with a pair lacking '=' or a missing key: enm, query, line, reason."""
    rows = _struct_rows(mo_exports).withColumn("reason", _struct_status(F.col("struct"), F.col("pairs")))
    return rows.where(F.col("reason").isin("bad_pair", "missing_key")).select("enm", "query", "line", "reason")


def inventory_flat_parse(mo_exports: DataFrame) -> DataFrame:
    """Inventory rows of nine-field radio-unit export rows."""
    rows = mo_exports.where(F.col("query") == FLAT_QUERY).select(fields(F.col("line")).alias("f"))
    rows = rows.where(
        (F.size("f") == 9) & F.get("f", 0).rlike(INVENTORY_NODE_PATTERN) & F.get("f", 3).contains("RRU")
    )
    def f(i: int) -> Column:
        return F.get("f", i)

    return rows.select(
        f(0).alias("network_element"),
        F.concat_ws(" ", f(2), f(3)).alias("equipment"),
        f(8).alias("serial_number"),
        f(4).alias("production_date"),
        f(6).alias("product_number"),
        f(5).alias("product_name"),
        f(7).alias("product_revision"),
    )


def mo_export_scan(mo_exports: DataFrame) -> DataFrame:
    """Export rows as field lists: enm, query, line, fields (split on '|', trailing empties kept).

    Rows are ragged (their width depends on the query), so they are read as
    text and split rather than parsed as CSV.
    """
    return mo_exports.select("enm", "query", "line", fields(F.col("line")).alias("fields"))


def inventory_rows(mo_exports: DataFrame) -> DataFrame:
    """Union of both shapes over all servers and queries; no deduplication."""
    return inventory_struct_parse(mo_exports).unionByName(inventory_flat_parse(mo_exports))


def inventory_history(inventories: DataFrame, dates: DataFrame) -> DataFrame:
    """Where every hardware unit was, from when to when, over the daily inventories.

    ``inventories`` holds r_date, network_element and serial_number, ``dates``
    the r_date of every inventory taken, empty ones included.  Days without an
    inventory end nothing.  Returns one row per stay of a unit on a node:
    serial_number, network_element, first_date, last_date, inventories and
    ending.  A stay is 'present' when it lasts to the last inventory, 'moved'
    when the next inventory has the unit elsewhere, and else 'missing'.
    """
    taken = dates.agg(F.sort_array(F.collect_set("r_date")).alias("all"))
    numbered = taken.select(F.posexplode("all").alias("number", "r_date"), F.size("all").alias("taken"))
    numbered = numbered.select("r_date", "number", (F.col("taken") - 1).alias("last"))
    units = inventories.where(~F.col("serial_number").isin("", NOT_DEFINED)).select("r_date", "serial_number", "network_element")
    seen = units.distinct().join(numbered, "r_date")
    unit = ["serial_number", "network_element"]
    stay = F.col("number") - F.row_number().over(Window.partitionBy(*unit).orderBy("number"))
    stays = seen.withColumn("stay", stay).groupBy(*unit, "stay", "last").agg(
        F.min("r_date").alias("first_date"),
        F.max("r_date").alias("last_date"),
        F.count(F.lit(1)).alias("inventories"),
        F.max("number").alias("number"),
    )
    # The unit isn't on this node in the next inventory, so any row there is another node's.
    elsewhere = seen.select("serial_number", (F.col("number") - 1).alias("number"), F.lit(True).alias("elsewhere")).distinct()
    ending = F.when(F.col("number") == F.col("last"), "present").when(F.col("elsewhere"), "moved").otherwise("missing")
    return stays.join(elsewhere, ["serial_number", "number"], "left").select(
        *unit, "first_date", "last_date", "inventories", ending.alias("ending")
    )
