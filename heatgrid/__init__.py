"""heatgrid: radio-network telemetry and hardware inventory on Spark.

The package turns landed counter files, console captures, management-server
exports and managed-object snapshots into typed tables, stores equipment
temperatures in 15-minute slots, ranks and colours sites per slot, and keeps
daily serial-number inventories.  Every job is a DataFrame plan; I/O happens
only at the edges (``heatgrid.sources``) and in the stores of
``heatgrid.operators.store``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
