"""regstack: Spark jobs for monthly snapshots of a public business registry.

Raw monthly dumps (bronze) are cleaned into partitioned history tables
(silver) and summarised into a star schema (gold) that answers how many
establishments are active, suspended, unfit or closed, how many open in each
period, and how they move between cities and states.

Every job is a composition of DataFrame operations; the physical plan is left
to Catalyst and adaptive query execution.
"""

__all__ = ["schemas"]
