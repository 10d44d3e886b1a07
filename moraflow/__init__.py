"""moraflow: a PySpark library for a daily receivables snapshot warehouse.

Lenders deliver one CSV report per day with one row per financed contract.
The library discovers and fingerprints those deliveries, reconciles their
headers and European number formats into a typed staging table, merges a
star schema (six dimensions and a daily snapshot fact) with stable
surrogate keys, labels every contract by arrears, audits every load, and
serves the reports built on top.  All relational work is expressed with the
DataFrame API so Catalyst and AQE choose the physical plan.
"""

__all__ = ["schemas"]
