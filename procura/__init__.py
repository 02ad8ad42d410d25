"""Procurement analytics and data-quality jobs on Spark.

The package turns ERP purchasing extracts (headers, items, account
assignments, vendors, price conditions, exchange rates, plants) into
curated tables, scores them with registry-driven quality controls and
derives spend and compliance reports. Every job is a plain function of
DataFrames; Catalyst plans and runs the work.
"""

from procura.config import PurchasingConfig

__all__ = ["PurchasingConfig"]
