"""Business parameters shared by the jobs.

Everything that is a business choice rather than a rule of the data lives
here, so a caller can change it without touching the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PurchasingConfig:
    # The ERP system whose vendor and organisation records are authoritative.
    primary_source: str = "EP1"
    # Reference date for "active" contract status.
    as_of: dt.date = dt.date(2025, 1, 1)
    # Currency conversion: rate type, target currency and the first rate day used.
    rate_type: str = "M"
    rate_target: str = "EUR"
    rate_after: dt.date = dt.date(2020, 1, 1)
    # Header document types of contracts and scheduling agreements.
    agreement_types: tuple[str, ...] = ("ZRA", "LPA")
    # Header document types that are not purchase orders.
    non_order_types: tuple[str, ...] = ("ZRA", "LPA", "ZMK")
    # Document type of a plain contract (not a scheduling agreement).
    contract_type: str = "ZRA"
    # Vendor account groups kept in the vendor master.
    allowed_account_groups: tuple[str, ...] = (
        "Z001", "Z002", "Z003", "Z004", "Z005", "Z006", "Z007",
        "Z008", "Z010", "Z014", "Z101", "Z104", "Z106", "Z201",
    )
    # Account group of internal (intercompany) vendors and the purchasing
    # group that buys from them.
    intercompany_account_group: str = "Z007"
    intercompany_purch_group: str = "10A"
    # Plant activities that count as production.
    production_activities: tuple[str, ...] = ("Production JIT", "Production non JIT")
    # Vendor id range (exclusive) and prefix kept by the vendor coverage table.
    coverage_id_low: int = 100000
    coverage_id_high: int = 300000
    coverage_id_prefix: str = "9"
    # Purchasing organisation prefixes dropped by the vendor coverage table.
    excluded_org_prefixes: tuple[str, ...] = ("AP", "PO", "XS", "AE")
    # Vendor ids whose names are masked, and the mask.
    masked_vendor_ids: tuple[str, ...] = ("0000100000", "0000100001")
    mask_token: str = "DUMMY"
    # Currencies whose amounts are not stored with two decimals: decimals per currency.
    currency_decimals: dict[str, int] = field(
        default_factory=lambda: {"JPY": 0, "KRW": 0, "TND": 3}
    )
    # Bounds of plausible validity dates (both exclusive).
    date_floor: dt.date = dt.date(1990, 1, 1)
    date_ceiling: dt.date = dt.date(2100, 12, 31)
    # Days ahead within which an active contract counts as expiring.
    expiry_horizon_days: int = 90
    # Days after the document date beyond which an extracted row is late.
    late_after_days: int = 30
    # Labels of the contract status.
    active_label: str = "Active"
    inactive_label: str = "Pasive"
    # Minimum status number of a live control.
    live_status_above: int = 3


DEFAULT_CONFIG = PurchasingConfig()
