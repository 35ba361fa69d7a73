"""Store-specific codes and constants, gathered in one frozen dataclass.

Every operator takes an optional ``rules`` argument so that one job can serve
a store with different codes without touching the logic.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StoreRules:
    # Line statuses: X voided line; D and Z cancelled or training baskets.
    sales_dropped_statuses: tuple[str, ...] = ("D", "X", "Z")
    close_dropped_statuses: tuple[str, ...] = ("X",)
    # Cashier number of the training login and lane number of the training lane.
    training_emp_no: int = 9999
    training_register_no: int = 99
    # Line kinds by trans_type.
    sale_types: tuple[str, ...] = ("I", "D", "M")
    stock_type: str = "I"
    tax_type: str = "A"
    tax_upc: str = "TAX"
    discount_type: str = "S"
    discount_upc: str = "DISCOUNT"
    tender_type: str = "T"
    # Bulk departments count one item per line in the department section.
    bulk_departments: tuple[int, ...] = (102, 113)
    # Departments whose sales count toward the "reported" control totals.
    reported_departments: tuple[int, ...] = (101, 102, 103, 105, 106, 108, 112, 113, 114)
    # Senior members have memType at or above this value and get 5% off.
    senior_mem_type: int = 10
    senior_percent: int = 5
    # Open ring: an amount keyed to a department, like 5.00DP121.
    open_ring_pattern: str = r"^-?[0-9.]+DP+[0-9]+$"
    # Item-key prefix of an open ring: ten 9s followed by the department.
    open_ring_key_prefix: str = "9999999999"
    # Codes up to this value are short codes (produce, bulk) with no check digit.
    short_code_max: int = 99999
    # Tender order of the close report; other matched codes come next, unmatched last.
    tender_order: tuple[str, ...] = ("CA", "CK", "CC", "DC", "EF")
    cash_code: str = "CA"
    cash_back_description: str = "Cash Back"
    # House-charge and owner-equity departments.
    house_charge_department: int = 126
    equity_department: int = 121
    # Member type: senior adds a leading 1; staff 9, else the discount's position here.
    member_discount_tiers: tuple[int, ...] = (5, 8, 15, 25)
    # Device silences: seconds of quiet that count as offline, normally and in startup.
    device_offline_seconds: float = 3.0
    device_startup_offline_seconds: float = 6.0
    # Monitored weight changes larger than this many hundredths of a pound are flagged.
    weight_jump_units: int = 2
    # Feed error budget: abort when errors >= min_errors and errors > ratio * successes.
    feed_abort_min_errors: int = 5
    feed_abort_ratio: int = 5
    # Card of the sync-marker house account and product code of the catalog marker.
    marker_card_no: int = 91111
    marker_upc: str = "0000000091111"
    # Constants written on every synced member row.
    member_person_num: int = 1
    member_cash_back: str = "20.00"
    member_type: str = "PC"
    member_shown: int = 1
    # House accounts: card, discount, senior flag, last name. They override the feed.
    house_accounts: tuple[tuple[int, int, bool, str], ...] = field(
        default=(
            (999, 0, False, "Non-member"),
            (62, 5, True, "Senior Non-member"),
            (33, 67, False, "Too Good To Go"),
            (111, 5, False, "5% for a Day discount"),
            (555, 5, False, "New (or newly renewed) member"),
            (888, 5, False, "Member of another co-op"),
            (1766, 15, False, "Rutgers strike solidarity"),
        )
    )
    house_account_last_change: str = "2016-02-02 00:00:00"


DEFAULT_RULES = StoreRules()
