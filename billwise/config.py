"""Business parameters shared by every job: cutoff, FX rates and allowed values."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


def _rates() -> dict[str, Decimal]:
    # Conversion rates to EUR, as exact decimals.
    return {"EUR": Decimal("1.0"), "SEK": Decimal("0.087")}


@dataclass(frozen=True)
class BillingConfig:
    """Reporting cutoff, currency rates and the accepted enumerations.

    The cutoff is inclusive: a date equal to it has happened. Rates convert an
    amount in the keyed currency to EUR; a currency without a rate is unsupported.
    """

    cutoff: dt.date = dt.date(2026, 7, 28)
    fx_rates: dict[str, Decimal] = field(default_factory=_rates)
    # Accepted plan names, subscription statuses and invoice statuses.
    plans: tuple[str, ...] = ("starter", "growth", "scale")
    subscription_statuses: tuple[str, ...] = ("active", "paused", "cancelled")
    invoice_statuses: tuple[str, ...] = ("paid", "failed", "open")
    # States at the cutoff, strongest first; used to pick a customer's status.
    state_strength: tuple[str, ...] = (
        "active",
        "pending_cancellation",
        "paused",
        "pending",
        "cancelled",
    )
    no_status: str = "no_eligible_subscription"
    # Currency accepted by the raw-source check (raw text, exact match).
    source_currencies: tuple[str, ...] = ("EUR",)
    # ISO date pattern used when reading date text.
    date_format: str = "yyyy-MM-dd"
    # Adaptive execution splits skewed join partitions by their measured size. Where it
    # is off, the invoices of these ids are spread over salt_buckets join tasks instead.
    hot_subscription_ids: tuple[str, ...] = ()
    salt_buckets: int = 32

    @property
    def cutoff_month(self) -> dt.date:
        return self.cutoff.replace(day=1)

    @property
    def subscription_states(self) -> tuple[str, ...]:
        return self.subscription_statuses + ("pending", "pending_cancellation")


DEFAULT_CONFIG = BillingConfig()

# Reject reasons, in the order they are tested; the first that applies wins.
SUBSCRIPTION_REJECT_REASONS = (
    "unknown_plan",
    "non_positive_price",
    "missing_start_date",
    "unknown_status",
)
INVOICE_REJECT_REASONS = (
    "missing_invoice_date",
    "missing_amount",
    "non_positive_amount",
    "unsupported_currency",
    "unknown_status",
    "unknown_subscription",
    "rejected_subscription",
)
