"""Billing plans: staging, marts, checks, reports and the refresh job."""

from billwise.plans.models import MART_NAMES, MODEL_NAMES, BillingModels

__all__ = ["MART_NAMES", "MODEL_NAMES", "BillingModels"]
