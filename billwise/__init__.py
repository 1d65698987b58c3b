"""billwise: subscription-billing analytics and data quality on Spark.

Raw customer, subscription and invoice exports arrive as all-text tables. The
library types and cleans them, quarantines unusable rows with a stated reason,
converts money to EUR in exact decimals, and builds the billing marts (monthly
recurring revenue by plan, monthly churn, customer lifetime value) together with
the checks and reconciliations that account for every row and every paid cent.

Every step is a function from DataFrames to DataFrames built from Spark's own
functions, so Catalyst plans the whole chain and the work scales with the data.
"""

from billwise.config import BillingConfig, DEFAULT_CONFIG

__all__ = ["BillingConfig", "DEFAULT_CONFIG"]
