"""Business rules applied by the jobs, and the status values they store."""

from datetime import UTC, time
from decimal import Decimal

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"

FLAGGED = "Yes"
NOT_FLAGGED = "No"

# Leave thresholds: upcoming leave as a percentage of working days, leave taken as a percentage of the yearly quota.
UPCOMING_LEAVE_PERCENT = 8
QUOTA_USED_PERCENT = 80

# Each strike cuts pay by a compounding 10%, except the tenth, which deactivates the employee instead.
PAY_MULTIPLIER_PER_STRIKE = Decimal("0.9")
STRIKE_LIMIT = 10
MAX_DEDUCTIONS = STRIKE_LIMIT - 1
STRIKE_EXPIRY_DAYS = 30

# Placeholder values in the pay table for a sender whose position is not known yet.
PLACEHOLDER_DESIGNATION = "A"
PLACEHOLDER_SALARY = 1

# Incoming salaries already include the deductions known as of this time of day.
SNAPSHOT_TIME = time(7, tzinfo=UTC)
