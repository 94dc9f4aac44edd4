"""Cohort predicates and the recoding of raw repayment statuses.

All tests are case-sensitive and untrimmed, as the raw export gives them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status of a running loan.
CURRENT = "Current"
# A month that a broken export put into the status field.
MALFORMED = "Oct-2015"
# Prefix of loans that are issued but not yet running.
ISSUED_PREFIX = "Iss"
# Canonical outcomes.
FULLY_PAID = "Fully Paid"
LATE = "Late"
# What precedes the status of loans that did not meet the credit policy.
POLICY_PREFIX = "Does not meet the credit policy. Status:"
# The two statuses of such loans.
POLICY_FULLY_PAID = "Does not meet the credit policy. Status:Fully Paid"
POLICY_CHARGED_OFF = "Does not meet the credit policy. Status:Charged Off"
# Prefixes that the ordered recoding rules turn into Late: Late..., Default...,
# I... (In Grace Period) and Cha... (Charged Off).
LATE_PREFIXES = ("Late", "Default", "I", "Cha")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_current(status: Column | str = "loan_status") -> Column:
    """Running loan: the raw status is exactly 'Current'."""
    return _col(status) == F.lit(CURRENT)


def is_malformed(status: Column | str = "loan_status") -> Column:
    return _col(status) == F.lit(MALFORMED)


def is_issued(status: Column | str = "loan_status") -> Column:
    """Issued but not running: a non-null status that is neither malformed nor
    current and starts with 'Iss'."""
    s = _col(status)
    return s.isNotNull() & (s != MALFORMED) & (s != CURRENT) & s.startswith(ISSUED_PREFIX)


def is_historical(status: Column | str = "loan_status") -> Column:
    """Loan with a known outcome: not null, not malformed, not current, not issued.
    A null status gives false (not null), and every conjunct can be pushed into
    a Parquet scan."""
    s = _col(status)
    return s.isNotNull() & (s != MALFORMED) & (s != CURRENT) & ~s.startswith(ISSUED_PREFIX)


def canonical_status(status: Column | str = "loan_status") -> Column:
    """Recode a historical raw status.

    The study applies six rules in sequence, each to the previous result:
    starts with 'Late' -> Late; the policy 'Fully Paid' form -> Fully Paid; the
    policy 'Charged Off' form -> Charged Off; starts with 'Default' -> Late;
    starts with 'I' -> Late; starts with 'Cha' -> Late.  Since 'Charged Off'
    then meets the last rule, the sequence collapses into one CASE.  Other
    values pass through unchanged and become classes of their own.
    """
    s = _col(status)
    late = F.lit(False)
    for prefix in LATE_PREFIXES:
        late = late | s.startswith(prefix)
    late = late | (s == POLICY_CHARGED_OFF)
    return F.when(late, F.lit(LATE)).when(s == POLICY_FULLY_PAID, F.lit(FULLY_PAID)).otherwise(s)


def is_late(status: Column | str = "loan_status") -> Column:
    """True when the status, recoded by the canonical rules, is Late; false for null."""
    return F.coalesce(canonical_status(status) == F.lit(LATE), F.lit(False))
