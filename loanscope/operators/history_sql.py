"""Reference SQL (DuckDB dialect) for the payment-history jobs, over the views
``loan_history``, ``loan_listings``, ``status_updates`` and ``holdout_scores``."""

from __future__ import annotations

from loanscope.operators.book_sql import SNAPSHOT_CTE
from loanscope.operators.study_sql import CATEGORY_COLUMNS, MIXED20, canonical_sql, complete_sql, converts_sql, token_sql

_MONTH = "(year(as_of) * 12 + month(as_of) - 1)"
_LATE = f"coalesce({canonical_sql()} = 'Late', false)"

# Issue month as a number; only texts like 'Mar-2015' are one.
_ISSUED_CTE = SNAPSHOT_CTE + """,
issued AS (
  SELECT id AS loan_id, grade, funded_amnt, year(day) * 12 + month(day) - 1 AS issued
  FROM (SELECT *, try_strptime(issue_d, '%b-%Y') AS day FROM snapshot WHERE regexp_matches(issue_d, '^[A-Z][a-z]{2}-[0-9]{4}$'))
  WHERE day IS NOT NULL
)"""

_RATES_CTE = f"""monthly AS (
  SELECT loan_id, {_MONTH} AS month, arg_max({token_sql('loan_status')}, as_of) AS status
  FROM loan_history WHERE loan_status IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT a.status AS from_status, b.status AS to_status, count(*) AS n_moves
  FROM monthly a JOIN monthly b ON a.loan_id = b.loan_id AND b.month = a.month + 1 GROUP BY 1, 2
), rates AS (
  SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS share FROM moves
)"""

STATUS_ROLL_RATES_SQL = f"WITH {_RATES_CTE}\nSELECT * FROM rates"

ROLL_RATE_FORECAST_SQL = f"""WITH RECURSIVE {_RATES_CTE}, newest AS (
  SELECT arg_max({token_sql('loan_status')}, as_of) AS status FROM loan_history WHERE loan_status IS NOT NULL GROUP BY loan_id
), ahead(months_ahead, status, n) AS (
  SELECT 0, status, CAST(count(*) AS DOUBLE) FROM newest GROUP BY status
  UNION ALL
  SELECT months_ahead + 1, coalesce(to_status, status), sum(n * coalesce(share, 1))
  FROM ahead LEFT JOIN rates ON status = from_status WHERE months_ahead < 12 GROUP BY ALL
)
SELECT CAST(k AS INTEGER) AS months_ahead, s.status, coalesce(sum(n), 0) AS expected_loans
FROM (SELECT DISTINCT {token_sql('loan_status')} AS status FROM loan_history WHERE loan_status IS NOT NULL) s
CROSS JOIN range(13) AS r(k) LEFT JOIN ahead a ON a.status = s.status AND a.months_ahead = k GROUP BY ALL"""

VINTAGE_CURVES_SQL = f"""WITH {_ISSUED_CTE}, aged AS (
  SELECT loan_id, issued, {_MONTH} - issued AS age, {_LATE} AS late FROM loan_history JOIN issued USING (loan_id) WHERE {_MONTH} > issued
), loans AS (
  SELECT loan_id, issued, max(age) AS oldest, min(CASE WHEN late THEN age END) AS first_late FROM aged GROUP BY ALL
), grid AS (
  SELECT issued, unnest(range(1, max(oldest) + 1)) AS months_on_book FROM loans GROUP BY issued
)
SELECT make_date(issued // 12, issued % 12 + 1, 1) AS issue_month, CAST(months_on_book AS INTEGER) AS months_on_book,
  count(*) AS n_loans, count(*) FILTER (WHERE first_late <= months_on_book) AS n_late, n_late / n_loans AS late_share
FROM grid JOIN loans USING (issued) GROUP BY ALL"""

ARREARS_SPELLS_SQL = f"""WITH reports AS (
  SELECT DISTINCT loan_id, as_of, loan_status, paid, {_LATE} AS late FROM loan_history WHERE loan_status IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY as_of) - row_number() OVER (PARTITION BY loan_id, late ORDER BY as_of) AS island,
    max(as_of) OVER (PARTITION BY loan_id) AS newest
  FROM reports
)
SELECT loan_id, min(as_of) AS started_at, max(as_of) AS last_late_at, count(*) AS n_reports, coalesce(sum(paid), 0) AS paid,
  max(as_of) < any_value(newest) AS recovered
FROM placed WHERE late GROUP BY loan_id, island"""

_FINISHED_CTE = f"""{_ISSUED_CTE}, newest AS (
  SELECT loan_id, arg_max({token_sql('loan_status')}, as_of) AS status FROM loan_history WHERE loan_status IS NOT NULL GROUP BY 1
), finished AS (
  SELECT loan_id, {token_sql('grade')} AS grade_token, funded_amnt, issued FROM issued JOIN newest USING (loan_id)
  WHERE status IN ('fullypaid', 'chargedoff') AND isfinite(funded_amnt) AND funded_amnt > 0
), payments AS (
  SELECT loan_id, grade_token, {_MONTH} - issued AS month_no, CASE WHEN isfinite(paid) AND paid > 0 THEN paid ELSE 0 END AS paid
  FROM (SELECT DISTINCT loan_id, as_of, loan_status, paid FROM loan_history) JOIN finished USING (loan_id) WHERE {_MONTH} > issued
)"""

# The yearly return needs a root; here are the sums that it follows from.
INVESTED_AND_RECEIVED_SQL = f"""WITH {_FINISHED_CTE}
SELECT grade_token, count(*) AS n_loans, sum(funded_amnt) AS invested,
  coalesce((SELECT sum(paid) FROM payments p WHERE p.grade_token = f.grade_token), 0) AS received
FROM finished f GROUP BY grade_token"""

MONTHLY_PAYMENTS_SQL = f"WITH {_FINISHED_CTE}\nSELECT grade_token, month_no, sum(paid) AS paid FROM payments GROUP BY ALL"

LOAN_OUTCOME_CURVES_SQL = f"""WITH RECURSIVE {_ISSUED_CTE}, seen AS (
  SELECT loan_id, max(as_of) AS last, min(CASE WHEN {token_sql('loan_status')} IN ('chargedoff', 'fullypaid') THEN as_of END) AS ended,
    arg_min({token_sql('loan_status')}, as_of) FILTER (WHERE {token_sql('loan_status')} IN ('chargedoff', 'fullypaid')) AS outcome
  FROM loan_history GROUP BY 1
), loans AS (
  SELECT {token_sql('grade')} AS grade_token, outcome, {_MONTH} - issued AS k
  FROM (SELECT *, coalesce(ended, last) AS as_of FROM seen) JOIN issued USING (loan_id) WHERE {_MONTH} > issued
), counts AS (
  SELECT grade_token, month_no, count(*) AS n_at_risk, count(*) FILTER (WHERE k = month_no AND outcome = 'chargedoff') AS n_charged_off,
    count(*) FILTER (WHERE k = month_no AND outcome = 'fullypaid') AS n_repaid
  FROM (SELECT grade_token, unnest(range(1, max(k) + 1)) AS month_no FROM loans GROUP BY 1) JOIN loans USING (grade_token)
  WHERE k >= month_no GROUP BY ALL
), curve(grade_token, month_no, charged_off_share, repaid_share) AS (
  SELECT DISTINCT grade_token, CAST(0 AS BIGINT), 0.0::DOUBLE, 0.0::DOUBLE FROM counts
  UNION ALL
  SELECT grade_token, n.month_no, charged_off_share + (1 - charged_off_share - repaid_share) * n_charged_off / n_at_risk,
    repaid_share + (1 - charged_off_share - repaid_share) * n_repaid / n_at_risk
  FROM curve c JOIN counts n USING (grade_token) WHERE n.month_no = c.month_no + 1
)
SELECT grade_token, CAST(month_no AS INTEGER) AS month_no, n_at_risk, n_charged_off, n_repaid, charged_off_share, repaid_share
FROM curve JOIN counts USING (grade_token, month_no)"""

_MONTHLY_REPORTS = "(SELECT * FROM status_updates QUALIFY row_number() OVER (PARTITION BY loan_id, as_of ORDER BY received_at DESC, update_id DESC) = 1)"

LOAN_STATUS_TIMELINE_SQL = f"""WITH reports AS (
  SELECT id AS loan_id, extracted_at AS time, loan_status, 1 AS rank FROM loan_listings
  UNION ALL SELECT loan_id, as_of, loan_status, 2 FROM loan_history
  UNION ALL SELECT loan_id, as_of, loan_status, 3 FROM {_MONTHLY_REPORTS}
), statuses AS (
  SELECT loan_id, time, {token_sql("regexp_replace(loan_status, '^Does not meet the credit policy[.] Status:', '')")} AS status FROM reports
  WHERE loan_status <> 'Oct-2015' QUALIFY row_number() OVER (PARTITION BY loan_id, time ORDER BY rank DESC) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY time) - row_number() OVER (PARTITION BY loan_id, status ORDER BY time) AS island
  FROM statuses
), periods AS (
  SELECT loan_id, status, min(time) AS valid_from, count(*) AS n_reports FROM placed GROUP BY loan_id, status, island
)
SELECT loan_id, status, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to, n_reports FROM periods"""

FUNDING_CUTOFF_STUDY_SQL = f"""WITH {_FINISHED_CTE}, outcomes AS (
  SELECT loan_id, any_value(funded_amnt) AS invested, coalesce(sum(paid), 0) AS received
  FROM finished LEFT JOIN payments USING (loan_id) GROUP BY loan_id
), by_score AS (
  SELECT run_id, probability AS cutoff, count(*) AS n, sum(invested) AS i, sum(received) AS r
  FROM (SELECT DISTINCT run_id, loan_id, probability FROM holdout_scores WHERE isfinite(probability)) JOIN outcomes USING (loan_id) GROUP BY ALL
), curve AS (
  SELECT run_id, cutoff, CAST(sum(n) OVER upto AS BIGINT) AS n_funded, sum(i) OVER upto AS invested, sum(r) OVER upto AS received
  FROM by_score WINDOW upto AS (PARTITION BY run_id ORDER BY cutoff)
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY received - invested DESC, cutoff) = 1 AS is_best FROM curve"""

# The loans that a forecast of 2019-01-31 23:00 UTC covers and what was reported later; the prediction is a model's.
FOLLOWED_LOANS_SQL = f"""WITH known AS (
  SELECT * FROM loan_listings WHERE extracted_at <= TIMESTAMP '2019-01-31 23:00:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)
SELECT id, count(*) AS n_reports, bool_or({_LATE}) AS turned_late, min(as_of) FILTER ({_LATE}) AS first_late_at
FROM {_MONTHLY_REPORTS} r JOIN (
  SELECT id FROM known c WHERE loan_status = 'Current' AND {complete_sql(MIXED20, with_status=False)}
    AND {converts_sql([c for c in MIXED20 if c not in CATEGORY_COLUMNS])}
) ON id = loan_id
WHERE as_of > TIMESTAMP '2019-01-31 23:00:00' AND loan_status IS NOT NULL GROUP BY id"""

# The loans of both forecasts, what they owe, and what became of them; the probabilities are a model's.
RESERVED_LOANS_SQL = f"""WITH {_ISSUED_CTE}, terms AS (
  SELECT loan_id, issued, i.funded_amnt, 1 + int_rate / 1200 AS growth FROM issued i JOIN snapshot ON id = loan_id
  WHERE isfinite(i.funded_amnt) AND isfinite(int_rate)
), known AS (
  SELECT *, {_MONTH} AS month FROM (SELECT DISTINCT loan_id, as_of, loan_status, paid FROM loan_history) JOIN terms USING (loan_id) WHERE {_MONTH} > issued
), forecasts AS (
  SELECT max({_MONTH}) - ago AS forecast, ago FROM loan_history CROSS JOIN (VALUES (0), (12)) AS v(ago) GROUP BY ago
), states AS (
  SELECT forecast, ago, loan_id, max(month) AS newest, arg_max({token_sql('loan_status')}, as_of) FILTER (loan_status IS NOT NULL) AS status
  FROM known JOIN forecasts ON month <= forecast GROUP BY ALL
)
SELECT make_date(forecast // 12, forecast % 12 + 1, 1) AS forecast_month, loan_id,
  greatest(any_value(funded_amnt * growth ** (newest - issued))
    - sum(CASE WHEN month <= forecast AND isfinite(paid) AND paid > 0 THEN paid * growth ** (newest - month) ELSE 0 END), 0) AS balance,
  CASE WHEN ago > 0 THEN coalesce(bool_or(month > forecast AND {token_sql('loan_status')} = 'chargedoff'), false) END AS charged_off
FROM states JOIN known USING (loan_id) WHERE status NOT IN ('chargedoff', 'fullypaid') GROUP BY forecast, ago, loan_id"""
