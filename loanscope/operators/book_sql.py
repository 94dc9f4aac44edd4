"""Reference SQL (DuckDB dialect) for the deduplicated loan book and its
profiles, over the views ``loan_listings`` and ``status_updates``."""

from __future__ import annotations

from loanscope.operators.study_sql import (
    CATEGORY_COLUMNS,
    HISTORICAL_SQL_PRED,
    VOCAB_CTE,
    canonical_sql,
    token_sql,
    term_sql,
    zip_sql,
)

SNAPSHOT_CTE = """snapshot AS (
  SELECT * FROM loan_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)"""

LATEST_LOAN_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM snapshot"

LATEST_CANONICAL_CTE = SNAPSHOT_CTE + f""",
latest AS (
  SELECT * REPLACE ({canonical_sql()} AS loan_status) FROM snapshot WHERE {HISTORICAL_SQL_PRED}
)"""

LATE_RATE_BY_GRADE_SQL = f"""WITH {LATEST_CANONICAL_CTE}
SELECT {token_sql('grade')} AS grade_token, count(*) AS n_loans, count_if(loan_status = 'Late') AS n_late,
  count_if(loan_status = 'Late') / count(*) AS late_rate
FROM latest GROUP BY 1"""

LATE_RATE_BY_CATEGORY_SQL = f"WITH {LATEST_CANONICAL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {token_sql(c)} AS token, count(*) AS n_loans, "
    f"count_if(loan_status = 'Late') AS n_late, count_if(loan_status = 'Late') / count(*) AS late_rate "
    f"FROM latest GROUP BY 2" for c in CATEGORY_COLUMNS)

LATE_RATE_BY_ZIP_PREFIX_SQL = f"""WITH {LATEST_CANONICAL_CTE}
SELECT {zip_sql('zip_code')} AS prefix, count(*) AS n_loans, count_if(loan_status = 'Late') AS n_late,
  count_if(loan_status = 'Late') / count(*) AS late_rate
FROM latest GROUP BY 1"""

CATEGORY_DRIFT_SQL = f"""WITH hist AS (SELECT * FROM loan_listings WHERE {HISTORICAL_SQL_PRED}),
cur AS (SELECT * FROM loan_listings WHERE loan_status = 'Current'),
toks AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {token_sql(c)} AS token, 'h' AS cohort FROM hist UNION ALL "
    f"SELECT '{c}', {token_sql(c)}, 'c' FROM cur" for c in CATEGORY_COLUMNS) + """
)
SELECT column_name, token, count_if(cohort = 'h') AS n_historical, count_if(cohort = 'c') AS n_current,
  CASE WHEN (SELECT count(*) FROM hist) > 0 THEN count_if(cohort = 'h') / (SELECT count(*) FROM hist) END AS share_historical,
  CASE WHEN (SELECT count(*) FROM cur) > 0 THEN count_if(cohort = 'c') / (SELECT count(*) FROM cur) END AS share_current
FROM toks GROUP BY column_name, token"""

UNSEEN_CATEGORY_COUNTS_SQL = f"WITH {VOCAB_CTE},\ncur AS (SELECT * FROM loan_listings WHERE loan_status = 'Current')\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count_if({token_sql('cur.' + c)} = '') AS n_blank, "
        f"count_if({token_sql('cur.' + c)} <> '' AND v.code IS NULL) AS n_unseen FROM cur "
        f"LEFT JOIN (SELECT token, code FROM vocab WHERE column_name = '{c}') v ON v.token = {token_sql('cur.' + c)}"
        for c in CATEGORY_COLUMNS)

_WINNERS_CTE = """winners AS (
  SELECT * FROM status_updates WHERE loan_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC, received_at DESC, update_id DESC) = 1
)"""

LOAN_STATUS_UPSERT_SQL = f"""WITH {SNAPSHOT_CTE}, {_WINNERS_CTE}
SELECT s.id,
  CASE WHEN w.as_of >= s.extracted_at THEN w.loan_status ELSE s.loan_status END AS loan_status,
  CASE WHEN w.as_of >= s.extracted_at THEN w.as_of ELSE s.extracted_at END AS status_time,
  CASE WHEN w.as_of >= s.extracted_at THEN 'feed' ELSE 'listing' END AS source
FROM snapshot s LEFT JOIN winners w ON w.loan_id = s.id"""

STATUS_FEED_LATEST_SQL = f"""WITH {_WINNERS_CTE}
SELECT loan_id, update_id, as_of, loan_status, days_past_due, principal_left, received_at FROM winners"""

MONTHLY_WINNERS_CTE = """monthly AS (
  SELECT * FROM status_updates
  QUALIFY row_number() OVER (PARTITION BY loan_id, as_of ORDER BY received_at DESC, update_id DESC) = 1
)"""

STATUS_FEED_MONTHLY_COUNTS_SQL = f"""WITH {MONTHLY_WINNERS_CTE}
SELECT as_of, loan_status, count(*) AS n_loans FROM monthly GROUP BY as_of, loan_status"""

FEED_LATE_BY_GRADE_SQL = f"""WITH {MONTHLY_WINNERS_CTE}, {SNAPSHOT_CTE}
SELECT m.as_of, {token_sql('s.grade')} AS grade_token, count(*) AS n_reported,
  count_if(coalesce({canonical_sql('m.loan_status')} = 'Late', false)) AS n_late
FROM monthly m LEFT JOIN snapshot s ON s.id = m.loan_id
GROUP BY 1, 2"""

FEED_REJECTS_SQL = """SELECT DISTINCT u.update_id, u.loan_id,
  CASE WHEN u.loan_status IS NULL THEN 'null_status' ELSE 'unknown_loan' END AS reason
FROM status_updates u
WHERE u.loan_status IS NULL OR u.loan_id NOT IN (SELECT id FROM loan_listings)"""

LISTING_STREAM_STATUS_DISTRIBUTION_SQL = f"""WITH rows_ AS (SELECT DISTINCT ON (id, extracted_at) * FROM loan_listings)
SELECT {canonical_sql()} AS loan_status, count(*) AS n_rows FROM rows_ WHERE {HISTORICAL_SQL_PRED} GROUP BY 1"""

LATE_RATE_BY_TERM_SQL = f"""WITH {LATEST_CANONICAL_CTE}
SELECT {term_sql('term')} AS term_months, count(*) AS n_loans, count_if(loan_status = 'Late') AS n_late,
  count_if(loan_status = 'Late') / count(*) AS late_rate
FROM latest GROUP BY 1"""

LATE_RATE_BY_ISSUE_YEAR_SQL = f"""WITH {LATEST_CANONICAL_CTE}
SELECT CASE WHEN regexp_matches(split_part(issue_d, '-', -1), '^[0-9]{{4}}$')
            THEN CAST(split_part(issue_d, '-', -1) AS INTEGER) END AS issue_year,
  count(*) AS n_loans, count_if(loan_status = 'Late') AS n_late, count_if(loan_status = 'Late') / count(*) AS late_rate
FROM latest GROUP BY 1"""
