"""Reference SQL (DuckDB dialect) for the cleaning, encoding and feature
operators, over the loan table registered as the view ``loan_listings``.

Each constant states in plain SQL what one operator returns; the tests run it
in DuckDB and compare it with the Spark result.  The helpers below only build
repeated expressions.
"""

from __future__ import annotations

_EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def token_sql(x: str) -> str:
    return f"lower(replace(coalesce(CAST({x} AS VARCHAR), ''), ' ', ''))"


def finite_sql(x: str) -> str:
    # isfinite rather than a comparison with infinity: DuckDB orders NaN above
    # every value, but abs(NaN) < inf can still come out true on column data.
    return f"(CASE WHEN isfinite(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END)"


def parse_sql(x: str) -> str:
    t = f"regexp_replace(CAST({x} AS VARCHAR), {_EDGE}, '', 'g')"
    return finite_sql(f"(CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END)")


def zip_sql(x: str) -> str:
    return f"(CASE WHEN length({x}) >= 3 THEN {parse_sql(f'substr({x}, 1, 3)')} END)"


def term_sql(x: str) -> str:
    # Text before the first 'months' (the whole text when absent).
    part = f"(CASE WHEN strpos({x}, 'months') > 0 THEN substr({x}, 1, strpos({x}, 'months') - 1) ELSE {x} END)"
    return parse_sql(part)


HISTORICAL_SQL_PRED = (
    "loan_status IS NOT NULL AND loan_status <> 'Oct-2015' AND loan_status <> 'Current' "
    "AND NOT starts_with(loan_status, 'Iss')"
)


def canonical_sql(s: str = "loan_status") -> str:
    """The six ordered rules written out in sequence."""
    r1 = f"(CASE WHEN starts_with({s}, 'Late') THEN 'Late' ELSE {s} END)"
    r2 = f"(CASE WHEN {r1} = 'Does not meet the credit policy. Status:Fully Paid' THEN 'Fully Paid' ELSE {r1} END)"
    r3 = f"(CASE WHEN {r2} = 'Does not meet the credit policy. Status:Charged Off' THEN 'Charged Off' ELSE {r2} END)"
    r4 = f"(CASE WHEN starts_with({r3}, 'Default') THEN 'Late' ELSE {r3} END)"
    r5 = f"(CASE WHEN starts_with({r4}, 'I') THEN 'Late' ELSE {r4} END)"
    return f"(CASE WHEN starts_with({r5}, 'Cha') THEN 'Late' ELSE {r5} END)"


CANONICAL_CTE = f"""canon AS (
  SELECT * REPLACE ({canonical_sql()} AS loan_status), loan_status AS raw_status
  FROM loan_listings WHERE {HISTORICAL_SQL_PRED}
)"""

VOCAB_COLUMNS = ["loan_status", "home_ownership", "grade", "purpose", "emp_length", "sub_grade"]
CATEGORY_COLUMNS = ["home_ownership", "grade", "sub_grade", "emp_length", "purpose"]

VOCAB_CTE = CANONICAL_CTE + ",\n" + "vocab_tokens AS (\n" + "\n  UNION\n".join(
    f"  SELECT DISTINCT '{c}' AS column_name, {token_sql(c)} AS token FROM canon" for c in VOCAB_COLUMNS
) + """
),
vocab AS (
  SELECT column_name, token, CAST(row_number() OVER (
    PARTITION BY column_name
    ORDER BY CASE WHEN column_name = 'loan_status' AND token = 'fullypaid' THEN 0
                  WHEN column_name = 'loan_status' AND token = 'late' THEN 1 ELSE 2 END, token) AS INTEGER) AS code
  FROM vocab_tokens WHERE token <> ''
)"""

NUMERIC13 = ["dti", "delinq_2yrs", "inq_last_6mths", "installment", "loan_amnt", "funded_amnt",
             "funded_amnt_inv", "annual_inc", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc"]
MIXED20 = ["dti", "delinq_2yrs", "inq_last_6mths", "zip_code", "home_ownership", "grade", "installment",
           "term", "loan_amnt", "funded_amnt", "funded_amnt_inv", "sub_grade", "emp_length", "annual_inc",
           "purpose", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc"]
CORE4 = ["dti", "loan_amnt", "funded_amnt", "annual_inc"]
SETS = {"numeric13": NUMERIC13, "mixed20": MIXED20, "core4": CORE4}


def value_sql(c: str, rel: str = "c") -> str:
    if c == "zip_code":
        return zip_sql(f"{rel}.{c}")
    if c == "term":
        return term_sql(f"{rel}.{c}")
    if c in CATEGORY_COLUMNS:
        return f"CAST(coalesce(v_{c}.code, 0) AS DOUBLE)"
    if c == "dti":
        return parse_sql(f"{rel}.{c}")
    return finite_sql(f"{rel}.{c}")


def _coded(src: str = "canon") -> str:
    joins = "\n".join(
        f"  LEFT JOIN (SELECT token, code FROM vocab WHERE column_name = '{c}') v_{c} ON v_{c}.token = {token_sql('c.' + c)}"
        for c in CATEGORY_COLUMNS + ["loan_status"]
    )
    return f"{src} c\n{joins}"


def _label() -> str:
    return "CAST(v_loan_status.code - 1 AS DOUBLE)"


def complete_sql(cols: list[str], with_status: bool = True) -> str:
    cs = (["loan_status"] if with_status else []) + cols
    return " AND ".join(f"c.{x} IS NOT NULL" for x in cs)


def converts_sql(cols: list[str]) -> str:
    return " AND ".join(f"{value_sql(x)} IS NOT NULL" for x in cols)


def usable_sql(cols: list[str]) -> str:
    return f"({complete_sql(cols)} AND {converts_sql(cols)} AND {_label()} IS NOT NULL)"


def split_sql(key: str = "c.id") -> str:
    return (f"(CASE WHEN CAST('0x' || substr(md5('25896:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 70 "
            "THEN 'train' ELSE 'test' END)")


CURRENT_COHORT_SQL = "SELECT id, extracted_at, loan_status FROM loan_listings WHERE loan_status = 'Current'"

DROP_MALFORMED_STATUS_SQL = (
    "SELECT id, extracted_at, loan_status FROM loan_listings "
    "WHERE loan_status IS NOT NULL AND loan_status <> 'Oct-2015'"
)

HISTORICAL_COHORT_SQL = f"SELECT id, extracted_at, loan_status FROM loan_listings WHERE {HISTORICAL_SQL_PRED}"

CANONICAL_STATUS_SQL = f"WITH {CANONICAL_CTE}\nSELECT id, extracted_at, raw_status, loan_status FROM canon"

_ALL_COLUMNS = ["id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate", "installment",
                "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "issue_d",
                "loan_status", "purpose", "title", "desc", "zip_code", "addr_state", "dti", "delinq_2yrs",
                "earliest_cr_line", "inq_last_6mths", "mths_since_last_delinq", "open_acc", "pub_rec", "revol_bal",
                "revol_util", "total_acc", "extracted_at"]
_RENAMES = {"earliest_cr_line": "earliest_credit_line", "inq_last_6mths": "inquiries_last_6_months",
            "int_rate": "interest_rate", "loan_amnt": "loan_amount", "funded_amnt": "funded_amount",
            "funded_amnt_inv": "investor_funds", "annual_inc": "annual_income", "delinq_2yrs": "delinquent_2_years",
            "mths_since_last_delinq": "months_since_last_delinquent", "open_acc": "open_account",
            "pub_rec": "public_records"}
_RENAMED_SELECT = ", ".join(f'"{c}" AS "{_RENAMES.get(c, c)}"' for c in _ALL_COLUMNS)

RENAME_COLUMNS_SQL = f"""WITH {CANONICAL_CTE}
SELECT 'historical' AS cohort, {_RENAMED_SELECT} FROM canon
UNION ALL
SELECT 'current' AS cohort, {_RENAMED_SELECT} FROM loan_listings WHERE loan_status = 'Current'"""

PROJECT_FEATURES_SQL = f"WITH {CANONICAL_CTE}\nSELECT id, extracted_at, loan_status, {', '.join(MIXED20)} FROM canon"

COMPLETE_CASES_SQL = f"WITH {CANONICAL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature_set, c.id, c.extracted_at FROM canon c WHERE {complete_sql(cols)}"
    for n, cols in SETS.items()
)

DROP_UNPARSEABLE_SQL = f"WITH {VOCAB_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature_set, c.id, c.extracted_at FROM {_coded()}\n"
    f"WHERE {complete_sql(cols)} AND NOT ({converts_sql(cols)})"
    for n, cols in SETS.items()
)

STATUS_DISTRIBUTION_SQL = (
    f"WITH {CANONICAL_CTE}\nSELECT loan_status, count(*) AS n_rows FROM canon GROUP BY loan_status"
)


def _distinct_raw(col: str, src: str = "loan_listings") -> str:
    return f"SELECT DISTINCT {col} AS raw FROM {src}"


NORMALIZE_TOKEN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, raw, {token_sql('raw')} AS token FROM ({_distinct_raw(c)})" for c in VOCAB_COLUMNS
)

PARSE_NUMERIC_SQL = f"SELECT raw, {parse_sql('raw')} AS value FROM ({_distinct_raw('dti')})"

ZIP_PREFIX_SQL = f"SELECT raw, {zip_sql('raw')} AS prefix FROM ({_distinct_raw('zip_code')})"

TERM_MONTHS_SQL = f"SELECT raw, {term_sql('raw')} AS months FROM ({_distinct_raw('term')})"

CATEGORY_VOCABULARY_SQL = f"WITH {VOCAB_CTE}\nSELECT column_name, token, code FROM vocab"

CATEGORY_CARDINALITY_SQL = f"""WITH {VOCAB_CTE},
names AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name" for c in VOCAB_COLUMNS)})
SELECT n.column_name, CAST(count(v.token) AS BIGINT) AS n_tokens
FROM names n LEFT JOIN vocab v ON v.column_name = n.column_name GROUP BY n.column_name"""

ENCODE_CATEGORY_SQL = f"""WITH {VOCAB_CTE},
raws AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw FROM loan_listings" for c in CATEGORY_COLUMNS)})
SELECT r.column_name, r.raw, CAST(coalesce(v.code, 0) AS INTEGER) AS code
FROM raws r LEFT JOIN vocab v ON v.column_name = r.column_name AND v.token = {token_sql('r.raw')}"""

ENCODE_LABEL_SQL = f"""WITH {VOCAB_CTE},
statuses AS (SELECT DISTINCT loan_status FROM canon)
SELECT s.loan_status, CAST(v.code - 1 AS DOUBLE) AS label
FROM statuses s LEFT JOIN vocab v ON v.column_name = 'loan_status' AND v.token = {token_sql('s.loan_status')}"""

CATEGORICAL_SLOTS_SQL = f"""WITH {VOCAB_CTE},
sizes AS (
  SELECT n.column_name, count(v.token) AS n_tokens
  FROM (SELECT unnest(['home_ownership', 'grade', 'emp_length', 'purpose']) AS column_name) n
  LEFT JOIN vocab v ON v.column_name = n.column_name GROUP BY n.column_name
),
slots AS (
  SELECT 4 AS slot, 'home_ownership' AS column_name UNION ALL SELECT 5, 'grade' UNION ALL SELECT 12, 'emp_length'
),
arities AS (
  SELECT s.slot, s.column_name, CAST(z.n_tokens + 1 AS INTEGER) AS arity FROM slots s JOIN sizes z USING (column_name)
)
SELECT 'mixed20' AS feature_set, CAST(slot AS INTEGER) AS slot, column_name, arity,
  CAST(greatest((SELECT n_tokens + 1 FROM sizes WHERE column_name = 'purpose'), (SELECT max(arity) FROM arities), 2) AS INTEGER) AS max_bins
FROM arities"""

TRAIN_TEST_SPLIT_SQL = f"WITH {VOCAB_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature_set, c.id, c.extracted_at, {split_sql()} AS split FROM {_coded()} WHERE {usable_sql(cols)}"
    for n, cols in SETS.items()
)


def features_sql(name: str) -> str:
    cols = SETS[name]
    values = ", ".join(value_sql(x) for x in cols)
    return (f"WITH {VOCAB_CTE}\nSELECT c.id, c.extracted_at, {_label()} AS label, "
            f"CAST([{values}] AS DOUBLE[]) AS features FROM {_coded()} WHERE {usable_sql(cols)}")


FEATURES_NUMERIC13_SQL = features_sql("numeric13")
FEATURES_MIXED20_SQL = features_sql("mixed20")
FEATURES_CORE4_SQL = features_sql("core4")

SPLIT_CLASS_BALANCE_SQL = f"WITH {VOCAB_CTE},\nrows_ AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature_set, {split_sql()} AS split, {_label()} AS label FROM {_coded()} WHERE {usable_sql(cols)}"
    for n, cols in SETS.items()
) + "\n)\nSELECT feature_set, split, label, count(*) AS n_rows FROM rows_ GROUP BY ALL"

_REASON_PARTS = []
for _n, _cols in SETS.items():
    for _c in _cols:
        _REASON_PARTS.append(
            f"SELECT '{_n}' AS feature_set, '{_c}' AS column_name, 'null' AS reason, count(*) AS n_rows "
            f"FROM {_coded()} WHERE c.{_c} IS NULL"
        )
        _REASON_PARTS.append(
            f"SELECT '{_n}', '{_c}', 'unparseable', count(*) FROM {_coded()} "
            f"WHERE c.{_c} IS NOT NULL AND {value_sql(_c)} IS NULL"
        )
FEATURE_DROP_REASONS_SQL = (f"WITH {VOCAB_CTE},\nreasons AS (\n" + "\nUNION ALL\n".join(_REASON_PARTS)
                            + "\n)\nSELECT * FROM reasons WHERE n_rows > 0")

_FUNNEL_FROM = f"""(SELECT l.*, CASE WHEN {HISTORICAL_SQL_PRED.replace('loan_status', 'l.loan_status')}
                    THEN {canonical_sql('l.loan_status')} ELSE l.loan_status END AS canon_status,
                    {HISTORICAL_SQL_PRED.replace('loan_status', 'l.loan_status')} AS hist
             FROM loan_listings l)"""


def _funnel_usable(cols: list[str]) -> str:
    return usable_sql(cols)


ROW_FUNNEL_SQL = f"""WITH {VOCAB_CTE},
flagged AS (
  SELECT c.*, {', '.join(f'coalesce({_funnel_usable(cols)}, false) AND c.hist AS usable_{n}' for n, cols in SETS.items())},
         {split_sql()} = 'train' AS train,
         c.loan_status = 'Current' AND coalesce({complete_sql(MIXED20, with_status=False)} AND {converts_sql(MIXED20)}, false) AS scorable
  FROM {_coded(f"(SELECT * REPLACE (canon_status AS loan_status), loan_status AS raw FROM {_FUNNEL_FROM})")}
)
SELECT stage, n_rows FROM (
  SELECT
    count(*) AS "all",
    count_if(raw IS NULL) AS null_status,
    count_if(raw = 'Oct-2015') AS malformed_status,
    count_if(raw IS NOT NULL AND raw <> 'Oct-2015' AND raw <> 'Current' AND starts_with(raw, 'Iss')) AS issued,
    count_if(raw = 'Current') AS "current",
    count_if(hist) AS historical,
    count_if(usable_numeric13) AS usable_numeric13, count_if(usable_mixed20) AS usable_mixed20,
    count_if(usable_core4) AS usable_core4,
    count_if(usable_numeric13 AND train) AS train_numeric13, count_if(usable_mixed20 AND train) AS train_mixed20,
    count_if(usable_core4 AND train) AS train_core4,
    count_if(scorable) AS current_scorable
  FROM flagged
) UNPIVOT (n_rows FOR stage IN (COLUMNS(*)))"""
