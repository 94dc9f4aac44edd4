"""Column names, feature sets and fixed values of the loan study."""

from __future__ import annotations

from dataclasses import dataclass

STATUS = "loan_status"
ROW_KEY = ("id", "extracted_at")

# Columns whose tokens form a vocabulary, in the order the study fits them.
VOCABULARY_COLUMNS = ("loan_status", "home_ownership", "grade", "purpose", "emp_length", "sub_grade")

# Category features of the loan table (all vocabulary columns except the status).
CATEGORY_FEATURES = ("home_ownership", "grade", "sub_grade", "emp_length", "purpose")

# Status tokens that always take the first class codes: repaid is class 0, late is class 1.
PINNED_STATUS_TOKENS = ("fullypaid", "late")

# The study's names for loan-table columns (old name -> new name).
RENAMES = {
    "earliest_cr_line": "earliest_credit_line",
    "inq_last_6mths": "inquiries_last_6_months",
    "int_rate": "interest_rate",
    "loan_amnt": "loan_amount",
    "funded_amnt": "funded_amount",
    "funded_amnt_inv": "investor_funds",
    "annual_inc": "annual_income",
    "delinq_2yrs": "delinquent_2_years",
    "mths_since_last_delinq": "months_since_last_delinquent",
    "open_acc": "open_account",
    "pub_rec": "public_records",
}

# Keyed train/test split: seed of the hash and the share of rows that train.
SPLIT_SEED = 25896
TRAIN_PERCENT = 70

# Bins per continuous feature for trees when a feature set has no nominal slot.
DEFAULT_MAX_BINS = 32

# How each source column is converted to a feature value.
ZIP = "zip"
TERM = "term"
CATEGORY = "category"
NUMBER = "number"


def column_kind(column: str) -> str:
    if column == "zip_code":
        return ZIP
    if column == "term":
        return TERM
    if column in CATEGORY_FEATURES:
        return CATEGORY
    return NUMBER


@dataclass(frozen=True)
class FeatureSet:
    """A named list of source columns in slot order; ``nominal`` lists the
    slots that trees split as unordered categories."""

    name: str
    columns: tuple[str, ...]
    nominal: tuple[int, ...] = ()

    @property
    def size(self) -> int:
        return len(self.columns)


NUMERIC13 = FeatureSet(
    "numeric13",
    ("dti", "delinq_2yrs", "inq_last_6mths", "installment", "loan_amnt", "funded_amnt",
     "funded_amnt_inv", "annual_inc", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc"),
)

MIXED20 = FeatureSet(
    "mixed20",
    ("dti", "delinq_2yrs", "inq_last_6mths", "zip_code", "home_ownership", "grade", "installment",
     "term", "loan_amnt", "funded_amnt", "funded_amnt_inv", "sub_grade", "emp_length", "annual_inc",
     "purpose", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc"),
    nominal=(4, 5, 12),
)

CORE4 = FeatureSet("core4", ("dti", "loan_amnt", "funded_amnt", "annual_inc"))

# Feature sets in the order the study runs them.
FEATURE_SETS = (NUMERIC13, MIXED20, CORE4)
FEATURE_SETS_BY_NAME = {fs.name: fs for fs in FEATURE_SETS}

# The 20 study columns in slot order, as projected before conversion.
STUDY_COLUMNS = MIXED20.columns

MODELS = ("logistic_regression", "decision_tree", "random_forest")
