"""Feature sets: completeness, conversion, labels and the keyed split.

Every feature set is a list of source columns converted slot by slot: numbers
must be finite doubles (text is parsed strictly), the zip code gives its
three-digit prefix, the term its months, and category columns their
vocabulary codes.  A row is usable when the status and every source column
are present, every conversion succeeds and the status has a class label.
Unusable rows leave silently, as in the study; ``row_funnel`` and
``feature_drop_reasons`` account for them.

Queries that cover the three feature sets at once read the loan table once
and ``explode`` each row into the sets it belongs to, rather than scanning it
three times and taking a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions import canonical_status, is_current, is_historical, is_issued, is_malformed
from loanscope.functions import term_months, to_feature_double, zip_prefix
from loanscope.operators.encoding import CODE_PREFIX, Vocabulary, category_columns
from loanscope.schema import (
    CATEGORY,
    FEATURE_SETS,
    MIXED20,
    ROW_KEY,
    SPLIT_SEED,
    STATUS,
    TERM,
    TRAIN_PERCENT,
    ZIP,
    FeatureSet,
    column_kind,
)


def split_of(id_col: Column | str = "id", seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from the key alone: the first 8 hex digits of
    md5('<seed>:<id>') read as an unsigned number, mod 100, below the train
    percentage.  Independent of partitioning and of the feature set."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def converted_value(df: DataFrame, column: str) -> Column:
    """The feature value of one source column; null when conversion fails.
    Category columns need the codes of ``with_codes``."""
    kind = column_kind(column)
    if kind == ZIP:
        return zip_prefix(column)
    if kind == TERM:
        return term_months(column)
    if kind == CATEGORY:
        return F.col(f"{CODE_PREFIX}{column}").cast("double")
    return to_feature_double(column, df.schema[column].dataType)


def complete(fs: FeatureSet, with_status: bool = True) -> Column:
    """No null among the status and the feature set's source columns."""
    cols = ((STATUS,) if with_status else ()) + fs.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _all_present(values: list[Column]) -> Column:
    cond = F.lit(True)
    for v in values:
        cond = cond & v.isNotNull()
    return cond


def with_codes(df: DataFrame, vocab: Vocabulary, sets: tuple[FeatureSet, ...], *, with_label: bool = True) -> DataFrame:
    """Add the category code columns that the given feature sets need, and that of the (canonical) status."""
    return vocab.encode_columns(df, ((STATUS,) if with_label else ()) + category_columns(sets))


def label() -> Column:
    """Zero-based class of a canonical status as a double; null when its token is blank or unknown."""
    code = F.col(f"{CODE_PREFIX}{STATUS}")
    return F.when(code > 0, (code - 1).cast("double"))


def feature_flags(df: DataFrame, fs: FeatureSet, *, with_label: bool = True) -> dict[str, Column]:
    """Expressions for one feature set over a frame that has its code columns:
    ``features`` (array<double>), ``complete``, ``converts`` and ``usable``."""
    values = [converted_value(df, c) for c in fs.columns]
    comp = complete(fs, with_status=with_label)
    converts = comp & _all_present(values)
    usable = converts & label().isNotNull() if with_label else converts
    return {"features": F.array(*values), "complete": comp, "converts": converts, "usable": usable}


def _keep_where(df: DataFrame, cond: Column, out: list[Column]) -> DataFrame:
    """Rows where ``cond`` holds, projected to ``out``, in one projection.

    A filter followed by a projection evaluates the conversions twice (once
    for the test, once for the values); building the output row under the
    condition and exploding it lets one projection share them.  A null array
    explodes to no row.
    """
    row = F.when(cond, F.array(F.struct(*out)))
    return df.select(F.explode(row).alias("_r")).select("_r.*")


def labelled_features(canonical: DataFrame, fs: FeatureSet, vocab: Vocabulary, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows of one feature set: id, extracted_at, the columns to ``keep``, label, features."""
    coded = with_codes(canonical, vocab, (fs,))
    f = feature_flags(coded, fs)
    return _keep_where(coded, f["usable"], [*[F.col(c) for c in ROW_KEY + keep], label().alias("label"),
                                            f["features"].alias("features")])


def scorable_features(current: DataFrame, fs: FeatureSet, vocab: Vocabulary) -> DataFrame:
    """Running loans that pass a feature set's null and conversion rules,
    encoded with the historical vocabularies: id, extracted_at, features."""
    coded = with_codes(current, vocab, (fs,), with_label=False)
    f = feature_flags(coded, fs, with_label=False)
    extra = [F.col(c) for c in ("grade",) if c in current.columns]
    return _keep_where(coded, f["converts"], [*[F.col(c) for c in ROW_KEY], *extra, f["features"].alias("features")])


def _explode_sets(df: DataFrame, flags: dict[str, Column], extra: list[Column] | None = None) -> DataFrame:
    """One row per (feature set, input row) whose flag is true."""
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]),
                     lambda x: x.isNotNull())
    return df.select(F.explode(names).alias("feature_set"), *ROW_KEY, *(extra or []))


def complete_cases(canonical: DataFrame, sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """(feature_set, id, extracted_at) for every canonical row with no null
    among the status and that set's columns."""
    return _explode_sets(canonical, {fs.name: complete(fs) for fs in sets})


def drop_unparseable(canonical: DataFrame, vocab: Vocabulary, sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """(feature_set, id, extracted_at) for complete rows some conversion of
    which fails."""
    coded = with_codes(canonical, vocab, sets, with_label=False)
    flags = {}
    for fs in sets:
        f = feature_flags(coded, fs)
        flags[fs.name] = f["complete"] & ~f["converts"]
    return _explode_sets(coded, flags)


def usable_rows(canonical: DataFrame, vocab: Vocabulary, sets: tuple[FeatureSet, ...] = FEATURE_SETS,
                extra: list[Column] | None = None) -> DataFrame:
    """(feature_set, id, extracted_at, ...) for the usable rows of every set."""
    coded = with_codes(canonical, vocab, sets)
    flags = {fs.name: feature_flags(coded, fs)["usable"] for fs in sets}
    return _explode_sets(coded, flags, extra)


def train_test_split(canonical: DataFrame, vocab: Vocabulary, sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """(feature_set, id, extracted_at, split) for every usable row."""
    return usable_rows(canonical, vocab, sets, [split_of("id").alias("split")])


def split_class_balance(canonical: DataFrame, vocab: Vocabulary,
                        sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """Rows per (feature_set, split, label) among usable rows."""
    rows = usable_rows(canonical, vocab, sets, [split_of("id").alias("split"), label().alias("label")])
    return rows.groupBy("feature_set", "split", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def row_funnel(loans: DataFrame, vocab: Vocabulary, sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """Row counts per stage, from the raw book to training rows, in one pass.

    Stages: all, null_status, malformed_status, issued, current, historical,
    usable_<set>, train_<set>, and current_scorable (running loans that pass
    the mixed20 null and conversion rules).
    """
    s = F.col(STATUS)
    hist = is_historical(s)
    train = split_of("id") == "train"
    stages: list[tuple[str, Column]] = [
        ("all", F.lit(True)),
        ("null_status", s.isNull()),
        ("malformed_status", is_malformed(s)),
        ("issued", is_issued(s)),
        ("current", is_current(s)),
        ("historical", hist),
    ]
    canon = with_codes(loans.withColumn(STATUS, F.when(hist, canonical_status(s)).otherwise(s)), vocab, sets + (MIXED20,))
    usable = {fs.name: hist & feature_flags(canon, fs)["usable"] for fs in sets}
    stages += [(f"usable_{n}", u) for n, u in usable.items()]
    stages += [(f"train_{n}", u & train) for n, u in usable.items()]
    scorable = feature_flags(canon, MIXED20, with_label=False)["converts"]
    stages.append(("current_scorable", is_current(s) & scorable))
    counts = canon.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in stages])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("n_rows")) for name, _ in stages
    ])).alias("r")).select("r.*")


def feature_drop_reasons(canonical: DataFrame, vocab: Vocabulary,
                         sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """(feature_set, column_name, reason, n_rows) with reason 'null' or
    'unparseable'; a row with several bad columns counts once per column.
    Each column is counted once in a single aggregate and then listed under
    every feature set that uses it."""
    coded = with_codes(canonical, vocab, sets, with_label=False)
    columns: list[str] = []
    for fs in sets:
        columns += [c for c in fs.columns if c not in columns]
    aggs = []
    for c in columns:
        v = converted_value(coded, c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & v.isNull()).alias(f"unparseable__{c}"))
    counts = coded.agg(*aggs)
    entries = [
        F.struct(F.lit(fs.name).alias("feature_set"), F.lit(c).alias("column_name"), F.lit(reason).alias("reason"),
                 F.col(f"{reason}__{c}").cast("bigint").alias("n_rows"))
        for fs in sets for c in fs.columns for reason in ("null", "unparseable")
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*").filter(F.col("n_rows") > 0)
