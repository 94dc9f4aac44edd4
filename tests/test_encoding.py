"""Vocabularies: codes of every size of vocabulary, pinned classes, and columns fitted only where they are used."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope.operators import cohorts, encoding, features
from loanscope.plans import cleaning
from loanscope.schema import CORE4, MIXED20


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_codes_of_a_vocabulary_of_any_size(spark, threshold):
    # Made-up purposes; -1 stands for a vocabulary too large to be sent to every task.
    rows = spark.range(30_000).select(F.format_string("P %06d", F.col("id") % 20_000).alias("purpose"))
    vocab = encoding.Vocabulary.of(encoding.stored(encoding.category_vocabulary(rows, ("purpose",)), "test_vocabulary"))
    assert vocab.sizes == {"purpose": 20_000}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        values = rows.union(spark.createDataFrame([("p 000007",), ("new",), (" ",), (None,)], "purpose string"))
        coded = vocab.encode_columns(values, ("purpose",)).groupBy("purpose", "_code_purpose").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    codes = {r["purpose"]: r["_code_purpose"] for r in coded}
    assert sum(r["count"] for r in coded) == 30_004 and len(codes) == len(coded)
    assert codes.pop("p 000007") == 8 and [codes.pop(x) for x in ("new", " ", None)] == [0, 0, 0]
    assert codes == {f"P {i:06}": i + 1 for i in range(20_000)}


def test_status_classes_pin_repaid_and_late(spark, odd):
    vocab = cleaning.fitted_vocabulary(spark, odd)
    tokens = [r["token"] for r in vocab.frame.filter("column_name = 'loan_status'").orderBy("code").collect()]
    assert tokens[:2] == ["fullypaid", "late"] and tokens[2:] == sorted(tokens[2:])
    assert vocab.n_classes == len(tokens)


def test_only_columns_in_use_are_fitted(spark, odd):
    canonical = cohorts.canonical_loans(cleaning.loans(spark, odd))
    assert set(encoding.Vocabulary.fit(canonical, (CORE4,)).sizes) == {"loan_status"}


def test_an_empty_book_gives_zero_counts(spark, small):
    book = cleaning.loans(spark, small).limit(0)
    canonical = cohorts.canonical_loans(book)
    vocab = encoding.Vocabulary.fit(canonical)
    assert vocab.n_classes == 0
    funnel = {r["stage"]: r["n_rows"] for r in features.row_funnel(book, vocab).collect()}
    assert len(funnel) == 13 and set(funnel.values()) == {0}
    assert features.labelled_features(canonical, MIXED20, vocab).count() == 0
