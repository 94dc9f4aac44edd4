"""Secrets, repeated stretches and filter audits, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from loanscope.llm import filter_audit, periodic_runs
from loanscope.llm.secrets import find_secrets, span_digests
from loanscope.llm.slices import words_by_chunk

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the words at every distance."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least, repeats * period):
                    periods.setdefault((start, i + period - start), period)
                start = None
    return sorted((*run, period) for run, period in periods.items())


@pytest.mark.parametrize("least,repeats", [(6, 4), (4, 2), (9, 3)])
def test_runs_match_plain_python(least, repeats):
    r = random.Random(1)
    for _ in range(300):
        texts = [[r.randrange(r.choice([1, 2, 3, 20])) for _ in range(r.randint(0, 60))] for _ in range(5)]
        for text in texts[:3]:
            start, period = r.randrange(len(text) + 1), r.randint(1, 5)
            text[start:] = [text[start + (i - start) % period] for i in range(start, len(text)) if start + period <= len(text)]
        found = periodic_runs.runs_of_texts([np.array(x, np.int64) for x in texts], least, repeats)
        assert [tuple(x) for x in found.tolist()] == [(i, *x) for i, text in enumerate(texts) for x in plain_runs(text, least, repeats)]


def test_run_digests_of_odd_texts(spark):
    # Made-up texts: null, blank, no-break spaces, one long run and several runs in one text.
    texts = [None, "", " \n\t", "a b " * 7, "x y " * 40_000, "head " + "a b c " * 5 + "tail " * 6 + "end", "one two three", "é é é é é é", "same", "same"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, row int")
    found = {r["doc_id"]: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(df, "doc_id"), "doc_id").collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 80_000, 2)] if i == 4 else plain_runs(words, 6, 4)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        top = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert tuple(found[i])[1:] == (
            len(runs), *top, top[1] and 1000 * top[1] // top[2], digest("".join("%d,%d,%d\n" % x for x in runs)),
            digest(b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    assert periodic_runs.periodic_runs(df.limit(0), "doc_id").count() == 0


def test_words_of_long_texts_stay_whole():
    text = b"  ab  cde\x0bf\x1cg " * 50
    assert [x for part in words_by_chunk(text, 7) for x in part] == text.split()


# Made-up credentials; none was ever valid.
SECRETS = ["password = 'hunter22'", "Token:abc token:abcdef", "api-key=abcdefgh apikey = abcdefgh", "AKIA" + "Z9" * 8 + " AKIA123", "ab12" * 6 + "g" + "f" * 23,
           "password=" + "0a" * 20, "ſecret=abcdefg toKen=abcdefg", "é token=\"x=1.2-3+4/5_6\" secret = short", None, "", "token:token:abcdef", "same", "same"]


def test_known_secrets_match_plain_python(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(SECRETS)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in span_digests(find_secrets(df, "doc_id"), "doc_id").collect()}
    forms = [(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    for i, text in enumerate(SECRETS):
        spans = sorted((m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(forms)
                       for m in re.finditer(form, text or "") if len(m[group]) >= least)
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        assert tuple(found[i])[1:5] == (*(sum(x[1] == kind for x in spans) for kind in range(3)), digest(listed))
        assert found[i]["spans"] == listed
    assert find_secrets(df.limit(0), "doc_id").count() == 0


def test_strings_that_do_not_compress_are_reported_near_sensitive_words(spark):
    r = random.Random(4)
    secret = "".join(r.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=32))  # made up
    texts = [f"Authorization: Bearer {secret}", f"the authentication service reads {'/usr/share/service/authentication'} first", f"a picture named {secret}",
             f"password={secret}"] + [f"{x} service share authentication" for x in ("private", "token", "auth user", "secret key")]
    df = spark.createDataFrame([*enumerate(texts * 30)], "doc_id long, text string")
    found = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["spans"]] for r in find_secrets(df, "doc_id").collect()}
    expected = {0: [("novel", 22, 54)], 3: [("assign", 0, 41)]}
    assert found == {i: expected.get(i % len(texts), []) for i in range(len(texts) * 30)}


def test_filter_audit_matches_plain_python(spark):
    r = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    make = lambda: " ".join(r.choices(words[:r.choice([50, 400])], k=r.choice([150, 250]))) + r.choice(["", " #", " " + "A" * 40])
    texts = [None, "", "É" * 60 + "A"] + [make() for _ in range(200)]
    rows = [(i, r.choice(texts), r.choice(["a", "b", None, ""])) for i in range(-20, 600)]
    labels = {i: (r.randint(0, 1), r.randint(0, 1)) for i in range(0, 700, 3)}  # some have no document
    first: dict[str, int] = {}
    for i, text, _ in rows:
        first.setdefault(text or "", i)

    def fails(i: int, text: str) -> str:
        own = re.findall("[^\x20\x09-\x0D]+", text)
        tests = (len(own) < 200, 100 * len(set(own)) < 50 * len(own), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search("[#$%&*|]", text)), first[text] != i)
        return "".join(name for name, failed in zip("ABCDE", tests) if failed)

    expected = {}
    for part in ("a", "b", ""):
        own = [(i, fails(i, t or "")) for i, t, p in rows if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == name for _, f in own),
                    sum(labels.get(i, (0, 0))[0] for i, _ in gone), sum(labels.get(i, (0, 0))[1] for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    df = spark.createDataFrame([(*x, True) for x in rows + rows[:50] + [(None, "x", "a")]], "doc_id long, text string, source string, first boolean").repartition(5)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(5, None, None)], "doc_id long, quality int, toxic int")
    audit = lambda docs: filter_audit.filter_interactions(filter_audit.union_sizes(filter_audit.document_failures(docs, "doc_id", "source", labels=known)))
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in audit(df).collect()}
    assert found == expected
    assert audit(df.limit(0)).count() == 0
