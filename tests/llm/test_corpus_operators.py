"""Operators that compare documents with each other, against brute force on small made-up corpora."""

from __future__ import annotations

import random

import pytest

from loanscope.llm import near_duplicates as near
from loanscope.llm.components import components
from loanscope.llm.contamination import Items, find_items
from loanscope.llm.line_dedup import deduplicate_lines

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def made_up_corpus(n: int = 400, seed: int = 3) -> list[str | None]:
    """Texts of random words: a third are near copies of one text, some are short, blank or null."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base, texts = [r.choice(words) for _ in range(80)], [None, "", " \n", "w1", "W1", "w1 w2"]
    while len(texts) < n:
        own = list(base) if len(texts) % 3 == 0 else [r.choice(words) for _ in range(r.randint(5, 90))]
        for _ in range(r.choice([1, 2, 4, 6])):
            own[r.randrange(len(own))] = r.choice(words)
        texts.append(" ".join(own))
        if r.random() < 0.1:
            texts.append(texts[r.randrange(len(texts))])
    return texts


def exact_components(texts: list[str | None], words: int) -> list[int]:
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("words,part", [(2, 512), (5, 512), (2, 20)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, words, part):
    monkeypatch.setattr(near, "GROUP_PART", part)  # 20: the large group is dealt out
    texts = made_up_corpus()
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, doc string, size int")
    found = {r["doc_id"]: r["component"] for r in near.near_duplicates(df, "doc_id", words=words).collect()}
    assert [found[i] for i in range(len(texts))] == exact_components(texts, words)


@pytest.mark.parametrize("crowds", [1, 2])
def test_links_through_members_of_a_crowd(spark, crowds):
    # Made-up texts: both crowds are large, and only the two shortened copies are similar enough to connect them.
    words = [f"w{i}" for i in range(1000)]
    crowd = lambda n: [" ".join([*words[:n], f"only{n}x{i}"]) for i in range(80)]
    texts = crowd(1000) + [" ".join(words[:950]), " ".join(words[:760])] + (crowd(710) if crowds == 2 else [])
    found = {r["doc_id"]: r["component"] for r in near.near_duplicates(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "doc_id", words=1).collect()}
    assert exact_components(texts, 1) == [0] * len(texts)
    assert [found[i] for i in range(len(texts))] == [0] * len(texts)


def test_pairs_are_found_at_the_deepest_level(spark, monkeypatch):
    monkeypatch.setattr(near, "SMALL_NODE", 1)  # so a pair's nodes are too large at every level
    # Made-up pairs of texts that share exactly 80 % of their words.
    texts = [" ".join(f"p{i}w{j}" for j in range(n)) for i in range(1500) for n in (100, 80)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = near.near_duplicates(df, "doc_id", words=1).filter("component != doc_id - doc_id % 2")
    assert found.count() == 0


def test_near_duplicates_of_an_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("partitions", [3, 60])
def test_lines_match_brute_force(spark, partitions):
    # Made-up lines; one is in nearly every document, so with 60 ranges it crosses several borders.
    r = random.Random(5)
    lines = ["  The line that everyone has  ", "short", "ünïcödé zeichen über zwanzig"] + [f"a line of text number {i}" for i in range(60)]
    texts = [None, ""] + ["\n".join(r.choice([lines[0].upper(), *r.choices(lines, k=2)]) for _ in range(r.randint(1, 8))) for _ in range(300)]
    key = lambda x: x.encode().strip().lower()
    holders: dict[bytes, set[int]] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, x: len(key(x).decode()) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r["doc_id"]: r["text"] for r in deduplicate_lines(df, "doc_id").collect()}
        assert deduplicate_lines(df.limit(0), "doc_id").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert found == {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in enumerate(texts)}


def test_benchmark_items_are_found_within_the_edit_budget(spark):
    # Made-up items and documents; copies carry as many edits as the budget allows, or far more.
    r = random.Random(2)
    text = lambda n: "".join(r.choice("abcdefgh  ") for _ in range(n))
    # Without spaces in the items, an edit never merges two of them and so stays a single one.
    items = [text(r.randint(90, 400)).replace(" ", "") for _ in range(30)]
    budget = Items([(0, x) for x in items]).budget

    def edited(x: str, n: int) -> str:
        x = list(x)
        for at in r.sample(range(len(x)), n):
            x[at] = r.choice(["", x[at] + "q", "z"])
        return "".join(x)

    documents = [None, "", text(5000)]
    for i, item in enumerate(items):
        documents += [text(200) + " " + edited(item, int(budget[i])).upper() + "\n " + text(900), text(99) + edited(item, len(item) // 2)]
    found = find_items(spark.createDataFrame([(i, t, 0) for i, t in enumerate(documents)], "doc_id long, text string, item int"), "doc_id",
                       spark.createDataFrame([*enumerate(items), (98, None), (99, "tiny")], "item_id long, text string"), "item_id").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(3 + 2 * i, i) for i in range(len(items))}


def test_an_item_split_over_two_documents_is_in_neither(spark):
    # Made-up texts: the halves of an item end one document and begin the next; short items stand alone or inside a word.
    item = "when the borrower repays the loan early no further interest is due to anyone"
    texts = ["so it was " + item[:38], item[38:] + " and so on", item, "a " + item[:-3], "Say forty-two.", "fortytwo", None]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, item), (2, "two"), (3, "TWO "), (4, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_items(df, "doc_id", items, "item_id").collect()}
    assert found == {(2, 1): 0, (3, 1): 3, (4, 2): 0, (4, 3): 0}
    assert find_items(df.limit(0), "doc_id", items, "item_id").count() == find_items(df, "doc_id", items.limit(0), "item_id").count() == 0


def test_a_table_delivered_twice_leaves_each_document_once(spark):
    texts = ["a b c d e f g", "a b c d e f g", "other words than those before", None]  # made up
    docs = spark.createDataFrame([*enumerate(texts)] * 2, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3]


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()
