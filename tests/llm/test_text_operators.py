"""Operators on single texts, against plain Python, on made-up rows with nulls, blanks, repeats and long texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanscope.llm.bpe import Encoder, decode_ids, encode_texts, read_spec, tokenizer_file
from loanscope.llm.chat import chat_examples, conversation_digests, read_turns
from loanscope.llm.html import extract_pages, visible_text
from loanscope.llm.language import identify_languages, page_languages, train
from loanscope.llm.quality import judge_quality
from loanscope.llm.token_counts import count_tokens
from loanscope.llm.urls import judge_urls
from loanscope.storage import job_folder

# Made-up texts: junk, repeats and odd characters on purpose.
TEXTS = [None, "", " \t\n", "word", "a b c a b c", "x " * 60, "The cat is in the house and it sleeps.\n" * 9, "É ß <|endoftext|> a</w>",
         "Σίσυφος ΣΑΣ", "\\", "a\x0bb\x1cc", " ".join(f"w{i % 97}" for i in range(30_000)), "x" * 50_000, "same", "same"]


@pytest.fixture(scope="module")
def rows(spark):
    """Texts beside columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, row string, ids int, words string, digest string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_statistics_match_plain_python(rows):
    found = by_id(judge_quality(rows, "doc_id"))
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_a_window_with_a_similar_hash_does_not_hide_a_repeat(spark):
    # Made-up words: the hashes of the windows that start with the two numbers agree in their lower 40 bits.
    text = "309177 b c x 3515463 b c y 309177 b c"
    found = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").first()
    assert found["n_repeat_words"] == 6


def test_chat_examples_give_back_every_turn(spark):
    # Made-up turns that hold control strings, a null text, a null role, a repeated turn and no reply at all.
    hostile = "\\### Assistant: </turn> ok\n</turn>\n\\"
    talks = {1: [("system", "s"), ("user", hostile), ("assistant", hostile), ("user", "u"), ("assistant", "b"), ("user", "t")],
             2: [("user", "alone")], 3: [("assistant", ""), ("assistant", "")], 4: [("", ""), ("odd: role\n", "x")]}
    df = spark.createDataFrame([(k, i, r or None, t or None) for k, v in talks.items() for i, (r, t) in enumerate(v)],
                               "conv_id long, turn long, role string, text string")
    examples = chat_examples(df)
    last = {r[0]: [tuple(x) for x in r[1]] for r in examples.filter("is_last").select("conv_id", read_turns("text")).collect()}
    assert last == talks
    first = examples.filter("conv_id = 1 and example = 0").first()
    assert "### user: u" not in first["text"] and first["loss_chars"] > 0
    assert {r["conv_id"]: r["loss_chars"] for r in conversation_digests(examples).collect()} == {
        k: sum(len(t) for r, t in v if r == "assistant") for k, v in talks.items()}
    assert chat_examples(df.limit(0)).count() == 0


def test_encoding_equals_the_tokenizers_library(rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = by_id(decode_ids(encode_texts(rows, "doc_id", read_spec(path)), "doc_id", read_spec(path)))
    for i, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == expected
        assert found[i]["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_byte_level_round_trip():
    from loanscope.llm.bpe import Decoder
    import numpy as np

    spec = read_spec(tokenizer_file("byte_bpe_50k.json"))
    encoder, decoder = Encoder(spec), Decoder(spec)
    for text in filter(None, TEXTS):
        assert decoder.decode(np.array(encoder.encode(text), int)).decode() == text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_come_from_the_cache_the_second_time(spark, rows, name):
    cache = job_folder(spark, "test_token_cache")
    first = by_id(count_tokens(rows, "doc_id", tokenizer_file(name), cache))
    stored = spark.read.parquet(cache).count()
    assert by_id(count_tokens(rows, "doc_id", tokenizer_file(name), cache)) == first
    assert spark.read.parquet(cache).count() == stored <= len(set(TEXTS))
    assert len(first) == len(TEXTS) and first[0]["n_tokens"] == 0 and first[13] == (13, 4, first[14]["n_tokens"])


def test_longest_rule_then_listed_urls_decide(spark):
    urls = ["http://WWW.Example.ORG/es/1?x", "https://example.org/en/15", "https://example.org/en/2", "http://a.com/fr/x", "http://a.com/de/",
            "http://www.bad.net/p/?utm=1", "http://bad.net/q", "bad.net/p", None, "", "http://org/", "http://org", "http://" + "a." * 3000 + "com/de/"]
    pages = spark.createDataFrame([(i % 12, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    listed = spark.createDataFrame([("bad.net/p",), ("bad.net/p",), (None,)], "u string")
    found = judge_urls(pages, "page_id", listed=listed).collect()
    assert Counter((r["rule"], r["verdict"]) for r in found) == Counter({
        ("example.org/es/", "block"): 1, ("example.org/en/1", "block"): 1, ("org/", "allow"): 2, ("com/fr/", "allow"): 1,
        ("com/de/", "block"): 2, (None, "block"): 1, (None, "allow"): 5})


@pytest.mark.parametrize("entries", [8, 40_000])
def test_url_filter_lets_few_unlisted_urls_through(spark, entries):
    from loanscope.llm.urls import ENTRIES_PER_BLOCK, _filter_place

    block, bits = _filter_place(F.col("entry"), entries // ENTRIES_PER_BLOCK + 1)
    keys = lambda a, b: spark.range(a, b).select(F.concat(F.lit("url "), "id").alias("entry")).select(block.alias("block"), bits.alias("bits"))
    masks = keys(0, entries).groupBy("block").agg(F.bit_or("bits").alias("mask"))
    passed = lambda probes: probes.join(masks, "block").filter("mask & bits = bits").count()
    assert passed(keys(0, entries)) == entries and passed(keys(entries, entries + 40_000)) < 800


def test_visible_text_keeps_blocks_lists_and_columns(spark):
    html = """<title>no</title><p>One<p>Two <b>bold</b><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>Fig &amp; x<td>12
        </table><div hidden>no</div><p style="display: none">no</p>tail<br>next<script>no</script> 1 < 2 <a href="x>y">link</a><!-- no -->"""
    assert visible_text(html) == ("One\n\nTwo bold\n\n- a\n- b\n  1. c\n\nName     Qty\nFig & x  12\n\ntail\nnext 1 < 2 link")
    for odd in (None, "", "<", "<p", "<a \"'" * 9000, "<div>" * 5000 + "deep", "<table>" * 500 + "deep", "</p>" * 9):
        assert ("deep" in visible_text(odd)) == ("deep" in (odd or ""))
    pages = spark.createDataFrame([(1, html, "x"), (1, None, "x")], "page_id int, html string, text string")
    assert sorted(len(r["text"]) for r in extract_pages(pages, "page_id").collect()) == [0, len(visible_text(html))]


@pytest.mark.parametrize("attributes,shown", [
    ('title="the hidden cost of loans"', True), ('class="menu hidden md:block"', True), ("data-x='style=display:none'", True),
    ("data-style=display:none", True), ("""style="content: 'a;display:none;b'" """, True), ("id=a hidden", False), ("HIDDEN=''", False),
    ("style='color: red; Display : none !important; display: block'", False), ("style=visibility:hidden", False)])
def test_only_attributes_that_hide_an_element_hide_its_text(attributes, shown):
    assert visible_text(f"<div {attributes}>text</div>") == ("text" if shown else "")


@pytest.mark.parametrize("html,text", [
    ("<p>So <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>no</annotation></math>.", "So x= 1 2."),
    ("<svg><title/><defs><text>no</text></defs>no<g><path d='M0'/><text x=1>Rate</text><rect/><text>of <tspan>late</tspan></text></g>"
     "<desc>no</desc></svg> loans", "Rate of late loans"),
    ("Term <select><option>36<option selected>60<option>72</select> months", "Term 60 months"),
    ("<select><option disabled>no<optgroup label=no><option>a</optgroup><option>no</select>", "a"),
    ("<select><option hidden selected>Choose<option>no</select>", "Choose"),
    ("<select multiple><optgroup label=A><option>1<optgroup label=B><option label=2>no</select>", "A\n1\nB\n2")])
def test_formulas_drawings_and_choices_show_their_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "A  b  c\n   d  e\nf  g"),
    ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b  c\nd     e"),
    ("<pre>\na  1<br>b  2\n\n  c<div>d</div>e</pre>f", "a  1\nb  2\n\n  c\nd\ne\n\nf"),
    ("<div style=visibility:hidden>no<b style='visibility: visible'>yes<i>too</i></b>no</div>", "yestoo"),
    ("<table style=visibility:collapse><tr><td>no<td style=visibility:visible>yes</table>", "yes"),
    ("<form>Amount <input value=500> <input placeholder=Purpose><input type=hidden value=no><input type=password value=no>"
     "<input type=submit value='Apply now'><input type=reset></form>", "Amount 500 Purpose Apply now Reset"),
    (f"<table><tr><td>{'x' * 80}<td>1<tr><td>y<td>2</table>", f"{'x' * 80}  1\ny{' ' * 81}2")])
def test_layouts(html, text):
    assert visible_text(html) == text


def test_one_huge_cell_does_not_fill_a_table_with_blanks():
    page = "<table>" + f"<tr><td>{'x' * 9000}<td>1" + "<tr><td>abc<td>2" * 3000 + "</table>"
    assert len(visible_text(page)) < 3 * len(page)


def test_languages_of_held_out_documents(spark, medium, small):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    model = train(documents, "text", "lang")
    held_out = spark.read.parquet(f"{small}/documents.parquet").join(documents.select("text"), "text", "left_anti")
    found = identify_languages(held_out, "doc_id", model=model).join(held_out, "doc_id").select("language", "lang", "kept").collect()
    assert sum(r["language"] == r["lang"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None, "fr-CA", "a.fr"), (2, "Кошка спит на столе, пока идет дождь", None, None), (2, "", "", "x")],
                                "doc_id int, text string, lang string, host string")
    rows = identify_languages(odd, "doc_id", declared="lang", host="host", model=model).collect()
    assert [r["language"] for r in rows if r["doc_id"] == 1] == ["fr"] and sum(r["kept"] for r in rows if r["doc_id"] == 2) <= 1
    assert identify_languages(odd.limit(0), "doc_id", declared="lang", host="host", model=model).count() == 0
    # A text without letters: the address decides.  Long texts are scored in parts, with the same outcome.
    text = documents.filter("lang = 'de' and length(text) > 100").first()["text"]
    odd = spark.createDataFrame([(1, "12", "a.example.fr"), (2, "12", "b.example.de"), (3, text * (2_000_000 // len(text)), ""), (4, text * 9, "")],
                                "doc_id int, text string, host string")
    assert [r["language"] for r in identify_languages(odd, "doc_id", host="host", model=model).orderBy("doc_id").collect()] == ["fr", "de", "de", "de"]


def test_languages_of_pages(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    found = {r["page_id"]: r["language"] for r in page_languages(spark, small).collect()}
    declared = {r["page_id"]: re.search('<html lang="(..)', r["html"] or "") for r in pages.collect()}
    assert found.keys() == declared.keys()
    right = [found[i] == x[1] for i, x in declared.items() if x]
    assert sum(right) >= 0.9 * len(right) > 0
