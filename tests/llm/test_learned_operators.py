"""Learned operators by held-out accuracy on made-up texts and pages."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import made_up_texts
from weekcast.llm import html_extraction
from weekcast.llm.html_blocks import leaf_blocks
from weekcast.llm.html_extraction import extract_text, sample_pages, train_labeller
from weekcast.llm.toxicity import THRESHOLD, score_texts, train, train_on_labels

#: Made-up insults; the test varies them with other endings and inserted marks.
INSULTS = ["grobluk", "snarvit", "plodwig"]


def insulting(text: str, dice: random.Random) -> str:
    words = text.split()
    for _ in range(3):
        word = dice.choice(INSULTS) + dice.choice(["", "s", "er", "ish"])
        word = dice.choice([word, word.upper(), "-".join(word), word[:3] + "x" + word[3:]])
        words.insert(dice.randrange(len(words) + 1), word)
    return " ".join(words)


def labelled(seed: int, count: int) -> list[tuple[bytes, int]]:
    dice = random.Random(seed)
    return [((insulting(t, dice) if i % 2 else t).encode(), i % 2)
            for i, t in enumerate(made_up_texts(seed, count))]


def test_toxicity_on_held_out_texts(spark):
    model = train(labelled(1, 200))
    rows = [(t.decode(), y) for t, y in labelled(2, 200)]
    docs = spark.createDataFrame([*rows, (None, -1), ("", -1)], "text string, score long")
    held_out = docs.withColumnRenamed("score", "label")
    got = [(r.label, r.score) for r in score_texts(held_out, model).collect()]
    right = sum((s >= THRESHOLD) == (y == 1) for y, s in got if y >= 0)
    assert right >= 190 and all(0 <= s < 0.5 for y, s in got if y < 0)
    assert "score" in score_texts(docs, model).columns


def test_insults_in_very_long_words(spark):
    """Behind more letters than a word has, and between marks."""
    model = train(labelled(1, 200))
    calm = "".join(random.Random(4).choices("abcdefgh", k=90))
    texts = [calm + "grobluk" + calm, "/".join([calm[:30], "snarvit", calm, "plodwig"]), calm * 2, calm * 300]
    rows = spark.createDataFrame([(i, f"{t} {t[::-1]}") for i, t in enumerate(texts)], "doc_id long, text string")
    scores = [r.score for r in score_texts(rows, model).orderBy("doc_id").collect()]
    assert min(scores[:2]) >= THRESHOLD > max(scores[2:])


def test_pipeline_keeps_columns_of_any_name(spark, data_dir):
    """Names that the operators use themselves come through unchanged."""
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = ["_bytes", "score", "n_words", "spans", "others", "kept", "a.b"]
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.col("doc_id") + i)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert rows and all(r[n] == r["doc_id"] + i for r in rows for i, n in enumerate(names)), name


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_texts(docs, train_on_labels(docs, labels)).first().score < 0.01


def page(texts: list[str]) -> str:
    """A made-up page with clutter around its article."""
    body = "".join(f"<p>{t} &amp; <b>more</b>\n text</p>" for t in texts[1:])
    return (f"<html><head><title>t</title><script>if (a<b) c('</p>')</script></head><body>"
            f"<nav><ul><li><a href='/'>home</a></li></ul></nav><div class=ad>{texts[0]}</div>"
            f"<article><h1>{texts[0]}</h1>{body}<form>subscribe</form></article>"
            f"<section class='comments'><p>{texts[1]}</p></section><footer>&copy; me</footer>")


def test_pages_the_labeller_has_not_seen(spark):
    dice = random.Random(3)
    texts = made_up_texts(4, 300)
    labeller = train_labeller([page(dice.sample(texts, dice.randrange(3, 8))) for _ in range(80)])
    new = [dice.sample(texts, 5) for _ in range(20)]
    rows = [(i, page(t), "clash") for i, t in enumerate(new)] + [(98, None, ""), (99, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages, labeller).collect()}
    assert got[98] == got[99] == ""
    for i, t in enumerate(new):
        assert got[i] == "\n".join([t[0], *(f"{x} & more text" for x in t[1:])])


def test_blocks_of_broken_markup():
    blocks = leaf_blocks("a<p>b<br>c<p>d</div><!-- x --><td title='>'>e &lt;i&gt; < 3<script>never closed")
    assert [b.text for b in blocks] == ["a", "b c", "d", "e <i> < 3"]


@pytest.mark.parametrize("bad", ["<div>x", "<a ", '<a "', "</x>", "<!x ", "<div><p>a</span>"])
def test_a_megabyte_of_broken_markup(bad):
    """Parsing time grows with the page's length, not with its square."""
    start = time.process_time()
    leaf_blocks(bad * (1_000_000 // len(bad)))
    assert time.process_time() - start < 20


def test_quotes_that_never_end():
    assert [b.text for b in leaf_blocks("""<p>a<p title="x>b</p><p class='y'>c > d<i """)] == ["a", "b", "c > d<i"]


def test_pages_that_name_no_article(spark):
    """All six pages of this made-up table lack article markup."""
    texts = made_up_texts(5, 12)
    html = [f"<nav>home</nav><div><p>{a}</p><p>{b}</p></div><footer>me</footer>" for a, b in zip(texts, texts[6:])]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    labeller = train_labeller(sample_pages(pages))
    got = {r.page_id: r.text for r in extract_text(pages, labeller).collect()}
    assert got == {i: f"{a}\n{b}" for i, (a, b) in enumerate(zip(texts, texts[6:]))}
    assert extract_text(pages.limit(0), train_labeller([])).count() == 0


def test_page_texts_of_a_table(spark, data_dir):
    rows = html_extraction.page_texts(spark, f"{data_dir}/sf0.001").collect()
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    assert sorted(r.page_id for r in rows) == sorted(r.page_id for r in pages.select("page_id").collect())
    assert all(r.n_chars == len(r.text) for r in rows) and sum(r.n_chars > 0 for r in rows) > len(rows) / 2


def test_pipeline_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    before = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert 0 < result.count() < before.count()
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, before, root).columns == before.columns
