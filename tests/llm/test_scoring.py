"""Toxicity, page texts, vector search and the whole pipeline on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pyroframe.llm.main_text import aligned, main_texts, read_page
from pyroframe.llm.toxicity import _words, discounts, expression_ratios, held_out, toxicity
from pyroframe.llm.vector_search import best_scores, nearest, whole_vectors

from .rows import COLUMNS, documents, odd_rows, sentence, story


def test_toxic_words_are_learnt(spark):
    rows = [(k, f"{story(k, 3)} {'you grumbleface ' if k % 4 == 0 else ''}{story(k + 500, 2)}", "en", "a", 1) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(300, None), (None, 1)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r for r in toxicity(documents(spark, rows), labels).collect()}
    assert all(found[k]["predicted"] == (k % 4 == 0) for k in range(300, 400))
    odd = toxicity(documents(spark), labels).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity(documents(spark, []), labels).count() == 0
    assert all(r["score"] < 0.5 for r in toxicity(documents(spark), labels.limit(0)).collect())


def test_expressions_have_kneser_ney_ratios(spark):
    draw = np.random.default_rng(5)
    names = [f"w{k}" for k in range(60)]
    texts = [" ".join(draw.choice(names, 12, p=(odds := 1 / np.arange(1, 61)) / odds.sum())) + (" slur" if k in (3, 8) else "") for k in range(90)]
    labels = {k: int(k % 5 == 3) for k in range(60)}  # the slur stands twice, in toxic texts
    found = expression_ratios(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string"), spark.createDataFrame(list(labels.items()), "id bigint, toxic int"))

    documents = Counter(w for t in texts for w in set(t.split()))
    whole, kinds = sum(math.log2(1 + n) for n in documents.values()), {}
    for kind in (1, 0):
        taught = [texts[k].split() for k, label in labels.items() if label == kind]
        single, pairs = Counter(w for t in taught for w in t), Counter(p for t in taught for p in zip(["", *t], t))

        def spent(counts, cut):
            return {x: cut[min(n, 3) - 1] for x, n in counts.items()}

        cuts = [spent(counts, discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])) for counts in (single, pairs)]
        alone = {w: (single[w] - cuts[0].get(w, 0) + sum(cuts[0].values()) * math.log2(1 + documents[w]) / whole) / single.total() for w in documents}
        context, freed = Counter(), Counter()
        for (a, w), n in pairs.items():
            context[a] += n
            freed[a] += cuts[1][a, w]
        kinds[kind] = (alone, lambda a, w, p=pairs, c=cuts[1], n=context, f=freed, q=alone: (p[a, w] - c.get((a, w), 0) + f[a] * q[w]) / n[a] if n[a] else q[w])
    known = {p for k in labels for t in [texts[k].split()] for p in zip(["", *t], t)}
    number = {w: int(_words([w]).hashes.view(np.int64)[0]) for w in documents} | {"": 1}
    expected = {(0, number[w]): math.log(kinds[1][0][w] / kinds[0][0][w]) for _, w in known}
    expected |= {(number[a], number[w]): math.log(kinds[1][1](a, w) / kinds[0][1](a, w)) for a, w in known}
    got = {(r["previous"], r["word"]): r["ratio"] for r in found.collect()}
    assert got == pytest.approx(expected) and got[0, number["slur"]] > 1


def test_discounts_depend_on_the_count():
    assert discounts([100, 40, 20, 10]) == pytest.approx(tuple(k - (k + 1) * share * 100 / 180 for k, share in ((1, 0.4), (2, 0.5), (3, 0.5))))
    assert discounts([5, 0, 1, 1]) == (0.75, 0.75, 0.75)


def test_held_out_share(spark):
    assert 200 < spark.range(1000).select(held_out("id").alias("h")).where("h").count() < 300


PAGE = """<html><head><title>T</title></head><body class=home><div class="top">Our site</div><ul><li><a href=x>Menu {k}</a></ul>
<div id="story"><h2>Head &amp; {k}</h2><p>One <b>bold</b>{k}<br>line<p>Two &lt;{k}&gt; {text}<div class="comments">Reader {k}</div><form>Name</form></div>
<div class="bottom">Made by us</div><script>if (a < b) "</div>"</script></body></html>"""


def test_main_text_is_what_varies(spark):
    rows = [(k, f"http://Site.example/{k}", PAGE.format(k=k, text=sentence(k))) for k in range(5)]
    rows += [(10, None, None), (11, "http://alone.example/", "<p>Just  this\n<p>&nbsp;and this"), (12, "http://alone2.example/", ""), (13, "x", "<article><h1>A</h1>" + "<p>b" * 20000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as host", "2 as slots", "3 as reference")
    found = {r["page_id"]: r["text"] for r in main_texts(pages).collect()}
    for k in range(5):
        assert found[k] == f"Head & {k}\n\nOne bold{k} line\n\nTwo <{k}> {sentence(k)}"
    assert (found[10], found[11], found[12]) == ("", "Just this\n\nand this", "") and found[13] == "A" + "\n\nb" * 20000
    assert main_texts(pages.limit(0)).count() == 0


def texts_of_pages(spark, sources):
    """The main texts of a single host's pages."""
    pages = spark.createDataFrame([(k, f"http://site.example/{k}", source) for k, source in enumerate(sources)], "page_id bigint, url string, html string")
    return [r["text"] for r in main_texts(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize("frame", [
    '<body class="no-sidebar"><div>{}</div>', '<body><article class="post social-issues">{}</article>', "<form><body><div>{}</div></form>",
    '<body><form id="aspnetForm"><nav>Menu</nav><div>{}</div></form>', '<body><div class="social">{}</div>'])
def test_names_of_wrappers_do_not_hide_the_text(spark, frame):
    assert texts_of_pages(spark, [frame.format(story(k, 2)) for k in range(3)]) == [story(k, 2) for k in range(3)]


def test_all_parts_that_vary_are_main_text(spark):
    page = "<body><div>Our site</div><article><h1>Head {k}</h1><p>Lead {k}<div class=body>{text}</div><section>{more}</section><div>All rights</div></article><div class=ad>Buy {k}</div>"
    sources = [page.format(k=k, text=story(k, 9) if k else "Short", more=story(k + 50, 1 if k else 9)) for k in range(12)]
    found = texts_of_pages(spark, [*sources, "<body><div>Our site</div><div class=extra>Another kind</div>"])
    for k in range(12):
        assert found[k].split("\n\n") == [f"Head {k}", f"Lead {k}", story(k, 9) if k else "Short", story(k + 50, 1 if k else 9)]
    assert found[12] == "Another kind"


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "ad-slot", "cookie-banner", "related-posts", "site-footer", "adverts"])
def test_parts_inside_the_article_are_aside_by_any_word_of_their_name(spark, name):
    page = '<body><article><h1>Head {k}</h1><div class="text">{text}</div><div class="{name}">Other {k} things</div></article>'
    assert texts_of_pages(spark, [page.format(k=k, text=story(k, 5), name=name) for k in range(4)]) == [f"Head {k}\n\n{story(k, 5)}" for k in range(4)]


def test_broken_attributes_leave_no_markup(spark):
    page = """<body><article><p class="a"">One {k}</p><p title=it's>Two {k}</p><p title='a > b'>Three {k}</p><p data-x="1"y='2'>Four {k}</p><a href=x"y>Five</a></article>"""
    assert texts_of_pages(spark, [page.format(k=k) for k in range(3)]) == [f"One {k}\n\nTwo {k}\n\nThree {k}\n\nFour {k}\n\nFive" for k in range(3)]


def test_deep_and_wide_pages(spark):
    deep = ["<div>" * depth + f"text {depth}" for depth in (1400, 1500)]
    assert texts_of_pages(spark, deep) == ["text 1400", "text 1500"]
    wide = "<body><article>" + "".join(f'<div class="{"abcdefgh"[k % 8]}">part {k}</div>' for k in range(6000))
    assert texts_of_pages(spark, [wide, wide.replace("part", "other")])[0].count("\n\n") == 5999
    for source in ("<a" * 300_000, "<a b=" * 100_000, "<a b='" * 100_000, "<" * 300_000, "<a href=\"x" * 50_000):
        read_page(source)


def test_frames_align_around_additions():
    plain, more = read_page("<body><nav>a</nav><main>b</main><footer>c</footer>").frame(), read_page("<body><nav>a</nav><div>new</div><main>b</main><footer>c</footer>").frame()
    assert aligned(more, plain) == {0: 0, 1: 1, 2: 2, 4: 3, 5: 4}


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (700, 6))
    rows = [(int(i), [float(x) / 4 for x in v]) for i, v in enumerate(vectors)] + [(800, None), (801, [1.0, None]), (802, [float("nan")]), (803, [float("inf")]), (0, [float(x) / 4 for x in vectors[0]])]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as id", "2 as vector"), "vec_id", "embedding")
    found = {}
    for r in nearest(table.where("id % 50 = 0"), table).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = vectors * 64
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert found[q] == {k + 1: (i, scores[i]) for k, i in enumerate(best)}
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    assert nearest(table.where("id = 0"), table.where("id < 3")).count() == 2


def test_blocks_below_the_bound_are_left_out():
    vectors = np.vstack([np.full((256, 2), 9), np.full((256, 2), -9)])
    query, vector, score = best_scores(np.array([1000]), np.array([[1, 1]]), np.arange(512), vectors, 3)
    assert set(score) == {18} and vector.max() < 256


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(1000 + k, f"{story(k + 40, 3)} you grumbleface {story(k + 90, 2)}", "en", "a", 1) for k in range(40)]
    plain = [(2000 + k, story(k + 200, 5), "en", "b", 1) for k in range(120)]
    spark.createDataFrame([*odd_rows(), *toxic, *plain], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], r in toxic) for r in [*toxic, *plain]], "doc_id bigint, toxic boolean").selectExpr("doc_id", "1 quality", "cast(toxic as int) toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns
    left = {r["doc_id"] for r in docs.collect()}
    assert {2000 + k for k in range(120)} <= left and not any(1000 + k in left for k in range(40)) and 6 not in left
    packed = corpus_pipeline.run(spark, corpus)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == left
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), corpus).count() == 0


def test_pipeline_drops_copies_from_80_percent_on(spark, corpus):
    words = story(700, 20).split()
    rows = [(1, " ".join(words), "en", "a", 1), (2, " ".join(["other"] * 36 + words[36:]), "en", "a", 1), (3, " ".join(words[:-60] + ["more"] * 60), "en", "a", 1)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), corpus)
    assert {r["doc_id"] for r in left.collect()} == {1, 3}
