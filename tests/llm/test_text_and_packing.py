"""Page text, token packing and the whole pipeline on small rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from corpus_text import prose

from listpulse.llm import page_text, token_packing


def page(title: str, body: str) -> str:
    return f"<html><body><div>Site of news</div><div>Log in</div><div>{title}</div><div>{body}</div><div>About us</div></body></html>"


def test_template_lines_go(spark):
    rows = [(i, f"http://h.org/a/{i}", page(f"Story {i}", f"told &amp; {i}")) for i in range(9)]
    rows += [(20, None, None), (None, "http://h.org/a/3", ""), (21, "http://other.org/", page("Alone", "here")), rows[4]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert all(found[i] == f"Story {i} told & {i}" for i in range(9))
    assert found[20] == found[None] == "" and found[21] == "Site of news Log in Alone here About us"
    assert page_text.extract_text(pages).count() == len(rows) and page_text.extract_text(pages.limit(0)).count() == 0


def test_repeated_notices_in_articles_go(spark):
    """The pages are made up for the test."""
    notice = '<div class="hint"><p>Read our guide</p><p>It is free</p></div>'
    quote = "<p>As they say</p>"

    def article(i: int) -> str:
        return f'<article><h1>Story {i}</h1><div class="body"><p>told {i}</p>{quote}<p class="lead">more {i}</p><p>end {i}</p></div>{notice}</article>'

    mirrors = [article(7).replace("end 7", f"end 7{i}") for i in range(2)]
    rows = [(i, f"http://h.org/a/{i}", article(i)) for i in range(4)] + [(10 + i, f"http://m.org/{i}", mirrors[i]) for i in range(2)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story {i} told {i} As they say more {i} end {i}" for i in range(4))
    assert found[10] == "Story 7 told 7 As they say more 7 end 70 Read our guide It is free"


def test_names_that_only_hold_a_furniture_word_keep_their_text():
    article = '<article><h2 id="search">Search</h2><section id="social-history">History</section><p class="ad">Buy</p></article>'
    assert page_text.main_text(article) == "Search History"
    assert page_text.main_text('<div class="layout has-sidebar"><p>Text</p><div class="wide sidebar">Links</div></div>') == "Text"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav>Menu<article><header><h1>Title</h1></header><p>a<b>b</b> c<p>d<br>e</article>after", "Title ab c d e"),
        ("<article><p>x &lt; y&nbsp;&copy; z</p><div class='comments'><p>me too</p></div></article>", "x < y © z"),
        ("<script>var t='</p><p>no';</script><div id='cookie-notice'>ok?</div><p>yes</p><!-- no -->", "yes"),
        ("<p class=ad>buy<p>text<form>name<input></form> end", "text end"),
        ("plain &am text", "plain &am text"),
    ],
)
def test_markup_decides(html, text):
    assert page_text.main_text(html) == text


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    for seed in range(50):
        draw = random.Random(seed)
        a, b = draw.sample(range(20), 12), draw.sample(range(20), 15)
        found = page_text.shared_lines(a, b)
        assert len(found) == length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)


# --- packing ------------------------------------------------------------------

def test_pieces_round_trip_without_gaps(docs_of):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [prose(i, 7 * i) for i in range(60)] + [prose(99, 4000), None, "", "Ünï, ÉTÉ. İx a\tb don't 12.5 <|endoftext|>", "same", "same"]
    path, size = token_packing.vocabulary_path(), 512
    rows = token_packing.pack(docs_of(texts), path, size).collect()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, p, s, len(ids[s : s + size]), zlib.crc32(ids[s : s + size])) for p, s in enumerate(range(0, len(ids), size))]
    assert sorted(tuple(r)[:5] for r in rows) == expected
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= size
    assert len(ends) <= 1.02 * sum(ends.values()) / size + 1
    assert token_packing.pack(docs_of(texts).limit(0), path, size).count() == 0


def test_plan_places_every_document_once():
    histogram = {random.Random(i).randint(1, 100): i % 9 + 1 for i in range(70)} | {100: 5}
    plan = token_packing.packing_plan(histogram, 100)
    assert plan.used == histogram
    assert plan.count <= sum(k * n for k, n in histogram.items()) / 100 * 1.05 + 1


def test_pipeline_stages_take_odd_documents(spark, odd_docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = [name for name, _ in corpus_pipeline.STAGES]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd_docs, str(tmp_path))
        assert result.count() > 0 and stage(spark, odd_docs.limit(0), str(tmp_path)).count() == 0
        assert name == names[-1] or result.dtypes == odd_docs.dtypes
