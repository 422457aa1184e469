"""Main texts of pages and verdicts on URLs. All pages and URLs are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from climaframe.llm import html_extraction, url_filter

SCHEMA = "page_id long, url string, html string"


def extract(spark, pages: list[str | None], host: str = "h.example") -> list[str]:
    rows = [(k, f"http://{host}/{k}", html) for k, html in enumerate(pages)]
    return [r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_repeated_text_inside_articles_belongs_to_the_template(spark):
    page = "<body><article><h1>Title {k}</h1><p>Read us every day!</p><p>Text {k}</p>{more}</article></body>"
    # A passage on some pages only is content, however often it occurs.
    pages = [page.format(k=k, more="<p>A passage that many share</p>" if k % 3 else "") for k in range(12)]
    assert extract(spark, pages) == [f"Title {k}\nText {k}" + ("\nA passage that many share" if k % 3 else "") for k in range(12)]


def test_each_page_type_has_its_template(spark):
    kinds = ["news", "shop", "help", "jobs"]
    page = "<body><p>One site</p><div class='{kind}'><p>All about {kind}</p><p>Text {k} of a page</p></div></body>"
    pages = [page.format(kind=kinds[k % 4], k=k) for k in range(32)]
    assert extract(spark, pages) == [f"Text {k} of a page" for k in range(32)]


def test_copies_are_kept(spark):
    assert extract(spark, ["<article><p>One</p><p>Two</p></article>"] * 20) == ["One\nTwo"] * 20
    page = "<body class='{k}'><article><p>One</p><p>Two</p></article><p>{word}</p>"
    assert extract(spark, [page.format(k=k, word="x" * k) for k in range(20)]) == ["One\nTwo"] * 20


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><body><article><p>No end of head</article>", "No end of head"),
    ("<head><title>T</title><p>Neither head nor body", "Neither head nor body"),
    ("<article><svg><path d='x'/><text>drawn</text><p>After a drawing</p></article>", "After a drawing"),
    ("<article><p>See <a class='social'>our page</a> now<script>x</script>, please</p><a class='social'>Share</a></article>",
     "See our page now, please"),
    ("<article><p>Text <span class='ad'>Buy!</span>goes on</p><span class='ad'>Buy!</span></article>", "Text goes on"),
    ("<body class='has-sidebar'><main id='content'><p>Within</p></main><div class='sidebar'>Side</div>", "Within"),
    ("<article>" + "<div>x" * 60_000, "\n".join("x" * 60_000)),
    ("<div>" * 60_000 + "<article>deep</article>" + "</div>" * 60_000 + "<nav>menu</nav>", "deep"),
    ("<article><p>" + "long text " * 200_000 + "</article>", ("long text " * 200_000).strip()),
])
def test_odd_markup(html, text):
    paths, texts = zip(*html_extraction.Blocks(html).found)
    assert html_extraction.main_text(paths, texts, [0] * len(texts), set()) == text


def brute_template(pages: list[str]) -> set[tuple[str, str]]:
    """Texts, with their paths, of the classes that hold an element, from whole occurrence vectors."""
    texts, elements = defaultdict(dict), defaultdict(dict)
    for k, html in enumerate(dict.fromkeys(pages)):
        found = html_extraction.Blocks(html).found
        for block, times in Counter(found).items():
            texts[block][k] = times
        for path, times in html_extraction.elements([path for path, _ in found]).items():
            elements[path][k] = times
    return {block for block, vector in texts.items() if len(vector) > 10 and vector in elements.values()}


def test_templates_equal_whole_vectors(spark):
    rng = random.Random(3)
    parts = ["<p>Same</p>", "<div class='a'>In a</div>", "<ul><li>{r}</ul>", "<p>{r}</p>", "<div class='b'><p>In b<p>{r}</div>", "<h2>Twice</h2>"]
    pages = ["<body>" + "".join(p.format(r=rng.random()) for p in parts if rng.random() < 0.7) for _ in range(60)]
    pages += pages[:9]
    rows = [(k, "http://h.example/", html) for k, html in enumerate(pages)]
    found = html_extraction.templates(html_extraction.page_blocks(spark.createDataFrame(rows, SCHEMA))).first().template
    blocks = {block for html in pages for block in html_extraction.Blocks(html).found}
    marks = {block: int(html_extraction._hashes(["\n\n".join(block)])[0]) for block in blocks}
    want = brute_template(pages)
    assert {block for block in blocks if marks[block] in set(found)} == want and len(want) >= 2


def test_empty_and_odd_tables(spark):
    assert extract(spark, [None, "", "plain < text &amp; more"]) == ["", "", "plain < text & more"]
    rows = spark.createDataFrame([(1, None, "<p>x", 7), (None, "u", None, 7), (1, None, "<p>x", 7)], SCHEMA + ", host int")
    got = html_extraction.main_texts(rows)
    assert sorted(r.text for r in got.collect()) == ["", "x", "x"] and got.columns == ["page_id", "url", "text"]
    assert html_extraction.main_texts(rows.filter("page_id = 5")).count() == 0
    assert url_filter.judge(rows.filter("page_id = 5"), [("net", "/", "block")]).count() == 0


def test_model_finds_patterns_on_partly_blocked_suffixes(spark):
    rng = random.Random(8)
    noisy = lambda folder: (f"http://w{rng.randrange(10**6)}.shop.example/{folder}/{rng.randrange(10**12)}"
                            f"?a={rng.randrange(10**6)}&b={rng.randrange(10**6)}&c={rng.randrange(10**6)}")
    plain = lambda folder: f"http://www.shop.example/{folder}/{rng.choice(['tea', 'bread', 'apples', 'rice'])}-{rng.choice('abcdef')}"
    urls = [noisy("ads") for _ in range(400)] + [plain("blog") for _ in range(100)]
    urls += [noisy("new") for _ in range(60)] + [plain("new") for _ in range(300)]
    rules = [("shop.example", "/ads/", "block"), ("shop.example", "/blog/", "allow")]
    got = {r.page_id: (r.rule, r.verdict) for r in
           url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    undecided = Counter((k < 560, *got[k]) for k in range(500, 860))
    assert undecided[True, None, "block"] >= 57 and undecided[False, None, "allow"] == 300, undecided
    assert {got[k][1] for k in range(400)} == {"block"} and {got[k][1] for k in range(400, 500)} == {"allow"}
