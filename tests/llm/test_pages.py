import base64
import gzip
import hashlib
import itertools
import zlib

from strata.llm import html_text, warc

# A made-up page with the usual parts around an article.
PAGE = """<html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body><header><h1>Site</h1><a href="/">Home</a></header>
<div class="cookie-notice"><p>We use cookies on this site, please accept all of them now.</p></div>
<main><article><header><h1>The  title</h1></header><p>Less is &lt;more&gt;<br>and&nbsp;more.<div class="ad-slot"><p>Buy now</p></div><p>Short.<ul><li>one</li><li>two</li></ul>
<section id="comments"><article><p>I like this very much, says a reader of this page to all.</p></article></section></article></main>
<aside><p>More stories</p></aside><form><input><label>Name</label></form><script>var a = "</p>";</script><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_the_rest_out():
    assert html_text.main_text(PAGE) == "The title\n\nLess is <more> and more.\n\nShort.\n\none\n\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_pages_without_an_article_tag():
    long = "some words of a long text " * 10
    page = f'<div><a href=1>Home</a> <a href=2>News</a></div><h1>What happened today</h1><p>{long}</p><p>{long}</p><div>Terms</div>'
    assert html_text.main_text(page) == "\n\n".join(["What happened today", long.strip(), long.strip()])


def test_names_of_the_layout_do_not_hide_the_article():
    article = "<article class='post category-legal tag-search'><h1>The title</h1><p>Short.</p><div class='share'>Send it</div></article>"
    comment = "<article><p>I like this very much, says a reader of this page to all.</p></article>"
    for wrapper in ("has-sidebar", "content-sidebar-wrap", "site"):
        page = f"<div id='content'><div class='{wrapper}'>{article}<div class='sidebar'><p>More of it</p></div><div id='comments'>{comment}</div></div></div>"
        assert html_text.main_text(page) == "The title\n\nShort."


def test_every_page_has_a_row(spark, small):
    got = {r.page_id: r for r in html_text.page_texts(spark, small).collect()}
    pages = spark.read.parquet(f"{small}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        text = got[page.page_id].text
        assert got[page.page_id].n_chars == len(text) and text and "<" not in text.replace("<>", "") or "&lt;" in page.html


def response(payload, headers="", http=b"Content-Type: text/html; charset=utf-8\r\nX-A: 1"):
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + payload
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/x/\r\n" + headers.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def test_derivatives_refer_to_their_response():
    payload = b"<html lang=en><title>T</title><body><a href='y'>L\xc3\xa9</a><p>two"
    meta, text = warc.derivatives(response(payload))
    assert (meta["warc_type"], text["warc_type"]) == ("metadata", "conversion") and meta["refers_to"] == text["refers_to"] == "<urn:uuid:1>"
    assert "outlink: http://a.example/x/y" in meta["block"] and "http-x-a: 1" in meta["block"] and "title: T" in meta["block"]
    assert text["block"] == "Lé\ntwo" and text["source_payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    _, headers, body = warc.parse_headers(text["record"])
    assert body[: int(headers["Content-Length"])].decode() == text["block"] and headers["WARC-Block-Digest"] == text["block_digest"]
    assert warc.derivatives(response(payload, "WARC-Payload-Digest: sha1:ABC\r\n"))[0]["source_payload_digest"] == "sha1:ABC"


def test_payloads_are_unpacked():
    page = "<title>T</title><p>Lé</p>".encode()
    packed, kind = gzip.compress(page), b"Content-Type: Text/HTML"
    chunks = b"5;a=b\r\n" + packed[:5] + b"\r\n%X\r\n" % len(packed[5:]) + packed[5:] + b"\r\n0\r\n\r\n"
    for payload, http in (
        (page, b""), (b"%x\r\n" % len(page) + page + b"\r\n0\r\n\r\n", b"\r\ntransfer-encoding: chunked"), (packed, b"\r\nContent-Encoding: gzip"),
        (zlib.compress(page), b"\r\nContent-Encoding: deflate"), (zlib.compress(page)[2:-4], b"\r\nContent-Encoding: deflate"),
        (chunks, b"\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"), (page, b"\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"),
    ):
        meta, text = warc.derivatives(response(payload, http=kind + http))
        assert text["block"] == "Lé" and "title: T\r\n" in meta["block"]


def test_other_records_give_nothing(spark):
    rows = [(1, response(b"<p>a")), (2, None), (3, b""), (4, b"WARC/1.1\r\nWARC-Type: request\r\n\r\n"), (5, response(b"")), (1, response(b"<p>a"))]
    got = warc.build_derivatives(spark.createDataFrame(rows, "block int, record binary"))
    assert got.count() == 6 and got.where("warc_type = 'conversion' and block = 'a'").count() == 2
    assert warc.build_derivatives(spark.createDataFrame([], "record binary")).count() == 0


def test_quotation_marks_in_tags_and_forms_around_the_page():
    article = '<article><p>First one.</p><img alt="5" screen"><p>It&apos;s the second.</p><a title="x>y" href=a>Third</a></article>'
    assert html_text.main_text(article) == "First one.\n\nIt's the second.\n\nThird"
    assert html_text.main_text(f"<form id=page>{article}</form>") == html_text.main_text(article)
    assert html_text.main_text(f"{article}<form>Your name <input></form>") == html_text.main_text(article)


def test_odd_character_sets_do_not_end_the_job():
    for name in ("idna", "undefined", "unicode_escape", "raw_unicode_escape", "punycode", "rot13", "hex", "none", "utf-8"):
        meta, text = warc.derivatives(response("<p>Lé \\x".encode(), http=b"Content-Type: text/html; charset=" + name.encode()))
        assert text["block"] == "Lé \\x"
    assert warc.derivatives(response("<p>Lé".encode("latin-1"), http=b"Content-Type: text/html; charset=ISO-8859-1"))[1]["block"] == "Lé"


def test_short_pages_without_containers():
    page = "<a href=1>Home</a><p><a href=2>All news</a><h1>A short note</h1><p>The bridge is open again.<p>Trams run as before.</p><p><a href=3>Next page</a></p>Terms"
    assert html_text.main_text(page) == "A short note\n\nThe bridge is open again.\n\nTrams run as before."


def test_sections_of_an_article_are_named_after_their_subject():
    page = "<article><p>One.</p><section id='social'><h2>Social life</h2><p>Bees live in groups.</p></section>{}</article>"
    assert html_text.main_text(page.format("")) == "One.\n\nSocial life\n\nBees live in groups."
    for rest in ("<section id=comments><p>So true!</p></section>", "<section class=share id=x><p>Send it.</p></section>"):
        assert html_text.main_text(page.format(rest)) == html_text.main_text(page.format(""))


def test_odd_pages_tables(spark):
    rows = [(1, "<main>a", "own"), (1, "<main>a", "own"), (2, None, "own"), (3, "<main><p>" + "long text. " * 200_000, "own")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    assert sorted((r.page_id, len(r.text)) for r in html_text.extract_main_text(pages).collect()) == [(1, 1), (1, 1), (2, 0), (3, 2_199_999)]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_the_place_decides_where_it_is_known():
    counts, shares = (1, 3, 5, 7, 9, 20, 60), (0.0, 0.5, 1.0)
    for row in itertools.product(counts, shares, (0, 3, 7, 50), (0.0, 1.0), (0, 3, 5, 6, 7, 9, 50), (0.0, 1.0), (0, 1), (0, 1)):
        assert html_text._is_main((*row, html_text.MAIN)) and not html_text._is_main((*row, html_text.ASIDE))
