"""Page text, web archives, chat formatting and quality rules on small rows that are made up here."""

import base64
import hashlib
import os
import time
from pathlib import Path

from procura.llm.chat import format_chats, read_chats
from procura.llm.html_text import common_lines, main_text, text_lines
from procura.llm.quality import judge_quality
from procura.llm.warc import read_archives, with_payload_bytes, write_archives


def test_article_without_what_is_around_it():
    page = """<head><title>no</title></head><nav>no</nav><div class="ad top">no<p>no</div><!-- no --><article>
      <h1>One &amp; two</h1><p><b>three<br>four<p>five<script>"</p>"</script><div id=comments>no</div></article>no"""
    assert [line for line, inside in text_lines(page) if inside] == ["One & two", "three four", "five"]
    assert text_lines(None) == text_lines("<p> </p>") == [] and text_lines("<p>cut <b") == [("cut <b", False)]


def test_article_keeps_its_header_and_titled_sections():
    page = """<article><header class="entry-header"><h1>Title</h1></header><section id="related-work"><h2 id="search">Search</h2>
      <p class="no-comment">text</p></section><div class="wide share-buttons">no</div><div role="navigation">no</div></article>"""
    assert [line for line, _ in text_lines(page)] == ["Title", "Search", "text"]
    assert text_lines('<section id="related-work"><h2 id="search">Search</h2></section>') == [("Search", False)]
    assert text_lines('<div class="has-sidebar">text<div class="left-sidebar">no</div></div>') == [("text", False)]


def test_wrappers_named_after_a_sidebar_keep_the_article():
    story = "<h1>Title</h1><p>A story that is longer than all that stands around it on this page.</p>"
    expected = ["Title", "A story that is longer than all that stands around it on this page."]
    for before, after in (('<div class="content-sidebar-wrap"><main><article>', "</article></main></div>"), ("<form id=page>", "</form>"),
                          ('<div class="layout sidebar-right">', "</div>"), ('<article><div class="hero-banner">', "</div></article>")):
        page = f'{before}{story}<div class="right-sidebar">Other stories</div>{after}<div class="main-menu">Home</div>'
        assert [line for line, _ in text_lines(page)] == expected, before


def test_comments_and_notices_inside_an_article_go():
    others = ['<li class="comment">', '<div class="user-comments">', '<div id="respond">', '<ul class="menu">', '<div class="notice">',
              '<div class="cookie-consent">', '<div class="banner">', '<div class="popup">', '<section id="comments">',
              '<article class="comment-body comment">']
    for tag in others:
        name = tag[1:].split()[0]
        page = f'<article><p>Text</p>{tag}<p>What a reader said about it, at more length than the story has.</p></{name}><p class="market-share">End</p>'
        assert [line for line, _ in text_lines(page)] == ["Text", "End"], tag


def test_broken_and_deep_markup_takes_linear_time():
    start = time.process_time()
    assert text_lines("<p>x</p>" + "a <b " * 200_000)[0] == ("x", 0)
    assert text_lines("<b title='" * 100_001 + "<p>x</p>")[-1][0].endswith("x")
    assert text_lines("<div>" * 50_000 + "x" + "</p>" * 50_000) == [("x", 0)]
    assert text_lines("<! " * 100_000) == []
    assert common_lines([7] * 20_000, [7] * 20_001) == list(range(20_000))
    assert time.process_time() - start < 20


def test_common_lines_are_a_longest_common_subsequence():
    assert common_lines([1, 2, 3, 4, 1], [2, 9, 4, 1]) == [1, 3, 4]
    assert common_lines([], [1]) == common_lines([1], []) == []


def test_lines_shared_with_the_nearest_page_go(spark):
    frame = "<p>Menu of the site</p><p>{}</p><p>All rights</p>"
    rows = [(1, "http://a.b/x/1", frame.format("first")), (2, "http://a.b/x/2", frame.format("second")),
            (3, "http://c.d/", frame.format("alone")), (4, None, None)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "first", 2: "second", 3: "Menu of the site\n\nalone\n\nAll rights", 4: ""}


def test_near_copies_keep_their_text(spark):
    story = "<p>The first paragraph of a story about a bridge.</p><p>It goes on with how the bridge was built.</p>"
    page = "<div>Home</div>{}<p>Seen {} times</p><div>All rights</div>"
    other = page.format("<p>Another page tells of a harbour and its many ships, and of all who work there.</p>", "many")
    rows = [(n, f"http://a.b/bridge/{n}", page.format(story, n)) for n in range(40)] + [(99, "http://a.b/harbour", other)]
    rows += [(100 + n, f"http://c.d/{n}", page.format(story, n)) for n in range(2)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.text.split("\n\n") for r in main_text(docs).collect()}
    text = ["The first paragraph of a story about a bridge.", "It goes on with how the bridge was built."]
    assert all(found[n] == [*text, f"Seen {n} times"] for n in range(40))
    assert found[99] == ["Another page tells of a harbour and its many ships, and of all who work there.", "Seen many times"]
    assert all(found[100 + n] == ["Home", *text, f"Seen {n} times", "All rights"] for n in range(2))


def test_story_beside_marked_teasers_stays(spark):
    teasers = "<article>Another story</article><article>And one more</article>"
    rows = [(1, "http://a.b/1", f"<div>The story of this page stands in a plain block</div>{teasers}"),
            (2, "http://c.d/1", "<p>3 views</p><article>The story of this page is marked</article>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "The story of this page stands in a plain block\n\nAnother story\n\nAnd one more",
                     2: "The story of this page is marked"}


def test_archives_give_back_payloads(spark, tmp_path):
    pages = [(3, "http://a/ b", "same\r\n\r\nWARC/1.1\r\n"), (1, None, "same\r\n\r\nWARC/1.1\r\n"), (2, "x\r\ny", "é"), (5, "u", None)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    records = read_archives(spark, folder)
    payloads = {r.page_id: r.payload and bytes(r.payload).decode() for r in records.collect()}
    assert payloads.pop(5) in ("", b"") and payloads == {1: pages[0][2], 2: "é", 3: None}
    for r in with_payload_bytes(records).collect():
        raw = next(html or "" for page, _, html in pages if page == r.page_id).encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode() and r.payload_bytes == len(raw)
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 3 else ("response", None))


def test_chats_can_be_read_back(spark):
    text = "<|done|>\\<\\|turn|> <|"  # control strings of the template itself
    rows = [(1, 1, "assistant", text), (1, 0, "user", text), (2, 0, "assistant", None), (2, 0, None, "x"), (3, 0, "user", "q")]
    chats = read_chats(format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r.conv_id: r for r in chats.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", text), ("assistant", text)] and found[1].learnt == text
    assert [tuple(t) for t in found[2].turns] == [("", "x"), ("assistant", "")] and found[2].learnt == ""
    assert {n: r.well_ordered for n, r in found.items()} == {1: True, 2: False, 3: False}


def test_quality_rules(spark):
    prose = "The committee met on Tuesday and agreed that each of its members would read a different report before summer. "
    clean = prose + "Nobody had expected this, but all of them did so, and several wrote long notes about what they had learnt there. " \
        "In autumn they published a short book with the best of these notes, which sold surprisingly well in the whole country."
    rows = [(1, clean), (2, " ".join(w + "*#%$" for w in clean.split())), (3, "so it goes " * 40), (4, "short"), (5, None),
            (6, clean + "\n\nline\nline\n \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = {r.doc_id: r for r in judge_quality(docs, model).collect()}
    assert {n for n, r in found.items() if r.kept} == {1, 6}
    assert found[6].n_dup_lines == 1 and found[3].n_repeat_words == 120 and found[3].base_failed
    assert found[2].n_symbols == 4 * found[2].n_words and not found[2].base_failed
