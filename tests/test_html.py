"""The per-page selector helper on made-up pages with unclosed tags and script text."""

from __future__ import annotations

from eventloom.functions.html import first_texts


def test_first_match_in_document_order_and_text_join():
    # a made-up detail page: unclosed <p>, a closing tag inside a script, entities
    page = ("<html><head><script>var x='</p>';</script></head><body><div class='event-title'>Second</div>"
            "<h1> First  <b>Title</b></h1><div itemprop='description'><p><p>One.</p>\n<p>Two</p> &amp; more</div>"
            "<a class='ics' href='./a.ics'>Add</a><span class='event-category'>Fair</span></body></html>")
    got = first_texts(page, {"title": "h1, .event-title", "description": "[itemprop='description']",
                             "link": "a[href$='.ics']", "category": ".event-category", "none": ".missing",
                             "unset": None})
    assert got == {"title": "Second", "description": "One. Two & more", "link": "Add", "category": "Fair",
                   "none": None, "unset": None}


def test_descendant_and_compound_selectors():
    page = "<div class='a'><span class='x'>in</span></div><span class='x'>out</span><a class='y' href='z.ics'>L</a>"
    assert first_texts(page, {"f": "div .x"})["f"] == "in"
    assert first_texts(page, {"f": "a.y[href*='.ic']"})["f"] == "L"


def test_text_after_a_broken_declaration_is_kept():
    # deliberately broken markup, made up for the test
    for junk in ("<![if-not x]>", "<![oops[ y ]]>", "<![ 9]>", "<!>", "</>", "<!-- --!>"):
        assert first_texts(f"<h1>One</h1>{junk}<h2>Two</h2>", {"a": "h1", "b": "h2"}) == {"a": "One", "b": "Two"}, junk
