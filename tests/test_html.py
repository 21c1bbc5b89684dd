"""HTML extraction on pages written for the tests (made up, not fetched)."""

from __future__ import annotations

from vitrine.functions.html import parse_page

# A made-up home page: a script holds tag-like text, list items are left
# open, an attribute is unquoted and one href carries padding and an entity.
HOME = (
    "<!DOCTYPE html><html><head><meta charset=utf-8><title> Accueil </title>"
    "<script>var t = \"<div><ul><li><a href='/x'>x</a></li></ul></div>\";</script></head>"
    "<body><nav><a href=\"/aide\">Aide</a></nav>"
    "<div class=menu><ul><li><span>Outils</span><ul><li><a href=\" /g1 \">G1</a>"
    "<li><a href=/g2?a=1&amp;b=2>G2</a></ul></li></ul></div>"
    "<p>texte<footer><a href=''>vide</a></footer></body></html>"
)

LISTING = (
    "<html><head><title>Liste</title></head><body>"
    "<div class=\"products-no-results hidden\"></div>"
    "<div id=\"fragment-listing\"><script>window.s={\"rawResults\":[]};</script>"
    "<span><script>nested()</script></span><script> second </script></div>"
    "<a data-qa=\"filterLinkCta\" href=\"/s1\">S1</a><a data-qa=\"categoryLinkCta\" href=\"/c1\">C</a>"
    "</body></html>"
)

EMPTY = "<html><body><div class=\"products-no-results\">Aucun produit</div></body></html>"


def test_links_in_document_order_without_script_text():
    page = parse_page(HOME)
    assert page["links"] == ["/aide", "/g1", "/g2?a=1&b=2", ""]
    assert page["title"] == "Accueil"


def test_group_links_follow_child_steps_with_implied_list_ends():
    assert parse_page(HOME)["group_links"] == ["/g1", "/g2?a=1&b=2"]


def test_listing_scripts_are_direct_children_only():
    page = parse_page(LISTING)
    assert page["scripts"] == ['window.s={"rawResults":[]};', " second "]
    assert page["filter_links"] == ["/s1"] and page["category_links"] == ["/c1"]
    assert page["no_results"] is False


def test_no_results_class_must_match_exactly():
    assert parse_page(EMPTY)["no_results"] is True
    assert parse_page(EMPTY)["title"] == ""
    assert parse_page(None) is None


def test_title_and_textarea_content_is_text():
    # Markup made up for the test.
    page = parse_page("<title> a <b>x</b> &amp; y </title><textarea><a href='/no'>x</a></textarea>"
                      "<a href='/yes'>y</a>")
    assert page["title"] == "a <b>x</b> & y"
    assert page["links"] == ["/yes"]


def test_a_start_tag_closes_an_open_link():
    # Markup made up for the test: the first link is never closed.
    page = parse_page("<div><ul><li><ul><li><a href='/x'>X<a href='/y'>Y</ul></li></ul></div>")
    assert page["group_links"] == ["/x", "/y"]
