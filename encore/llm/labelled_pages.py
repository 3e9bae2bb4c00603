"""Labelled web pages to learn from: which blocks of a page are its article.

The pages are made up.  A number in braces stands for so many words, and the attribute ``main``
marks the elements that hold the article.
"""

import math
import re

MAIN = "main"

_MENU = "<ul><li><a>{1}</a><li><a>{1}</a><li><a>{2}</a><li><a>{1}</a></ul>"
_PAGES = [
    # A blog post with the usual elements.
    f"""<header><a>{{3}}</a><p>{{6}}</p></header><nav>{_MENU}</nav>
    <article><h1 main>{{7}}</h1><p main>{{55}}</p><p main>{{4}}</p><h2 main>{{3}}</h2><p main>{{80}}</p><p main>{{1}}</p><p main>{{38}}</p></article>
    <aside><h3>{{2}}</h3><p>{{24}}</p>{_MENU}</aside><footer>{{14}}</footer>""",
    # News: an advert and a newsletter form inside the article, readers' comments after it.
    f"""<nav>{_MENU}</nav><div class="cookie-notice"><p>{{32}}</p><a>{{1}}</a></div>
    <article><header><h1 main>{{11}}</h1></header><p main>{{42}}</p><div class="ad">{{9}}</div><p main>{{61}} <a>{{3}}</a> {{20}}</p>
    <form class="newsletter"><p>{{16}}</p></form><p main>{{12}}</p><ul><li main>{{9}}<li main>{{12}}<li main>{{5}}</ul><p main>{{33}}</p></article>
    <div id="comments"><h3>{{2}}</h3><p>{{48}}</p><p>{{3}}</p><p>{{71}}</p></div><footer><p>{{21}}</p></footer>""",
    # Plain elements without any names: only length and links tell.
    f"""<div><a>{{1}}</a> <a>{{1}}</a> <a>{{2}}</a></div><div><a>{{5}}</a></div><h1 main>{{6}}</h1><div main>{{70}}</div><div main>{{45}} <a>{{2}}</a></div>
    <div main>{{18}}</div><div main>{{52}}</div><div><a>{{4}}</a></div><div><a>{{6}}</a></div><div>{{5}} <a>{{2}}</a></div>""",
    f"""<table><tr><td><a>{{1}}</a><td><a>{{1}}</a><td><a>{{1}}</a></tr></table><h2 main>{{5}}</h2><p main>{{33}}</p><p main>{{90}}</p><p main>{{27}}</p>
    <p main>{{64}}</p><hr><p>{{3}} <a>{{2}}</a></p><p><a>{{3}}</a></p>""",
    "<h1 main>{4}</h1><p main>{25}</p><p main>{60}</p><p main>{31}</p>",
    "<p><a>{2}</a> | <a>{2}</a></p><p main>{48}</p><p main>{22}</p><p main>{75}</p><p>{4}</p>",
    # Bylines, dates and rights in a few words, next to links.
    """<div><a>{1}</a></div><div>{3}</div><div><a>{2}</a> <a>{1}</a></div><h1 main>{8}</h1><div main>{41}</div><div main>{7}</div><div main>{63}</div>
    <div main>{3}</div><div main>{29}</div><div><a>{2}</a></div><div>{4}</div><div><a>{3}</a></div><div>{5}</div>""",
    """<p><a>{1}</a></p><p>{4}</p><p><a>{2}</a></p><p>{2}</p><p><a>{1}</a></p><h2 main>{6}</h2><p main>{50}</p><p main>{36}</p><p main>{5}</p><p main>{21}</p>
    <p><a>{5}</a></p><p>{3}</p><p><a>{1}</a> <a>{1}</a></p><p>{6}</p>""",
    # An encyclopaedia page: many links in the text, a list of further pages below.
    f"""<div id="navigation">{_MENU}</div><div id="content"><h1 main>{{3}}</h1><p main>{{30}} <a>{{6}}</a> {{25}} <a>{{5}}</a></p>
    <h2 main>{{1}}</h2><p main>{{20}} <a>{{4}}</a> {{40}}</p><table><tr main><td>{{2}}<td>{{3}}<tr main><td>{{2}}<td>{{4}}</table><p main>{{55}}</p></div>
    <div class="related"><a>{{3}}</a><a>{{4}}</a></div><div id="footer">{{18}}</div>""",
    # A list of links, and a page to log in: no article at all.
    f"""<nav>{_MENU}</nav><div><h2><a>{{6}}</a></h2><a>{{9}}</a></div><div><h2><a>{{7}}</a></h2><a>{{8}}</a></div><div><h2><a>{{5}}</a></h2></div>
    <footer>{{9}}</footer>""",
    "<div class='header'>{3}</div><div class='login'><p>{12}</p><p>{2}</p><p>{35}</p></div><div class='footer'><a>{2}</a></div>",
    # Links to other stories, and share buttons, between the paragraphs.
    f"""<main><h1 main>{{9}}</h1><div class="share"><a>{{1}}</a><a>{{1}}</a></div><p main>{{37}}</p><p main>{{2}}</p><p><a>{{8}}</a></p><p main>{{58}}</p>
    <ul><li><a>{{6}}</a><li><a>{{7}}</a><li><a>{{5}}</a></ul><p main>{{44}}</p><p main>{{6}}</p></main><aside class="sidebar"><p>{{40}}</p><p>{{52}}</p></aside>""",
    # Short paragraphs and speech, with long notices around them.
    f"""<div class="notice">{{60}}</div><article><h1 main>{{5}}</h1><p main>{{3}}</p><p main>{{2}}</p><p main>{{8}}</p><p main>{{1}}</p><p main>{{5}}</p>
    <blockquote main>{{11}}</blockquote><p main>{{4}}</p></article><footer><p>{{70}}</p></footer>""",
    f"""<nav>{_MENU}</nav><div class="ad">{{8}}</div><article><h1 main>{{8}}</h1><p main>{{8}}</p><p main>{{2}}</p></article><footer>{{10}}</footer>""",
    # Articles of few words with many links, which are still articles.
    f"""<nav>{_MENU}</nav><article><h1 main>{{6}}</h1><p main>{{3}} <a>{{5}}</a> {{2}}</p><p main>{{24}}</p><p main><a>{{2}}</a> {{3}}</p><p main>{{2}}</p>
    <p main>{{9}} <a>{{4}}</a></p><p main>{{31}}</p><p main>{{4}} <a>{{4}}</a></p><p main>{{1}}</p></article>{_MENU}""",
    f"""<main><h1 main>{{4}}</h1><p main>{{2}} <a>{{3}}</a></p><p main>{{19}}</p><p main>{{2}}</p><p main>{{5}} <a>{{6}}</a></p><p main>{{3}}</p>
    <h2 main>{{2}}</h2><p main>{{2}} <a>{{2}}</a></p><p main>{{40}}</p><p main>{{3}}</p><p><a>{{4}}</a></p><p><a>{{5}}</a></p></main>""",
    f"""<nav>{_MENU}</nav><article><h1 main>{{5}}</h1><p main>{{60}}</p><p main>{{48}}</p><p main>{{5}}</p></article>""",
    # A shop: a description with headings, reviews by readers, offers.
    f"""<div class="topbar"><a>{{2}}</a></div><div class="product"><h1 main>{{4}}</h1><p main>{{46}}</p><p main>{{29}}</p></div>
    <div class="reviews"><p>{{39}}</p><p>{{22}}</p></div><div class="promo"><p>{{26}}</p></div>""",
]


def labelled_pages() -> list[str]:
    """Every page as it is, in fewer and in more words, and cut off in its article."""
    cut = [page[:page.rindex("<", 0, page.rindex(f" {MAIN}>"))] for page in _PAGES if f" {MAIN}>" in page]
    return [re.sub(r"\{(\d+)\}", lambda n: " ".join(["word"] * math.ceil(int(n[1]) * scale)), page)
            for page in _PAGES + cut for scale in (0.6, 1, 1.7)]
