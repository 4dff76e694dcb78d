"""Made-up web pages with known main text, to train the main-text extractor.

The pages are put together by rule from common page parts: an article in one of
several kinds of markup, and menus, headers, footers, sidebars, notices,
adverts, forms and reader comments around and inside it. Their sentences are
random words; only markup and proportions matter.
"""

from __future__ import annotations

import random

PAGES = 240

_WORDS = ("the of and a to in is was for on with as by at from that it are this be river market council morning "
          "report small house number people water city year open first paper light road story found music").split()

#: Markup around an article; {} is its text.
_ARTICLES = [
    "<article>{}</article>", "<article class='post'>{}</article>", "<main><article>{}</article></main>",
    "<main>{}</main>", "<div id='content'>{}</div>", "<div class='article-body'>{}</div>", "<div class='post-content'>{}</div>",
    "<div class='entry'><div class='text'>{}</div></div>", "<table><tr><td class='main'>{}</td></tr></table>", "<div>{}</div>",
    "<section class='story'>{}</section>", "{}",
]
#: Parts before the article; {0} is a few words, {1} a sentence.
_BEFORE = [
    "<header><div class='logo'>{0}</div><p>{1}</p></header>", "<div class='header' id='header'>{1}</div>",
    "<nav><ul><li><a href='/'>{0}</a></li><li><a href='/a'>{0}</a></li><li><a href='/b'>{0}</a></li></ul></nav>",
    "<ul class='menu'><li><a href='/'>{0}</a></li><li><a href='/a'>{0}</a></li></ul>",
    "<div class='ad'>{1}</div>", "<div class='advert banner'>{1} {1}</div>", "<div class='cookie-notice'>{1} <button>{0}</button></div>",
    "<div class='notice' role='alert'>{1}</div>", "<form class='search'><label>{0}</label><input name='q'><button>{0}</button></form>",
    "<div class='breadcrumb'><a href='/'>{0}</a> / <a href='/a'>{0}</a></div>",
]
#: Parts that interrupt an article.
_INSIDE = [
    "<div class='ad'>{1}</div>", "<aside class='related'><h4>{0}</h4><a href='/c'>{1}</a></aside>", "<aside>{1}</aside>",
    "<div class='share social'><a href='#'>{0}</a> <a href='#'>{0}</a></div>", "<form class='newsletter'><p>{1}</p><button>{0}</button></form>",
    "<div class='advertisement sponsored'><p>{1}</p></div>", "<nav class='toc'><a href='#a'>{0}</a></nav>", "<p hidden>{1}</p>",
    "<footer>{1}</footer>",
]
#: Parts after the article, and at its end.
_AFTER = [
    "<section class='comments' id='comments'><h3>{0}</h3><div class='comment'><p>{1} {1}</p></div><div class='comment'><p>{1}</p></div></section>",
    "<ol class='comment-list'><li><p>{1} {1} {1}</p></li><li><p>{1}</p></li></ol>", "<div class='comment'><b>{0}</b><p>{1} {1}</p></div>",
    "<aside class='sidebar'><h3>{0}</h3><p>{1}</p></aside>", "<div class='sidebar' id='sidebar'><ul><li><a href='/d'>{1}</a></li></ul></div>",
    "<footer>&copy; {0} &middot; {1}</footer>", "<div class='footer' id='footer'><p>{1}</p></div>", "<footer><p>{1}</p><a href='/i'>{0}</a></footer>",
    "<form action='/s'><p>{1}</p><textarea></textarea><button>{0}</button></form>", "<div class='related-links'><a href='/e'>{1}</a></div>",
]


def labelled_pages() -> list[tuple[str, set[str]]]:
    """HTML of each page, with the texts of the blocks that make up its article."""
    draw = random.Random(11)

    def words(least: int, most: int) -> str:
        return " ".join(draw.choice(_WORDS) for _ in range(draw.randint(least, most))).capitalize()

    def parts(kinds: list[str], most: int) -> str:
        return "".join(kind.format(words(1, 3), words(4, 18) + ".") for kind in draw.sample(kinds, draw.randint(0, most)))

    pages = []
    for number in range(PAGES):
        title = words(4, 9) + f" {number}"
        main, blocks = {title}, [f"<h1>{title}</h1>"]
        for at in range(draw.randint(1, 9)):
            tag = draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "div", "pre"])
            text = f"{number}-{at} " + " ".join(words(1, 30) + "." for _ in range(draw.randint(1, 5) if tag == "p" else 1))
            main.add(text)
            blocks.append({"li": f"<ul><li>{text}</li></ul>"}.get(tag, f"<{tag}>{text}</{tag}>"))
            if draw.random() < 0.12:
                blocks.append(parts(_INSIDE, 1))
        if draw.random() < 0.3:
            blocks.append(parts(_AFTER[:5], 1))
        article = draw.choice(_ARTICLES).format("".join(blocks))
        pages.append((f"<html><head><title>{title}</title></head><body>{parts(_BEFORE, 5)}{article}{parts(_AFTER, 5)}</body></html>", main))
    return pages
