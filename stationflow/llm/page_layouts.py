"""Made-up labelled pages to learn from: common layouts with random text.

Every text carries whether it belongs to the page's main content.  The layouts
vary how sites name, nest and order their parts, and how much text they hold.
"""

from __future__ import annotations

import random

_MAIN = ("<article>|</article>", "<main>|</main>", "<article class='post'>|</article>", "<div class='content'>|</div>",
         "<div id='main-content'>|</div>", "<div class='entry-content'>|</div>", "<section class='article-body'>|</section>",
         "<main><article>|</article></main>", "<div id='page'><div class='story'>|</div></div>", "<div class='post-body text'>|</div>", "<td>|</td>",
         "<div class='container'><div class='row'><div class='col-md-8'>|</div></div></div>", "<div class='container'><div class='row'><div class='col'>|</div></div></div>",
         "<div class='parser-output'>|</div>", "<div>|</div>", "<div class='column'>|</div>", "<section><div>|</div></section>",
         # Without names, as names that say nothing are new to the model on every site.
         "<div>|</div>", "<div>|</div>", "<div>|</div>", "<div>|</div>", "<div><div>|</div></div>", "<div><div>|</div></div>", "<section>|</section>",
         # Paragraphs that stand right beside menus and notices.
         "|", "|", "|", "|", "|", "|")
_LISTS = ("<nav>|</nav>", "<ul class='menu'>|</ul>", "<div class='navbar'>|</div>", "<div id='navigation'>|</div>", "<nav class='breadcrumb'>|</nav>",
          "<div class='related'>|</div>", "<div class='tags'>|</div>", "<aside class='links'>|</aside>", "<div class='social share'>|</div>")
_ASIDES = ("<div class='ad'>|</div>", "<div class='ads banner'>|</div>", "<div class='advert'>|</div>", "<div class='sponsored promo'>|</div>",
           "<aside>|</aside>", "<aside class='sidebar'>|</aside>", "<div class='sidebar'>|</div>", "<div id='cookie-notice'>|</div>",
           "<div class='notice'>|</div>", "<div class='cookie consent'>|</div>", "<div class='newsletter'>|</div>", "<div class='popup'>|</div>",
           "<form>|</form>", "<form class='search'><label>|</label></form>", "<form><div>|</div></form>", "<div role='alert'>|</div>")
_COMMENTS = ("<div class='comments'>|</div>", "<section id='comments'>|</section>", "<div class='comment-list'>|</div>", "<ol class='commentlist'>|</ol>",
             "<section class='comments'><div class='comment'>|</div></section>", "<div class='reader-comments replies'>|</div>")
_HEADS = ("<header>|</header>", "<div class='header'>|</div>", "<div id='masthead'>|</div>", "<header class='site-header'>|</header>")
_FEET = ("<footer>|</footer>", "<div class='footer'>|</div>", "<div id='footer'>|</div>", "<footer class='site-footer copyright'>|</footer>")


def labelled_page(chance: random.Random) -> tuple[str, list[bool]]:
    """A page, and for each of its texts in order whether it is main content."""
    labels: list[bool] = []

    def text(most: int, content: bool) -> str:
        labels.append(content)
        return " ".join(word() for _ in range(chance.randint(1, most))) + chance.choice("...,  " if content else ".,   ")

    def word() -> str:
        return "".join(chance.choices("abcdefghiklmnoprstuvwz", k=chance.randint(1, 9)))

    def within(frames: tuple[str, ...], fill) -> str:
        before, after = chance.choice(frames).split("|")
        return before + fill() + after

    def title() -> str:
        tag = chance.choice(("h2", "h3", "h4", "div"))
        return f"<{tag}>{text(4, False)}</{tag}>" if chance.random() < 0.3 else ""

    def links() -> str:
        if chance.random() < 0.3:  # in one line, so one text
            line = text(3, False)
            return "".join(f"<a href='/x'>{x}</a> | " for x in line.split())
        one = chance.choice(("<li><a href='/x'>|</a></li>", "<div><a href='/x'>|</a></div>", "<p><a href='#'>|</a></p>")).split("|")
        return title() + "".join(one[0] + text(3, False) + one[1] for _ in range(chance.randint(1, 8)))

    def notes() -> str:
        return title() + ("".join(f"<p>{text(40, False)}</p>" for _ in range(chance.randint(1, 4))) if chance.random() < 0.5 else text(30, False))

    def clutter(share: float) -> str:
        out = ""
        while chance.random() < share:
            out += within(_LISTS, links) if chance.random() < 0.4 else within(_ASIDES, notes)
        return out

    def article() -> str:
        rank = chance.choice("1112")
        head = f"<h{rank}>{text(12, True)}</h{rank}>"
        out = chance.choice((head, head, f"<header>{head}</header>"))
        for _ in range(chance.choice((1, 2, 5, 12, 30))):
            kind = chance.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"))
            before, after = {"li": ("<ul><li>", "</li></ul>"), "td": ("<table><tr><td>", "</td></tr></table>")}.get(kind, (f"<{kind}>", f"</{kind}>"))
            out += before + text(8 if kind == "h2" else chance.choice((2, 20, 90)), True) + after
            if chance.random() < 0.04:
                out += within(_ASIDES, notes)
        return out

    parts = [lambda: clutter(0.5), lambda: within(_MAIN, article), lambda: clutter(0.4)]
    if chance.random() < 0.2:  # the heading stands before what holds the text
        parts.insert(1, lambda: f"<h1>{text(12, True)}</h1>")
    if chance.random() < 0.7:
        parts.insert(0, lambda: within(_HEADS, lambda: text(6, False) if chance.random() < 0.5 else links()))
    if chance.random() < 0.7:
        parts.insert(1, lambda: within(_LISTS, links))
    if chance.random() < 0.6:
        parts.append(lambda: within(_COMMENTS, notes))
    if chance.random() < 0.8:
        parts.append(lambda: within(_FEET, lambda: text(12, False) if chance.random() < 0.6 else notes()))
    body = "".join(part() for part in parts)
    before, after = chance.choice(("<html><body>|</body></html>", "<html><body>|</body></html>", "<body><div class='wrapper'>|</div>", "<body><div>|</div></body>")).split("|")
    return before + body + after, labels
