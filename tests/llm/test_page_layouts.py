"""Main text of hand-written pages as sites build them; none comes from the layouts that the model learns from.  All text is made up."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pytest

from stationflow.llm import html_text

TEXTS = (
    "New bridge planned",
    "The council met on Tuesday evening to discuss the new bridge, which will cross the river north of the old mill.",
    "Work is expected to begin in spring and should take about two years, according to the engineer in charge.",
    "Residents asked how traffic would be led around the site. The mayor promised a map within the month.",
    "Several shops fear for their customers. They were told that access would stay open at all times.",
)
HEAD = f"<h1>{TEXTS[0]}</h1>"
BODY = "".join(f"<p>{x}</p>" for x in TEXTS[1:])
NAV = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact</a></li></ul></nav>"
SIDE = "<div class='sidebar'><h3>Popular</h3><ul><li><a href='/1'>Ten tips</a></li><li><a href='/2'>Best of May</a></li></ul></div>"
FOOT = "<footer><p>Copyright 2024 The Daily. All rights reserved.</p></footer>"
PAGES = {
    "paragraphs in the body": f"<html><body>{NAV}{HEAD}{BODY}{FOOT}</body></html>",
    "grid": f"<body>{NAV}<div class='container'><div class='row'><div class='col-md-8'>{HEAD}{BODY}</div><div class='col-md-4'>{SIDE}</div></div></div>{FOOT}</body>",
    "wiki": f"<body><div id='mw-navigation'>{NAV}</div><div id='content'>{HEAD}<div id='bodyContent'><div class='mw-parser-output'>{BODY}</div></div></div>{FOOT}</body>",
    "one element": f"<body><div><ul class='menu'><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul>{HEAD}{BODY}"
                   "<div class='cookie-notice'>We use cookies. <a href='#'>Accept</a></div></div></body>",
    "article": f"<body><header><a href='/'>The Daily</a></header>{NAV}<main><article>{HEAD}{BODY}<button>Subscribe now</button></article></main><aside>{SIDE}</aside>{FOOT}</body>",
    "table": f"<body><table><tr><td>{NAV}</td><td>{HEAD}{BODY}</td></tr></table>{FOOT}</body>",
    "blog": f"<body><div id='wrapper'><div id='header'><a href='/'>My blog</a></div><div class='post hentry'><h2>{TEXTS[0]}</h2><div class='entry'>{BODY}</div></div>"
            f"<div id='comments'><p>Great post, thanks for writing this up!</p></div><div id='sidebar'>{SIDE}</div></div></body>",
    "section": f"<body>{NAV}<section><div class='inner'>{HEAD}{BODY}</div></section><section class='newsletter'><form><p>Get our newsletter every week.</p><input></form></section>{FOOT}</body>",
    "site areas": f"<body class='single-post'><div class='site'><header class='site-header'><p class='site-title'>The Daily</p>{NAV}</header><div class='site-content'>"
                  f"<div class='content-area'><div class='site-main'>{HEAD}<div class='entry-content'>{BODY}</div></div></div></div>{FOOT}</div></body>",
    "heading apart": f"<body><header>{NAV}</header>{HEAD}<div class='text'>{BODY}</div>{SIDE}{FOOT}</body>",
}


@functools.cache
def _model():
    return html_text.layout_model()


@pytest.mark.parametrize("layout", PAGES)
def test_main_text_of_common_layouts(layout):
    assert html_text.main_texts([PAGES[layout]], _model())[0].split("\n") == list(TEXTS)


def test_tree_marginals_match_enumeration():
    tree = html_text.parse("<div><p>One two.</p><ul><li>Three</li></ul></div>")
    grown, chance = html_text.forest([tree]), np.random.default_rng(1)
    weights, bonds = chance.normal(size=1 << html_text.FEATURE_BITS), chance.normal(size=(2, 2, 2))
    own, total, ones = np.bincount(grown.node, weights[grown.feature], len(tree.parent)), 0.0, np.zeros(len(tree.parent))
    for state in itertools.product((0, 1), repeat=len(tree.parent)):
        score = np.exp(sum(own * state) + sum(bonds[grown.kind[k], state[p], state[k]] for k, p in enumerate(tree.parent) if p >= 0))
        total, ones = total + score, ones + score * np.array(state)
    assert np.allclose(html_text.node_marginals(grown, weights, bonds)[0], ones / total)
