"""Extract the main text of web pages with a linear-chain conditional random field.

The leaf blocks of a page form a chain; each is article text or not.  Features are
the tags and names of a block's ancestors and the shape of its text.  The field is
trained on labelled pages, which this module composes from common page parts, and
decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.html_blocks import Block, leaf_blocks

# Wrappers of page parts for the labelled pages: parts around an article, and ways
# to mark the article itself.  {} takes the part's content.
MENUS = ['<nav>{}</nav>', '<div class="menu">{}</div>', '<ul class="navigation">{}</ul>', '<div id="nav">{}</div>',
         '<div class="breadcrumb">{}</div>', '<div role="navigation">{}</div>', '<div class="navbar">{}</div>', '<div class="toc">{}</div>']
HEADERS = ['<header>{}</header>', '<div id="header">{}</div>', '<div class="site-header">{}</div>', '<div class="masthead">{}</div>',
           '<div role="banner">{}</div>', '<div class="topbar">{}</div>']
FOOTERS = ['<footer>{}</footer>', '<div id="footer">{}</div>', '<div class="site-footer">{}</div>', '<div class="copyright">{}</div>',
           '<div role="contentinfo">{}</div>']
ASIDES = ['<aside>{}</aside>', '<div class="sidebar">{}</div>', '<div class="ad">{}</div>', '<div class="ads">{}</div>',
          '<div class="advert">{}</div>', '<div class="advertisement">{}</div>', '<div class="sponsored">{}</div>',
          '<div class="promo">{}</div>', '<div class="banner">{}</div>', '<div class="cookie-notice">{}</div>', '<div class="notice">{}</div>',
          '<div class="cookie-banner">{}</div>', '<div class="consent">{}</div>', '<div id="gdpr">{}</div>', '<div class="popup">{}</div>',
          '<div class="modal">{}</div>', '<div class="newsletter">{}</div>', '<div class="subscribe">{}</div>', '<div class="related">{}</div>',
          '<div class="recommended">{}</div>', '<div class="share">{}</div>', '<div class="social">{}</div>', '<div class="widget">{}</div>',
          '<div role="complementary">{}</div>', '<div role="alert">{}</div>', '<dialog>{}</dialog>', '<div class="paywall">{}</div>']
FORMS = ['<form>{}</form>', '<form class="search">{}</form>', '<div class="login"><form>{}</form></div>', '<fieldset>{}</fieldset>',
         '<div class="form">{}</div>', '<select>{}</select>', '<button>{}</button>', '<textarea>{}</textarea>']
COMMENTS = ['<div class="comments">{}</div>', '<section id="comments">{}</section>', '<ol class="comment-list">{}</ol>',
            '<div class="comment">{}</div>', '<article class="comment">{}</article>', '<div class="replies">{}</div>',
            '<div id="disqus">{}</div>', '<div class="discussion">{}</div>', '<div class="responses">{}</div>', '<div class="reader-comments">{}</div>']
ARTICLES = ['<article>{}</article>', '<main>{}</main>', '<main><article>{}</article></main>', '<div class="content">{}</div>',
            '<div class="article">{}</div>', '<div class="post">{}</div>', '<div class="entry-content">{}</div>', '<div id="main">{}</div>',
            '<div class="article-body">{}</div>', '<div class="post-content">{}</div>', '<div role="main">{}</div>', '<div class="story">{}</div>',
            '<div id="content">{}</div>', '<div>{}</div>', '<section>{}</section>', '<div class="text">{}</div>', '{}']
LETTERS = "etaoinshrdlucmfwygpbvk"
L2 = 3e-4


def labelled_page(rng: random.Random) -> list[tuple[Block, int]]:
    """The blocks of one composed page, each with 1 for article text and 0 for the rest."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices(LETTERS, k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice([".", ".", ".", "", "?"])

    def links() -> str:
        return "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 6)))

    def prose() -> str:
        return "".join(f"<p>{words(1, 70)}</p>" for _ in range(rng.randint(1, 4)))

    def other() -> str:
        return rng.choice([links, prose, lambda: words(2, 40), lambda: f"<h3>{words(1, 5)}</h3>{prose()}"])()

    def part(wrappers: list[str]) -> str:
        return rng.choice(wrappers).format(other())

    def article_block() -> str:
        return rng.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<td>{}</td>",
                                              "<div>{}</div>", "<figcaption>{}</figcaption>"]).format(f"\x01{words(1, 90)}")

    inside = [f"<h1>\x01{words(2, 12)}</h1>"] * (rng.random() < 0.8) + [article_block() for _ in range(rng.randint(1, 9))]
    if len(inside) % 3 == 0 and "<h1>" in inside[0]:
        inside[0] = f"<header>{inside[0]}</header>"
    if rng.random() < 0.5:
        inside.insert(rng.randint(1, len(inside)), part(rng.choice([ASIDES, FORMS, COMMENTS, MENUS])))
    before = [part(rng.choice([MENUS, HEADERS, ASIDES, FORMS])) for _ in range(rng.randint(0, 4))]
    after = [part(rng.choice([FOOTERS, ASIDES, COMMENTS, MENUS, FORMS])) for _ in range(rng.randint(0, 4))]
    article = rng.choice(ARTICLES).format("".join(inside))
    if inside[0].startswith("<header>") and "<article>" not in article:
        article = f"<article>{article}</article>"
    if article.startswith("<h1>") or rng.random() < 0.2:
        article = f'<div class="{rng.choice(["container", "wrapper", "page", "row"])}">{article}</div>'
    page = f"<html><head><title>{words(2, 9)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"
    return [(b._replace(text=b.text.replace("\x01", "")), int("\x01" in b.text)) for b in leaf_blocks(page)]


# Names that tell what a page or an article has, not what part it is, such as "has-sidebar" or "comments-open".
STATES = re.compile(r"\b(?:\w+-)?(?:has|with|without|no)-[\w-]+|\b[\w-]+-(?:enabled|disabled|open|closed)\b")
PARTS = {"article", "main", "nav", "header", "footer", "aside"}


def path_features(path: tuple[tuple[str, str], ...]) -> set[str]:
    """Tags and names of the ancestors, and the tag right above the text.

    Names of the whole page say nothing about a part of it, and a form around
    parts of a page is no form to fill in."""
    inner = [i for i, (tag, _) in enumerate(path) if tag in PARTS]
    path = tuple((tag, "" if tag in ("html", "body") else names) for i, (tag, names) in enumerate(path)
                 if tag != "form" or not inner or i > inner[0])
    found = {f"tag {tag}" for tag, _ in path} | {f"in {path[-1][0] if path else ''}"}
    for _, names in path:
        for word in re.findall("[a-z]+", STATES.sub("", names)):
            found |= {f"name {word}", f"name {word[:4]}*"}
    return found


def text_features(block: Block) -> list[str]:
    """Length, links and punctuation of the text, in steps."""
    words = block.text.count(" ") + 1
    return ["always", f"words {min(words.bit_length(), 7)}", f"linked {round(2 * block.linked)}",
            f"ends {block.text[-1] in '.!?:;'}", f"symbol {any(c in block.text for c in '©|»')}"]


class Field(NamedTuple):
    weights: dict[str, float]   # feature: how much it speaks for article text
    step: np.ndarray            # score of each label after each label
    start: np.ndarray


def train(pages: list[list[tuple[Block, int]]], rounds: int = 250, rate: float = 0.1) -> Field:
    """Fit a field by Adam steps on the likelihood of the labels of whole pages."""
    pages = [p for p in pages if p]
    index: dict[str, int] = {}
    cells = [(i, t, index.setdefault(f, len(index))) for i, page in enumerate(pages) for t, (block, _) in enumerate(page)
             for f in path_features(block.path) | set(text_features(block))]
    longest = max(map(len, pages))
    data = np.zeros((len(pages), longest, len(index)), np.float32)
    data[tuple(np.array(cells).T)] = 1
    there = np.arange(longest) < np.array([len(p) for p in pages])[:, None]
    labels = np.array([[y for _, y in p] + [0] * (longest - len(p)) for p in pages])
    sizes = (len(index), 4, 2)
    values, mean, square = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    for n in range(1, rounds + 1):
        weights, step, start = values[:sizes[0]], values[sizes[0]:-2].reshape(2, 2), values[-2:]
        score = np.stack([np.zeros(labels.shape), data @ weights], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = start + score[:, 0]
        for t in range(1, longest):
            ahead = np.logaddexp.reduce(forward[:, t - 1, :, None] + step, axis=1) + score[:, t]
            forward[:, t] = np.where(there[:, t, None], ahead, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(step + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], back, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + step + (score + backward)[:, 1:, None, :] - total[:, None, None, None]) \
            * there[:, 1:, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:, :-1][there[:, 1:]], labels[:, 1:][there[:, 1:]]), 1)
        slope = np.concatenate([np.tensordot(chance[:, :, 1] - labels * there, data, 2), (pairs.sum(axis=(0, 1)) - seen).ravel(),
                                chance[:, 0].sum(axis=0) - np.bincount(labels[:, 0], minlength=2)]) / len(pages) + L2 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values - rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return Field(dict(zip(index, values[:sizes[0]].tolist())), values[sizes[0]:-2].reshape(2, 2), values[-2:])


@lru_cache(maxsize=1)
def default_field(pages: int = 700, seed: int = 5) -> Field:
    """The field trained on composed pages, always the same."""
    rng = random.Random(seed)
    return train([labelled_page(rng) for _ in range(pages)])


def label_blocks(field: Field, blocks: list[Block], known: dict | None = None) -> list[int]:
    """The most likely labels of a page's blocks (Viterbi).  ``known`` keeps the scores of paths."""
    known = {} if known is None else known
    (s00, s01), (s10, s11) = field.step.tolist()
    other, article = field.start.tolist()
    back = []
    for i, block in enumerate(blocks):
        score = known.get(block.path)
        if score is None:
            score = known[block.path] = sum(field.weights.get(f, 0.0) for f in path_features(block.path))
        score += sum(field.weights.get(f, 0.0) for f in text_features(block))
        if i:
            from_other, from_article = (other + s00, other + s01), (article + s10, article + s11)
            back.append((int(from_article[0] > from_other[0]), int(from_article[1] > from_other[1])))
            other, article = max(from_other[0], from_article[0]), max(from_other[1], from_article[1])
        article += score
    labels = [int(article > other)] if blocks else []
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def main_text(html, field: Field | None = None) -> Column:
    """The article text of an HTML column, one line per block.

    Null and empty pages, and pages without article text, give an empty string."""
    field = field or default_field()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        known: dict = {}
        found = []
        for page in pages:
            blocks = leaf_blocks(page)
            found.append("\n".join(b.text for b, keep in zip(blocks, label_blocks(field, blocks, known)) if keep))
        return pd.Series(found, dtype=object)

    return extract(html)
