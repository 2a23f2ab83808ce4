"""Main text of web pages: blocks are labelled content or boilerplate by a minimum cut.

A page becomes blocks of text. A logistic regression scores each block from its
words, sentences and links, its place in the page, and the elements and names
around it; the score is the capacity of the block's edge to the content or the
boilerplate terminal. Edges between blocks that follow each other are stronger the
closer the blocks are in the document tree. The maximum flow between the
terminals gives the cut of least cost, so a block that says little by itself is
labelled like its surroundings.

The regression learns from made-up pages, in which every block's label is known.
No single word in a name decides: an article below "share-price-analysis" stays.
"""

from __future__ import annotations

import html as entities
import math
import random
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags and text, in this order.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|select|textarea)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that a following one of their own kind closes.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form head title menu dialog button fieldset option".split())
#: Words in class, id and role names of such elements.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies"
    " disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: First parts of names that only say what a page has, such as has-sidebar.
_ABOUT = frozenset("has no with without".split())

#: Parts of names that say how an element looks, not what it holds.
_LOOKS = frozenset("area bar block body bottom box col column container content first full grid group inner item items large last left list main outer row right section side site small the top wrap wrapper".split())
#: Words of notices, adverts and imprints, which are rare in articles.
_TELLING = frozenset(
    "© accept advertisement advertising browser buy cart checkout click consent copyright cookie cookies datenschutz deal deals discount download impressum inbox"
    " javascript login logout newsletter offer order password policies policy preferences privacy register reserved rights sale save shipping shop sign signup"
    " sponsored subscribe subscription terms today trial unsubscribe werbung anzeige publicidad publicité".split()
)
_WORDS = re.compile(r"[^\W\d_]+|©")

#: Strength of the edge between neighbouring blocks of one parent, and its share where a boilerplate element begins or ends.
SMOOTHNESS, ACROSS = 1.5, 0.2
#: Made-up pages that the regression learns from.
PAGES = 400


@dataclass
class Block:
    """A run of text without a block element inside: its pieces, its parents and its score's ingredients.

    around: boilerplate elements around the block, and the largest share of boilerplate words in one of their names.
    """

    parents: tuple[int, ...]
    tag: str
    article: bool
    around: tuple[int, float]
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def features(self, place: float) -> list[float]:
        """What the regression looks at; ``place`` runs from 0, the page's first block, to 1."""
        words = _WORDS.findall(self.text.lower())
        n = max(1, len(words))
        tags, share = self.around
        return [
            1.0,
            math.log1p(min(len(words), 60)),
            float(self.text[-1] in ".!?:\"”»"),
            min(self.linked / max(1, len(self.text)), 1.0),
            (telling := min(1.0, 5 * sum(w in _TELLING for w in words) / n)),
            telling * self.article,
            float(self.article),
            float(tags > 0),
            share,
            float(share == 1),
            float(self.tag in ("p", "blockquote", "pre")),
            float(self.tag in ("h1", "h2", "h3", "h4", "h5", "h6")),
            place,
        ]


def _name_share(tag: str, attributes: str) -> float:
    """The largest share of boilerplate words among the telling parts of an element's names."""
    if not attributes or tag in ("html", "body", "main"):
        return 0.0
    words, most = _COMMENT_WORDS if tag == "article" else _BOILERPLATE_WORDS, 0.0
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            parts = [p.lower() for p in _PART.findall(name)]
            if parts and parts[0] not in _ABOUT:
                listed = sum(p in words for p in parts)
                most = max(most, listed / max(1, sum(p in words or p not in _LOOKS for p in parts)))
    return most


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    found: list[Block] = []
    stack: list[tuple[str, int, bool, tuple[int, float]]] = [("", 0, False, (0, 0.0))]  # tag, number, inside an article, boilerplate around
    current: Block | None = None
    number = links = 0
    for token in _TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            text = token[0]
            if text[0] == "<" and len(text) > 1:
                continue
            if current is None:
                parent, _, article, around = stack[-1]
                current = Block(tuple(s[1] for s in stack), parent, article, around)
                found.append(current)
            text = entities.unescape(text) if "&" in text else text
            current.pieces.append(text)
            if links:
                current.linked += len(text)
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br" and current is not None:
            current.pieces.append(" ")
        if tag in BLOCKS:
            current = None
        elif tag not in ("span", "ins") or not token[4]:
            continue
        if token[2]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if at:
                if stack[at][3] != stack[-1][3] or tag in BLOCKS:
                    current = None
                del stack[at:]
        elif tag not in _VOID:
            closes = _SELF_CLOSING.get(tag)
            if stack[-1][0] == "p" and tag in BLOCKS or closes and stack[-1][0] in closes:
                stack.pop()
            number += 1
            _, _, article, (tags, share) = stack[-1]
            around = (tags + (tag in _BOILERPLATE_TAGS), max(share, _name_share(tag, token[4])))
            if around != (tags, share):
                current = None
            stack.append((tag, number, article or tag in ("article", "main"), around))
    for block in found:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in found if b.text]


def _edges(found: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness edges: to the next block, and to the next one of the same parent if others lie between."""
    out, last = [], {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1].parents
            common = next((k for k, (x, y) in enumerate(zip(before, block.parents)) if x != y), min(len(before), len(block.parents)))
            apart = max(len(before), len(block.parents)) - common
            across = 1.0 if found[i - 1].around == block.around else ACROSS
            out.append((i - 1, i, across * SMOOTHNESS / max(1, apart)))
        parent = block.parents[:-1][-1:]
        if parent in last and last[parent] != i - 1:
            out.append((last[parent], i, SMOOTHNESS / 2))
        last[parent] = i
    return out


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source side of the minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink. A node whose
    capacity exceeds all its edges is on that terminal's side in every minimum cut, so it is settled first and its
    edges become capacities of its neighbours; augmenting paths settle the rest.
    """
    left = list(scores)
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(left[i]) > sum(around[i].values()):
            side[i] = left[i] > 0
            for j, weight in around[i].items():
                left[j] += weight if side[i] else -weight
                del around[j][i]
                todo.append(j)
            around[i] = {}
    free = [i for i, s in enumerate(side) if s is None]
    sources = [i for i in free if left[i] > 0]
    while True:
        came: dict[int, int | None] = {i: None for i in sources if left[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in around[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    if left[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [(i in came) if s is None else s for i, s in enumerate(side)]
        path = [end]
        while (before := came[path[-1]]) is not None:
            path.append(before)
        path.reverse()
        flow = min(left[path[0]], -left[end], *(around[a][b] for a, b in zip(path, path[1:])))
        left[path[0]] -= flow
        left[end] += flow
        for a, b in zip(path, path[1:]):
            around[a][b] -= flow
            around[b][a] += flow


def _features(found: list[Block]) -> np.ndarray:
    return np.array([b.features(i / max(1, len(found) - 1)) for i, b in enumerate(found)])


#: Marks the text of articles in made-up pages.
_MARK = "\u2060"


def seed_page(number: int) -> str:
    """A made-up page whose article texts carry a mark: menus, notices, adverts, comments and an imprint around and inside an article.

    Boilerplate is named as such, named neutrally, or has only its wording; articles may have names that look like boilerplate.
    """
    draw = random.Random(number)
    syllables = "re ti on en al ver der sch la que men to ing ed ou an is er con pa mi lo".split()
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    prose = lambda low, high: " ".join(" ".join(word() for _ in range(draw.randint(4, 14))).capitalize() + "." for _ in range(draw.randint(low, high)))
    telling, bad, looks = sorted(_TELLING), sorted(_BOILERPLATE_WORDS), sorted(_LOOKS)

    def named(tag: str, inside: str, listed: bool) -> str:
        parts = [draw.choice(looks)] * draw.randint(0, 1) + ([draw.choice(bad)] if listed else [word()]) + [draw.choice(looks)] * draw.randint(0, 1)
        return f'<{tag} {draw.choice(("class", "id"))}="{"-".join(parts)}">{inside}</{tag}>'

    def boilerplate(most: float = 1.0) -> str:
        kind = most * draw.random()
        if kind < 0.3:  # links, told by being links
            inside = "".join(f"<li><a href='#'>{word()}</a></li>" for _ in range(draw.randint(2, 6)))
            return draw.choice((f"<nav><ul>{inside}</ul></nav>", named("ul", inside, True), f"<ul>{inside}</ul>"))
        if kind < 0.65:  # any text, told by the elements around it
            inside = draw.choice((prose(1, 2), word(), f"<p>{prose(1, 4)}</p>"))
            return draw.choice((f"<{(t := draw.choice(('footer', 'aside', 'header', 'form')))}>{inside}</{t}>", named("div", inside, True), named("div", inside, True)))
        inside = notice()
        return draw.choice((f"<div>{inside}</div>", f"<p>{inside}</p>", named("div", inside, False)))

    def notice() -> str:
        words = [draw.choice(telling) if draw.random() < 0.35 else word() for _ in range(draw.randint(1, 14))]
        return " ".join([*words, draw.choice(telling)]).capitalize() + draw.choice(("", ".", "!"))

    def content() -> str:
        # What an article or main element holds is only boilerplate if more than its wording says so.
        marked = draw.random() < 0.5
        body = [f"<h1>{_MARK}{' '.join(word() for _ in range(draw.randint(2, 9)))}</h1>"]
        for _ in range(draw.randint(2, 9)):
            text = prose(1, 6) if draw.random() < 0.8 else notice() if marked and draw.random() < 0.5 else f"{word()} {word()}."
            if draw.random() < 0.1:
                text += f" {draw.choice(telling)} {prose(2, 4)}"
            if draw.random() < 0.15:
                text = f"<a href='#'>{word()}</a> {text}"
            body.append(draw.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<ul><li>{}</li></ul>", "<h2>{}</h2>", "<blockquote>{}</blockquote>")).format(_MARK + text))
            if draw.random() < 0.1:
                body.append(boilerplate(0.65 if marked else 1.0))
        inside = "".join(body)
        odd = f'<div class="{draw.choice(bad)}-{word()}-{word()}">{inside}</div>'
        if marked:
            return draw.choice((f"<article>{inside}</article>", f"<main>{inside}</main>", f"<article>{odd}</article>"))
        return draw.choice((f"<div>{inside}</div>", odd, named("div", inside, False)))

    before, after = ("".join(boilerplate() for _ in range(draw.randint(1, 4))) for _ in range(2))
    return f"<html><head><title>{word()}</title></head><body>{before}{content()}{after}</body></html>"


@lru_cache(maxsize=1)
def learned_weights() -> np.ndarray:
    """Weights of the block features in log odds for content, from logistic regression on the made-up pages."""
    pages = [blocks(seed_page(i)) for i in range(PAGES)]
    x = np.vstack([_features(p) for p in pages])
    y = np.array([_MARK in b.text for p in pages for b in p], dtype=float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
    return weights


def main_text(page: str, weights: np.ndarray) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(page)
    if not found:
        return ""
    keep = minimum_cut((_features(found) @ weights).tolist(), _edges(found))
    return "\n".join(b.text for b, content in zip(found, keep) if content)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (characters of the text) of each page.

    A null or empty page, or one without main text, has an empty text. Text outside any element is a block like others.
    Rows that repeat are treated each, an empty table gives an empty result, and other columns are ignored.
    """
    weights = learned_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py() or "", weights) for page in part.column(2)]
                new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *new], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
