"""The main text of web pages: a linear-chain conditional random field over blocks of text.

A page is cut into its leaf blocks, such as headings, paragraphs and list items. Whether a block
belongs to the article depends on the elements around it, on its text and on the block before it.
The weights are learned from labelled pages and the best sequence of labels is found by Viterbi.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import tables

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title textarea select svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their group begins.
ENDS = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table select div article section body".split())

#: Elements nested deeper than this count as if they stood at this depth.
DEEPEST = 512

START = re.compile(r"<(?:(!--)|([!?])|(/?)([a-z][^\s/>]*))", re.I)
QUOTE_OR_END = re.compile("[>\"']")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LETTERS = re.compile("[a-z]+")


@dataclass
class Block:
    path: tuple[str, ...]  # elements around the text, each as its tag and the words of its class, id and role
    text: str
    linked: int  # characters in links


def tokens(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of each piece of markup, and of a tag whether it closes, its name and its attributes.

    The search only moves forward, however malformed the page is. A quotation mark without a second one is an ordinary
    character, and where quotes hide the end of a tag from the whole rest of the page, quotes are no longer heeded.
    """
    at, last, lone = 0, page.rfind(">"), set()

    def tag_end(k: int) -> int:
        first = page.find(">", k) + 1
        if page.count('"', k, first) % 2 == 0 and page.find("'", k, first) < 0:
            return first
        while "quotes" not in lone:
            m = QUOTE_OR_END.search(page, k)
            if not m:
                lone.add("quotes")
            elif m[0] == ">":
                return m.end()
            else:
                closing = -1 if m[0] in lone else page.find(m[0], m.end())
                if closing < 0:
                    lone.add(m[0])
                k = max(m.end(), closing + 1)
        return first

    while m := START.search(page, at):
        if m.end() > last:
            # No tag ends any more, but a comment may begin and hide the rest.
            comment = page.find("<!--", m.start())
            if comment >= 0:
                yield comment, len(page), "", "", ""
            return
        if m[1]:
            at = page.find("-->", m.end()) + 3
            at = at if at > 2 else len(page)
            yield m.start(), at, "", "", ""
        elif m[2]:
            at = page.find(">", m.end()) + 1
            yield m.start(), at, "", "", ""
        else:
            at, name = tag_end(m.end()), m[4].lower()
            attributes = page[m.end() : at - 1]
            if name in HIDDEN and not m[3]:
                closed = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at, name = closed.end() if closed else len(page), ""
            yield m.start(), at, m[3], name, attributes


def blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of a page in order, character references decoded and white space made single."""
    page = page or ""
    found: list[Block] = []
    stack: list[str] = []  # each element with the words of its class, id and role
    names: list[str] = []
    parts: list[tuple[str, bool]] = []
    path: tuple[str, ...] = ()
    at = links = deeper = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            found.append(Block(path, text, sum(len(p) for p, linked in parts if linked)))
        parts.clear()

    for start, end, ending, tag, attributes in tokens(page):
        if start > at:
            parts.append((page[at:start], links > 0))
        at = end
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "a":
                links = 0 if ending else 1
            elif tag == "br":
                parts.append((" ", False))
            continue
        close()
        links = 0
        if ending:
            if deeper:
                deeper -= 1
            elif tag in names:
                k = len(names) - 1 - names[::-1].index(tag)
                del stack[k:], names[k:]
        else:
            for i in range(len(names) - 1, -1, -1):
                if names[i] in ENDS.get(tag, ("p",)):
                    del stack[i:], names[i:]
                    break
                if names[i] in SCOPES:
                    break
            if len(stack) == DEEPEST:
                deeper += tag not in VOID
            elif tag not in VOID:
                words = LETTERS.findall(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()) if attributes else []
                stack.append(" ".join([tag, *words]))
                names.append(tag)
        path = tuple(stack)
    if at < len(page):
        parts.append((page[at:], links > 0))
    close()
    return found


def around(path: tuple[str, ...]) -> set[str]:
    """Features of the elements around a block."""
    out = {"always"}
    for k, element in enumerate(path):
        tag, *words = element.split(" ")
        out.add(f"in {tag}")
        out.update(f"named {w[:4]}" for w in words)
        if k == len(path) - 1:
            out.add(f"is {tag}")
    return out


def inside(b: Block) -> set[str]:
    """Features of a block's text."""
    n = len(b.text)
    out = {f"length {min(n.bit_length(), 9)}", f"linked {min(4, 4 * b.linked // n)}"}
    if b.text[-1] in ".!?:;\"”»":
        out.add("sentence")
    if "©" in b.text or "(c)" in b.text.lower():
        out.add("copyright")
    return out


@dataclass
class Field:
    """Weights of each feature for the article against the rest, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: list[list[float]]
    kept: dict[tuple, float] = field(default_factory=dict)

    def article(self, page: list[Block]) -> list[bool]:
        """The most likely labels, by Viterbi."""
        w, (stay0, rise), (fall, stay1) = self.weights, *self.steps
        zero = one = 0.0
        back = []
        for k, b in enumerate(page):
            s = self.kept.get(b.path)
            if s is None:
                if len(self.kept) > 50_000:
                    self.kept.clear()
                s = self.kept[b.path] = sum(w.get(f, 0.0) for f in around(b.path))
            s += sum(w.get(f, 0.0) for f in inside(b))
            if k:
                from0, from1 = one + fall > zero + stay0, one + stay1 > zero + rise
                back.append((from0, from1))
                zero, one = max(zero + stay0, one + fall), max(zero + rise, one + stay1)
            one += s
        labels = [one > zero] if page else []
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return labels[::-1]


def fit(pages: list[tuple[list[Block], list[int]]], turns: int = 250, penalty: float = 0.005) -> Field:
    """Maximise the likelihood of the labels (1 in the article) of all pages at once, by gradient steps."""
    names = sorted({f for page, _ in pages for b in page for f in around(b.path) | inside(b)})
    number, longest = {f: i for i, f in enumerate(names)}, max(len(page) for page, _ in pages)
    x, y, real = np.zeros((len(pages), longest, len(names))), np.zeros((len(pages), longest), int), np.zeros((len(pages), longest))
    for i, (page, labels) in enumerate(pages):
        real[i, : len(page)], y[i, : len(page)] = 1, labels
        for k, b in enumerate(page):
            x[i, k, [number[f] for f in around(b.path) | inside(b)]] = 1
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4) for _ in range(2)]
    for turn in range(1, turns + 1):
        score = np.stack([np.zeros(real.shape), x @ w], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            came = np.logaddexp.reduce(ahead[:, k - 1, :, None] + steps, axis=1) + score[:, k]
            ahead[:, k] = np.where(real[:, k, None] > 0, came, ahead[:, k - 1])
        for k in range(longest - 2, -1, -1):
            goes = np.logaddexp.reduce(steps + (score[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(real[:, k + 1, None] > 0, goes, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        p = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, :, None, None]) * real[:, 1:, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1], y[:, 1:]), real[:, 1:])
        slope = np.append(np.einsum("pk,pkf->f", y * real - p, x), seen - pair.sum(axis=(0, 1))) / len(pages)
        slope -= penalty * np.append(w, steps) / 10
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * moments[0] / (1 - 0.9**turn) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        w, steps = w + move[:-4], steps + move[-4:].reshape(2, 2)
    return Field(dict(zip(names, w.tolist())), steps.tolist())


#: Where articles stand in the training pages, and the elements of their blocks.
ARTICLES = "article|main|main article|div.content|div#main-content|div.post-body|div.entry|section.story|div.article-text|div.text|table tr td|section|div|"
ARTICLE_PARTS = "h1|h2|h3|p|p|p|p|p|p|ul li|ol li|blockquote p|pre|table tr td|figure figcaption|div|dl dd|section p"
#: What is not part of an article: the elements around it and the kind of its text.
OTHER_PARTS = {
    "links": "nav ul li|nav|header nav ul li|div.menu ul li|div#nav li|ul.navbar li|div.breadcrumbs|div.pagination|div.related li|aside ul li|div.tags|div.share li"
    "|ul.social li|footer ul li|div.sidebar li|div.links li|div.toolbar|section.recommended li|div.navigation",
    "sentence": "header p|header.site-header div|div.header p|aside p|div.sidebar p|div.widget p|div.ad|div.ads p|div.advert|div.advertisement p|div.banner|div.sponsored p|div.promo p"
    "|div.cookie-notice p|div#consent p|div.popup p|div.alert|div.notice p|div.warning|div.newsletter p|div.subscribe p|form p|form label|form div|div.login p|div.search|div.modal p"
    "|section.comments p|div#comments div p|ol.comment-list li p|div.comment p|div.disqus p|article.comment p|div.replies p|div.reviews p|dialog p|div.paywall p|div.author-bio p",
    "legal": "footer|footer p|div.footer p|div#footer|div.copyright|div.legal p|footer div",
}


def labelled_pages(n: int = 300, seed: int = 11) -> list[tuple[str, list[int]]]:
    """Made-up pages that put articles and other parts together in many ways, and the label of each block."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeiounrstlm") for _ in range(rnd.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rnd.randint(low, high)))

    def wrap(path: str, text: str) -> str:
        for e in reversed(path.split()):
            tag, kind, name = re.fullmatch(r"(\w+)([.#]?)(.*)", e).groups()
            text = f"<{tag}{' class' if kind == '.' else ' id'}={name!r}>{text}</{tag}>" if kind else f"<{tag}>{text}</{tag}>"
        return text

    def other(kinds: list[str]) -> tuple[str, list[int]]:
        kind = rnd.choice(kinds)
        path, many = rnd.choice(OTHER_PARTS[kind].split("|")), rnd.randint(1, 5)
        text = {
            "links": lambda: f"<a href='/{word()}'>{words(1, 4)}</a>", "sentence": lambda: words(3, 40).capitalize() + rnd.choice(["", ".", "."]),
            "legal": lambda: f"&copy; {words(2, 12)}" + rnd.choice(["", "."]),
        }[kind]
        return "".join(wrap(path, text()) for _ in range(many)), [0] * many

    pages = []
    for _ in range(n):
        parts = [other(["links", "sentence"]) for _ in range(rnd.randint(0, 3))]
        body: list[tuple[str, list[int]]] = [(wrap(rnd.choice(["h1", "h1", "header h1"]), words(2, 12)), [1])]
        for _ in range(rnd.randint(1, 12)):
            inner = rnd.choice(ARTICLE_PARTS.split("|"))
            short = inner[0] == "h" or rnd.random() < 0.2
            body.append((wrap(inner, words(1, 9) if short else words(8, 90).capitalize() + "."), [1]))
            if rnd.random() < 0.25:
                body.append(other(["links", "sentence"]))
        inside_article = "".join(t for t, _ in body)
        parts.append((wrap(rnd.choice(ARTICLES.split("|")), inside_article), [x for _, y in body for x in y]))
        parts += [other(["links", "sentence", "sentence", "legal"]) for _ in range(rnd.randint(0, 4))]
        pages.append((f"<html><body>{''.join(t for t, _ in parts)}</body></html>", [x for _, y in parts for x in y]))
    return pages


def trained() -> Field:
    return fit([(blocks(page), labels) for page, labels in labelled_pages()])


def main_text(pages: DataFrame, model: Field) -> DataFrame:
    """``pages`` (html and any other columns) with html replaced by text, the article's blocks with an empty line between them.

    A page that is null, empty or without an article has the empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html").to_pylist():
                found = blocks(page)
                texts.append("\n\n".join(b.text for b, keep in zip(found, model.article(found)) if keep))
            others = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], names=[*others, "text"])

    pages = pages.drop("text")
    return pages.mapInArrow(run, pages.drop("html").withColumn("text", F.lit("")).schema)


def corpus_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(tables.read(spark, root, "pages", "page_id", "url", "html"), trained()).withColumn("n_chars", F.length("text").cast("long"))
