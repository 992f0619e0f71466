"""Extract the main text of web pages with a conditional random field over their blocks.

A page is cut into leaf blocks, the stretches of text between tags that are not inline. Each block
has features of the tags, classes and roles that it lies in, and of its text. A linear-chain
conditional random field, trained on labelled page layouts, labels the blocks of a page together,
and Viterbi's algorithm finds the likeliest labels.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import map_texts

#: Comments, elements whose content is never text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|template|noscript|title|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup li main menu nav ol p pre search section summary table ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Marks the blocks of a labelled layout that belong to the main text.
KEEP = "keep"

#: Layouts to learn from. ``~n`` stands for n words of prose.
LAYOUTS = (
    "<nav><ul><li><a>~1</a></li><li><a>~1</a></li><li><a>~2</a></li></ul></nav><div class=ad>~12.</div><article class=keep>"
    "<h1>~7.</h1><p><b>~5.</b></p><p>~40.</p><p>~3.</p><p>~60.</p><ul><li>~6</li><li>~4</li></ul></article><footer>~6</footer>",
    "<header><a>~2</a><p>~6</p></header><main><article class=keep><h1>~6</h1><p>~50.</p><h2>~3</h2><p>~1.</p><p>~30.</p>"
    "</article><section class=comments><h3>~2</h3><p>~20.</p><p>~9.</p></section></main><aside><p>~15.</p></aside><footer><p>~9.</p></footer>",
    "<div class=menu><a>~1</a><a>~2</a></div><div class=cookie-notice><p>~18.</p></div><div class='content keep'><h1>~8</h1>"
    "<p>~45.</p><p>~2.</p><blockquote>~14.</blockquote><table><tr><td>~2</td><td>~1</td></tr></table></div>"
    "<div class=sidebar><h3>~2</h3><p>~11.</p></div><div class=footer>~7</div>",
    "<div id=header>~3</div><article><h1 class=keep>~6</h1><p class=keep>~35.</p><div class=ad>~14.</div><p class=keep>~4.</p>"
    "<div class=advert><p>~10.</p></div><p class=keep>~25.</p><form><p>~6</p><label>~2</label></form><div class=comments>"
    "<p>~22.</p></div></article><footer><a>~2</a><a>~1</a></footer>",
    "<div role=navigation><ul><li><a>~2</a></li></ul></div><div role=main class=keep><h1>~5</h1><p>~70.</p><p>~5.</p><pre>~9</pre>"
    "</div><div role=complementary><p>~16.</p></div><div class=comment><p>~30.</p></div><div role=contentinfo>~8.</div>",
    "<header><h1>~3</h1></header><div class=notice>~13.</div><main class=keep><h2>~6</h2><p>~38.</p><ol><li>~8.</li></ol><p>~2.</p></main>"
    "<aside class=related><a>~5</a><a>~6</a></aside><form class=newsletter><p>~9.</p></form><footer>~5</footer>",
    "<nav><a>~1</a></nav><aside class=sidebar><ul><li>~2</li></ul></aside><article><div class=notice>~8.</div><div class=keep><h1>~9</h1>"
    "<p>~20.</p><p>~1</p><p>~80.</p></div><aside><p>~12.</p></aside><section id=comments><article><p>~17.</p></article></section>"
    "</article><div class=banner>~6.</div><footer><p>~20.</p></footer>",
    "<div class=top><a>~2</a><a>~2</a></div><div><p class=keep>~40.</p><p class=keep>~55.</p><p class=keep>~30.</p></div><div><a>~3</a><a>~2</a></div>",
)
STEPS, RATE, DECAY = 300, 0.3, 0.002

Block = tuple[str, frozenset]  # text and features


def blocks(page: str) -> list[Block]:
    """The page's leaf blocks with any text, in order, each with white space made single."""
    found: list[Block] = []
    open_tags: list[tuple[str, frozenset]] = []
    pieces: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            inside = frozenset().union(*(names for _, names in open_tags))
            words = text.count(" ") + 1
            size = next(n for n in (2, 5, 12, 30, 10**9) if words <= n)
            share = "most" if 2 * linked > len(text) else "some" if linked else "none"
            own = next((tag for tag, _ in reversed(open_tags) if tag not in INLINE), "")
            ended = text[-1] in ".!?:;\"')"
            found.append((text, inside | {f"own:{own}", f"words:{size}", f"links:{share}", f"ended:{ended}", "any"}))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if any(tag == "a" for tag, _ in open_tags) else 0

    position = 0
    for match in MARKUP.finditer(page):
        add(page[position : match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag not in INLINE:
            close_block()
        if match["close"]:
            places = [i for i, (name, _) in enumerate(open_tags) if name == tag]
            if places:
                del open_tags[places[-1] :]
        elif tag not in VOID:
            paragraphs = [i for i, (name, _) in enumerate(open_tags) if name == "p"] if tag in ENDS_PARAGRAPH else []
            if paragraphs:
                del open_tags[paragraphs[-1] :]
            given = " ".join("".join(values) for values in NAMES.findall(match["attributes"])).lower()
            names = {f"in:{tag}", *(f"named:{word.rstrip('s')}" for word in re.findall(r"[a-z]+", given))}
            open_tags.append((tag, frozenset(names)))
    add(page[position:])
    close_block()
    return found


class Chain:
    """A linear-chain conditional random field with labels 0 (left out) and 1 (main text)."""

    def __init__(self, pages: list[tuple[list[frozenset], list[int]]]):
        self.place = {f: i for i, f in enumerate(sorted({f for page, _ in pages for block in page for f in block}))}
        self.weights = np.zeros((len(self.place), 2))
        self.moves = np.zeros((2, 2))
        data = []
        for page, labels in pages:
            held = np.zeros((len(page), len(self.place)))
            for i, block in enumerate(page):
                held[i, [self.place[f] for f in block]] = 1
            data.append((held, np.eye(2)[labels]))
        for _ in range(STEPS):
            for held, truth in data:
                single, paired = self.chances(held @ self.weights)
                self.weights += RATE * (held.T @ (truth - single) / len(held) - DECAY * self.weights)
                self.moves += RATE * ((truth[:-1].T @ truth[1:] - paired) / len(held) - DECAY * self.moves)

    def chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each label's probability per block, and the expected moves between labels."""
        ahead, back = scores.copy(), np.zeros_like(scores)
        for i in range(1, len(scores)):
            ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
        for i in range(len(scores) - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        later = scores[1:] + back[1:]
        return np.exp(ahead + back - total), np.exp(ahead[:-1, :, None] + self.moves + later[:, None, :] - total).sum(axis=0)

    def label(self, page: list[frozenset]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        weights = [tuple(row) for row in self.weights.tolist()]
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        best0 = best1 = 0.0
        came: list[tuple[int, int]] = []
        for block in page:
            known = [weights[self.place[f]] for f in block if f in self.place]
            from0, from1 = int(best1 + to0 > best0 + stay0), int(best1 + stay1 > best0 + to1)
            if not came:
                from0 = from1 = 0
                base0 = base1 = 0.0
            else:
                base0, base1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best0, best1 = base0 + sum(w[0] for w in known), base1 + sum(w[1] for w in known)
            came.append((from0, from1))
        labels = [int(best1 > best0)]
        for move in reversed(came[1:]):
            labels.append(move[labels[-1]])
        return labels[::-1] if page else []


@lru_cache(maxsize=1)
def trained() -> Chain:
    """The model of ``LAYOUTS``; training takes about a second and always gives the same weights."""
    pages = []
    for layout in LAYOUTS:
        found = blocks(re.sub(r"~(\d+)", lambda m: " ".join(["word"] * int(m[1])), layout))
        keep = f"named:{KEEP}"
        pages.append(([features - {keep} for _, features in found], [int(keep in features) for _, features in found]))
    return Chain(pages)


def main_text(page: str, model: Chain) -> str:
    found = blocks(page)
    labels = model.label([features for _, features in found])
    return " ".join(text for (text, _), label in zip(found, labels) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of ``html``, for every page.

    Blocks are joined by a space. A null or empty page, or one without main text, has an empty
    text. Repeated rows are extracted each; other columns are ignored.
    """
    model = trained()
    return map_texts(pages, ["page_id", "url"], "html", "text string", lambda ps: [[main_text(p, model) for p in ps]])


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
