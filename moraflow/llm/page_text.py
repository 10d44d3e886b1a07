"""The main text of web pages, without everything around it.

A page is read as a row of blocks: the leaves of its element tree that hold text.  A
linear-chain conditional random field labels each block as part of the article or not.
It looks at the names of all elements around the block, at their classes and ids, and at
the text's length, links and punctuation; and it knows how likely labels follow each
other, so that a short line between two paragraphs stays with them.  The best row of labels
as a whole is found by Viterbi's method.

The field is fitted to labelled pages, where ``data-main="yes"`` or ``"no"`` marks elements;
the nearest mark counts.  Without pages of your own, it learns from
``page_samples.labelled_pages``.  The fit runs on the Spark driver, over a bounded number
of pages; pages to be read are spread over all tasks.

Reading is as tolerant as a browser: elements may be left open, closed twice or cut off.
Scripts, styles, comments and form fields hold no text.  White space of any kind inside a
block becomes one space.

Defined cases: NULL and empty pages give an empty text; so do pages without an article;
ids may be NULL or repeat; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm.page_samples import labelled_pages
from moraflow.sources.tables import read_table

#: Labelled pages that the fit may use.
MOST_PAGES = 800
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that say what they are for, as classes and ids do.
REGIONS = frozenset("article aside body dialog footer form header main nav section".split())
_ENDS = {tag: frozenset(others.split()) for tag, others in ENDS.items()}
#: Elements inside which an item of an outer list is not ended.
FENCES = frozenset("ul ol dl table select".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|template|noscript|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    tag: str
    #: Names of this element and all around it, and their classes and ids; and those of
    #: the nearest one that says what it is for.
    around: frozenset[str]
    nearest: frozenset[str]
    main: bool


@dataclass(slots=True)
class Block:
    text: str
    features: tuple[frozenset[str], frozenset[str], tuple[str, ...]]
    main: bool


def _size(n: int) -> int:
    return min(n.bit_length(), 8)


def _text_features(text: str, linked: int, tag: str) -> tuple[str, ...]:
    """What a text looks like, whatever its language."""
    links = 4 * linked // max(len(text), 1)
    ended = "end" if text[-1:] in ".!?…:\"”»" else "open"
    return (
        f"words {_size(text.count(' ') + 1)}",
        f"links {links}",
        f"{ended} {min(_size(len(text)) // 2, 4)}",
        f"commas {_size(text.count(','))}",
        f"at {tag}",
        f"at {tag} links {links > 1}",
        "sign" if text[0] in "©|»›>" else "no sign",
    )


def page_blocks(html: str, known: Set[str] | None = None) -> list[Block]:
    """Cut a page into blocks.  Names outside ``known`` are not kept, if it is given."""
    stack = [Element("", frozenset(), frozenset(), False)]
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = in_link = 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                top = next(e for e in reversed(stack) if e.tag not in INLINE)
                blocks.append(Block(text, (top.around, top.nearest, _text_features(text, linked, top.tag)), top.main))
            pieces.clear()
        linked = 0

    def close(tags: Iterable[str], fences: frozenset[str] = frozenset()) -> None:
        nonlocal in_link
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in fences:
                return
            if stack[k].tag in tags:
                in_link -= sum(e.tag == "a" for e in stack[k:])
                del stack[k:]
                return

    def say(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) if in_link else 0

    at = 0
    for token in _TOKEN.finditer(html):
        say(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            close((tag,))
            continue
        if tag in VOID:
            continue
        if tag in _ENDS:
            close(_ENDS[tag], FENCES)
        elif tag not in INLINE:
            close(("p",), frozenset(("td", "th", "button")))
        outer = stack[-1]
        names, main = {f"in {tag}"}, outer.main
        for name, value in _NAMES.findall(token["attributes"]):
            value = value.strip("\"'")
            if name.lower() == "data-main":
                main = value == "yes"
            else:
                names.update(f"named {w.lower()}" for w in _WORD.findall(value))
        nearest = {f"nearest {name}" for name in names} if len(names) > 1 or tag in REGIONS else outer.nearest
        if known is not None:
            names, nearest = names & known, nearest & known
        stack.append(Element(tag, outer.around if names <= outer.around else outer.around | names, frozenset(nearest), main))
        in_link += tag == "a"
    say(html[at:])
    finish()
    return blocks


@dataclass(frozen=True)
class Field:
    """A score per feature for being main text, and one per pair of neighbours' labels."""

    scores: dict[str, float]
    steps: np.ndarray

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely row of labels (Viterbi)."""
        ((stay_out, go_in), (go_out, stay_in)) = self.steps.tolist()
        score = self.scores.get
        place: dict[tuple[frozenset[str], frozenset[str]], float] = {}
        out = main = 0.0
        back: list[tuple[bool, bool]] = []
        for block in blocks:
            around, nearest, shape = block.features
            if (around, nearest) not in place:
                place[around, nearest] = sum(score(f, 0.0) for names in (around, nearest) for f in names)
            from_out, from_main = (main + go_out > out + stay_out), (main + stay_in > out + go_in)
            back.append((from_out, from_main))
            out, main = (
                main + go_out if from_out else out + stay_out,
                (main + stay_in if from_main else out + go_in) + place[around, nearest] + sum(score(f, 0.0) for f in shape),
            )
        labels, label = [], main > out
        for before in reversed(back):
            labels.append(label)
            label = before[label]
        return labels[::-1]


def fit(pages: Iterable[str], rounds: int = 150, penalty: float = 0.005, rate: float = 0.15) -> Field:
    """Maximise the labels' likelihood over all pages, less a penalty on large scores.

    All pages move on together, block by block, so each round is two sweeps (forward and
    backward) over arrays.  Steps are scaled per score (Adam)."""
    rows = [blocks for page in pages if (blocks := page_blocks(page))]
    seen = [[sorted({f for part in b.features for f in part}) for b in blocks] for blocks in rows]
    place = {f: k for k, f in enumerate(sorted({f for page in seen for block in page for f in block}))}
    length = np.array([len(blocks) for blocks in rows])
    n, longest = len(rows), int(length.max(initial=0))
    cell = [k * longest + j for k, page in enumerate(seen) for j, block in enumerate(page) for _ in block]
    cell, feature = np.array(cell, np.int64), np.array([place[f] for page in seen for block in page for f in block], np.int64)
    there = np.arange(longest) < length[:, None]
    truth = np.zeros((n, longest), np.int64)
    for k, blocks in enumerate(rows):
        truth[k, : len(blocks)] = [b.main for b in blocks]
    pair = there[:, 1:]
    wanted_steps = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[pair], minlength=4).reshape(2, 2)
    weights = np.zeros(len(place) + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        steps = weights[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[..., 1] = np.bincount(cell, weights[feature], minlength=n * longest).reshape(n, longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            ahead[:, j] += np.logaddexp(ahead[:, j - 1, :1] + steps[0], ahead[:, j - 1, 1:] + steps[1])
        for j in range(longest - 2, -1, -1):
            after = score[:, j + 1] + behind[:, j + 1]
            moved = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            behind[:, j] = np.where(pair[:, j, None], moved, 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        chance = np.exp(both[..., 1] - total)
        joint = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, 1:, None, None]
        gradient = np.empty_like(weights)
        gradient[:-4] = np.bincount(feature, (truth - chance).ravel()[cell], minlength=len(place))
        gradient[-4:] = (wanted_steps - np.exp(joint[pair]).sum(axis=0)).ravel()
        gradient = gradient / max(n, 1) - penalty * weights / max(n, 1) ** 0.5
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Field({f: float(weights[k]) for f, k in place.items()}, weights[-4:].reshape(2, 2))


def main_text(html: str | None, field: Field) -> str:
    blocks = page_blocks(html or "", field.scores.keys())
    return " ".join(b.text for b, main in zip(blocks, field.labels(blocks)) if main)


def extract(pages: DataFrame, field: Field) -> DataFrame:
    """page_id, url, the main ``text`` and its length ``n_chars``."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), shared.value) for html in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def learn(labelled: DataFrame | None = None, most: int = MOST_PAGES) -> Field:
    """Fit to ``labelled`` (html, with data-main marks), or to the sample pages.  At most
    ``most`` pages are used, those with the smallest hashes."""
    if labelled is None:
        return fit(labelled_pages(most))
    return fit(row["html"] for row in labelled.where("html is not null").select("html").orderBy(F.xxhash64("html"), "html").limit(most).collect())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"), learn())
