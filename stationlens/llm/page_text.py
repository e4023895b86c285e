"""The main text of web pages, by a recurrent network that labels blocks.

A page becomes a sequence of blocks, each the text of a leaf element.  A
bidirectional LSTM reads each block's tag path and hashed words together with
the blocks before and after it, and tells main text from menus, adverts,
notices, forms, comments and the like.

The network is trained from the pages themselves: where elements say by their
tag, class or role what they are, their blocks serve as examples.  Training
pages are varied (other kinds of surroundings, extra blocks inside the
article, hidden names), so that the context decides where names don't.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages learned from, and the most blocks of each that training reads.
TRAINING_PAGES = 256
TRAINING_BLOCKS = 64
#: Blocks that the network reads at once, unless a single page has more.
BLOCKS_AT_ONCE = 4096

#: What element names, classes, ids and roles say, by kind of content.
KINDS = {
    "main": ("article", "main", "post", "entry", "story", "content", "articlebody"),
    "menu": ("nav", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "toc", "pagination", "pager"),
    "header": ("header", "masthead", "topbar", "banner"),
    "footer": ("footer", "contentinfo", "copyright", "colophon"),
    "side": ("aside", "sidebar", "complementary", "related", "recommended", "widget", "rail", "trending"),
    "notice": ("notice", "cookie", "cookies", "consent", "gdpr", "alert", "dialog", "modal", "popup", "overlay",
               "disclaimer"),
    "advert": ("ad", "ads", "advert", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion"),
    "form": ("form", "search", "login", "signup", "newsletter", "subscribe", "subscription", "button", "select",
             "fieldset", "label"),
    "comments": ("comment", "comments", "reply", "replies", "disqus", "discussion", "respond"),
    "share": ("share", "sharing", "social", "tags", "follow"),
}
_KIND_OF = {name: k for k, names in enumerate(KINDS.values()) for name in names}
_OUTSIDE = np.arange(1, len(KINDS))
_ADVERT = list(KINDS).index("advert")

#: Elements without an end tag, those inside a block, and those never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var br img wbr".split())
HIDDEN = frozenset("script style template noscript title textarea svg math iframe object head".split())
#: An element of these ends when the next of its group begins.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Block elements also end an open paragraph.
_IN_PARAGRAPH = INLINE | VOID | {"button", "label", "select", "option"}
_SHAPES = ("p", "h1", "h2", "h3", "li", "td", "div", "blockquote", "pre", "label", "button", "figcaption")

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN_MARK = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_SPACE = re.compile(r"\s+")
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "textarea", "title",
                                                                     "noscript", "template", "iframe")}

WORD_FEATURES = 16
_WIDTH = len(KINDS) + len(_SHAPES) + 1 + 4 + WORD_FEATURES


def _kinds(tag: str, attributes: str) -> frozenset[int]:
    found = {_KIND_OF[tag]} if tag in _KIND_OF else set()
    if attributes:
        for m in _NAMED.finditer(attributes):
            value = (m[2] or m[3] or m[4] or "").lower()
            found.update(_KIND_OF[part] for part in re.split(r"[^a-z]+", value) if part in _KIND_OF)
    return frozenset(found)


def blocks(page: str | None) -> list[tuple[str, str, frozenset[int], float]]:
    """The page's visible blocks in order: text, element, kinds named on its
    path, and the share of its characters inside links.

    Hidden text and adverts within a block, such as those in a ``span``, are
    left out."""
    out: list = []
    if not page:
        return out
    stack: list[tuple[str, frozenset[int], bool]] = []
    text: list[str] = []
    linked, link = 0, False
    # The element within a block that is left out, how often it is open, and
    # the length of the path around it.
    left_out, depth, around = "", 0, 0

    def flush():
        nonlocal linked
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if joined:
                kinds = frozenset().union(*(k for _, k, _ in stack))
                out.append((joined, stack[-1][0] if stack else "", kinds, min(1.0, linked / len(joined))))
        linked = 0

    at, end = 0, len(page)
    while at < end:
        m = _TOKEN.search(page, at)
        stop = m.start() if m else end
        if stop > at and not left_out and not (stack and stack[-1][2]):
            text.append(page[at:stop])
            linked += (stop - at) * link
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        closing, tag, attributes = m[1], m[2].lower(), m[3]
        if tag in INLINE:
            if left_out:
                if tag == left_out:
                    depth += -1 if closing else 1
                    left_out = left_out if depth else ""
            elif not closing and attributes and tag not in VOID and (
                    _HIDDEN_MARK.search(attributes) or _ADVERT in _kinds(tag, attributes)):
                left_out, depth, around = tag, 1, len(stack)
            elif tag == "a":
                link = not closing
            elif tag == "br":
                text.append(" ")
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        flush()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            if len(stack) < around:  # an element that wasn't closed ends with its block
                left_out = ""
            continue
        if tag in _ENDS:  # its content isn't markup, and isn't shown
            close = _ENDS[tag].search(page, at)
            at = page.find(">", close.end()) + 1 or end if close else end
            continue
        if tag == "body":  # ends a head that wasn't closed
            stack.clear()
        elif stack and (stack[-1][0] in _CLOSES.get(tag, ()) or stack[-1][0] == "p" and tag not in _IN_PARAGRAPH):
            stack.pop()
        if len(stack) < around:
            left_out = ""
        hidden = bool(stack and stack[-1][2]) or tag in HIDDEN or bool(attributes and _HIDDEN_MARK.search(attributes))
        stack.append((tag, _kinds(tag, attributes), hidden))
    flush()
    return out


def word_vector(text: str) -> np.ndarray:
    """The share of a block's words that each of some hashes has."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.append(0, np.flatnonzero(letters == 32) + 1)
    sizes = np.diff(np.append(starts, len(letters) + 1)) - 1
    sums = np.add.reduceat(letters, starts)
    sums[:-1] -= 32
    return np.bincount((sums * 31 + sizes) % WORD_FEATURES, minlength=WORD_FEATURES) / len(starts)


def features(found: list) -> np.ndarray:
    """A vector for each block: kinds on its path, element, size and words."""
    x = np.zeros((len(found), _WIDTH), np.float32)
    shape = len(KINDS)
    for row, (text, tag, kinds, linked) in zip(x, found, strict=True):
        row[list(kinds)] = 1
        row[shape + (_SHAPES.index(tag) if tag in _SHAPES else len(_SHAPES))] = 1
        rest = shape + len(_SHAPES) + 1
        row[rest:rest + 4] = (np.log1p(len(text)) / 8, linked, text[-1] in ".!?…\"'”»)", "©" in text or "|" in text)
        row[rest + 4:] = word_vector(text)
    return x


def known_labels(found: list) -> np.ndarray:
    """1 for main text, 0 for other text, NaN where no name on the path tells."""
    out = np.full(len(found), np.nan)
    for i, (_, _, kinds, _) in enumerate(found):
        if kinds:
            out[i] = float(kinds == {0})
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output for each block of a sequence."""

    def __init__(self, width: int = _WIDTH, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = [random.normal(0, 0.2, (width + hidden + 1, 4 * hidden)) for _ in range(2)]
        for w in self.weights:
            w[-1, hidden:2 * hidden] = 1  # remember at first
        self.weights.append(random.normal(0, 0.2, 2 * hidden + width + 1))

    def _direction(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool):
        steps, rows, _ = x.shape
        h = np.zeros((rows, self.hidden))
        c = np.zeros_like(h)
        out, saved = np.zeros((steps, rows, self.hidden)), []
        for t in range(steps):
            z = np.concatenate([x[t], h, np.ones((rows, 1))], axis=1)
            gates = z @ w
            i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, :3 * self.hidden], -30, 30))), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden:])
            m = mask[t][:, None]
            new = f * c + i * g
            if keep:
                saved.append((z, i, f, o, g, c, np.tanh(new), m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            out[t] = h
        return out, saved

    def _back(self, saved: list, grad: np.ndarray, w: np.ndarray) -> np.ndarray:
        total, n = np.zeros_like(w), self.hidden
        dh = np.zeros(grad.shape[1:])
        dc = np.zeros_like(dh)
        for t in range(len(saved) - 1, -1, -1):
            z, i, f, o, g, c, tanh, m = saved[t]
            dh = dh + grad[t]
            inner = dh * m
            dnew = dc * m + inner * o * (1 - tanh ** 2)
            dgates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), inner * tanh * o * (1 - o),
                                     dnew * i * (1 - g ** 2)], axis=1)
            total += z.T @ dgates
            dh = np.where(m, (dgates @ w.T)[:, -n - 1:-1], dh)
            dc = np.where(m, dnew * f, dc)
        return total

    def scores(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Scores of padded sequences (steps x rows x width), above 0 for main."""
        forward, a = self._direction(x, mask, self.weights[0], keep)
        backward, b = self._direction(x[::-1], mask[::-1], self.weights[1], keep)
        joined = np.concatenate([forward, backward[::-1], x, np.ones((*x.shape[:2], 1))], axis=2)
        return joined @ self.weights[2], (joined, a, b)

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 250, rows: int = 32, seed: int = 1) -> None:
        """Trains with Adam on (features, labels) of pages; NaN labels don't count."""
        random = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            chosen = [vary(*pages[k], random) for k in random.integers(0, len(pages), rows)]
            x, mask = pad([c[0] for c in chosen])
            y = pad([c[1][:, None] for c in chosen])[0][..., 0]
            score, (joined, a, b) = self.scores(x, mask, keep=True)
            told = mask & ~np.isnan(y)
            slope = np.where(told, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - np.nan_to_num(y), 0) / max(1, told.sum())
            dh = slope[..., None] * self.weights[2][:2 * self.hidden]
            gradients = [self._back(a, dh[..., :self.hidden], self.weights[0]),
                         self._back(b, dh[::-1, :, self.hidden:], self.weights[1]),
                         np.einsum("tr,trw->w", slope, joined)]
            for w, g, (m, v) in zip(self.weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stacks sequences as steps x rows x width, with a mask of real steps."""
    steps = max(map(len, sequences))
    x = np.zeros((steps, len(sequences), sequences[0].shape[1]))
    mask = np.zeros((steps, len(sequences)), bool)
    for k, s in enumerate(sequences):
        x[:len(s), k] = s
        mask[:len(s), k] = True
    return x, mask


def vary(x: np.ndarray, y: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A changed copy of a page: its surroundings become other kinds, some of
    its blocks move into an element inside the article, and a few pages lose
    the name of the element that holds their main text."""
    x, y = x.copy(), y.copy()
    other = np.flatnonzero(y == 0)
    if len(other):
        swap = np.concatenate([[0], random.permutation(_OUTSIDE)])
        x[np.ix_(other, np.arange(len(KINDS)))] = x[np.ix_(other, swap)]
        inside = other[random.random(len(other)) < 0.3]
        x[inside, 0] = 1
        order = np.arange(len(y), dtype=float)
        moved = other[random.random(len(other)) < 0.3]
        order[moved] = random.uniform(0, len(y), len(moved))
        order = np.argsort(order, kind="stable")
        x, y = x[order], y[order]
    main = np.flatnonzero(y == 1)
    if len(main) and random.random() < 0.3:
        copied = random.choice(main, max(1, len(main) // 4))
        extra, kind = x[copied].copy(), random.choice(_OUTSIDE)
        extra[:, kind] = 1
        at = int(random.integers(0, len(y) + 1))
        x = np.concatenate([x[:at], extra, x[at:]])
        y = np.concatenate([y[:at], np.zeros(len(extra)), y[at:]])
    if random.random() < 0.3:
        x[:, 0] = 0
    return x, y


def learn(pages: DataFrame) -> BlockLabeller:
    """A labeller trained on at most ``TRAINING_PAGES`` pages (``page_id,
    html``), chosen by a hash of ``page_id``; of pages that share an id, one is
    used.  If no element of these says what it holds, the labeller keeps all
    blocks."""
    chosen = (pages.where(F.col("html").isNotNull()).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES))

    def prepare(batches):
        for batch in batches:
            ids, out = [], []
            for page, value in zip(batch.column("page_id"), batch.column("html"), strict=True):
                found = blocks(value.as_py())
                if found:
                    # Both ends of a long page, where its surroundings are.
                    ids.append(page.as_py())
                    half = TRAINING_BLOCKS // 2
                    found = found if len(found) <= TRAINING_BLOCKS else found[:half] + found[-half:]
                    out.append(np.column_stack([features(found), known_labels(found)]).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("page_id").type), pa.array(out, pa.binary())],
                                             ["page_id", "x"])

    rows = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("page_id", "html")
            .mapInArrow(prepare, f"page_id {pages.schema['page_id'].dataType.simpleString()}, x binary")
            .groupBy("page_id").agg(F.min("x").alias("x")).toArrow().column("x").to_pylist())
    examples = [np.frombuffer(r, np.float32).reshape(-1, _WIDTH + 1) for r in sorted(rows)]
    model = BlockLabeller()
    examples = [(e[:, :-1].astype(float), e[:, -1].astype(float)) for e in examples]
    if any((~np.isnan(y)).any() for _, y in examples):
        model.fit(examples)
    else:
        model.weights[-1][:] = 0
        model.weights[-1][-1] = 1
    return model


def main_text(found: list, score: np.ndarray) -> str:
    """The blocks that the labeller keeps, joined by an empty line."""
    return "\n\n".join(b[0] for b, s in zip(found, score, strict=True) if s > 0)


def extract(pages: DataFrame, model: BlockLabeller, rows: int = 64) -> DataFrame:
    """Adds ``text``, the main text, and ``n_chars`` to the columns of ``pages``.

    The whole html is read.  A page that is null, empty or without visible
    text gets an empty text.  Character references are decoded, and white
    space within a block becomes one space.  Repeated rows get the same text,
    and an empty table gives an empty result.  Existing columns named ``text``
    and ``n_chars`` are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    schema = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def work(batches):
        labeller = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                found = [blocks(v.as_py()) for v in batch.column("html")]
                texts = [""] * len(found)
                order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
                while order:
                    n = min(16, max(1, BLOCKS_AT_ONCE // len(found[order[-1]])))
                    part, order = order[-n:], order[:-n]
                    score, _ = labeller.scores(*pad([features(found[i]) for i in part]))
                    for column, i in enumerate(part):
                        texts[i] = main_text(found[i], score[:len(found[i]), column])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])

    return pages.select(*kept).mapInArrow(work, schema)
