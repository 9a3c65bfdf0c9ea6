"""Take the main text out of web pages.

A page's elements form a tree. Boosted trees give each element the probability that its
text belongs to the article, from how densely its subtree is filled with text and links,
its depth, its siblings, and the words in its tag and attributes. Decoding then picks the
likeliest labelling of the whole tree in which what is taken out of the article stays out,
with everything below it.

The trees learn from pages that mark their article (an article or main element, or
attributes that say so). Each element is shown to them twice more: without its marks, so
that they also learn to do without, and marked as a notice, menu or comment, which then
counts as no article text wherever it stands.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without end tags.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that run on in a line of text; they belong to the block around them.
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small strike strong "
             "sub sup time tt u var wbr math mi mn mo ms mtext mrow msub msup mfrac msqrt rb rp rt".split())
# Elements of their own that run on in a line all the same.
RUNNING = set("span ins del label ruby img".split())
# Elements whose text is never prose.
SILENT = set("head title script style template noscript svg iframe object canvas button select "
             "textarea datalist audio video map".split())
# Elements that end an open paragraph.
BLOCKS = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
             "h5 h6 header hr main menu nav ol p pre section table ul".split())
# Elements that end an open element of the same kind.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}

ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:[\s_-]|$)")
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|"
                   r"footer|header|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|"
                   r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[\s_-]|$)")
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|discussion|disqus|repl(?:y|ies))(?:[\s_-]|$)")
ARTICLE_TAGS, ASIDE_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "menu", "dialog"}
MARKS = 6  # the first features: tag and attribute words, own and inherited
FEATURES = 17


class Page(HTMLParser):
    """The elements of a page, parents first, and its text in reading order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths = ["#page"], [-1], [0]
        self.marks, self.silent = [(False, False)], [False]
        self.comments = [False]
        self.text: list[tuple[int, str, bool]] = []  # element, text, within a link
        self.open, self.inline = [0], []
        self.feed(html)
        self.close()

    def leave(self, tags: set[str], until: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``until`` is nearer."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                del self.open[k:]
                self.inline.clear()
                return
            if tag in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.inline.append(tag)
            return
        if tag not in RUNNING:
            self.text.append((-1, "\n", False))
        if tag in VOID:
            return
        if tag == "body":
            self.leave({"head"}, set())
        if tag in BLOCKS:
            self.leave({"p"}, BLOCKS - {"p"})
        if tag in ITEMS:
            self.leave(ITEMS[tag], LISTS)
        words = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        parent = self.open[-1]
        aside = tag in ASIDE_TAGS or bool(ASIDE.search(words))
        if tag == "header" and any(self.marks[k][0] for k in self.open):
            aside = False  # an article's own header, with its title
        self.marks.append((tag in ARTICLE_TAGS or (not aside and bool(ARTICLE.search(words))), aside))
        self.comments.append(bool(COMMENTS.search(words)))
        self.silent.append(self.silent[parent] or tag in SILENT)
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if tag in INLINE:
            if tag in self.inline:
                self.inline.remove(tag)
            return
        inline = list(self.inline)
        if tag not in RUNNING:
            self.text.append((-1, "\n", False))
        self.leave({tag}, {"body"} if tag != "html" else set())
        if tag in RUNNING:
            self.inline = inline

    def handle_data(self, data):
        self.text.append((self.open[-1], data, "a" in self.inline))


def features(page: Page) -> np.ndarray:
    """One row of numbers per element."""
    count = len(page.tags)
    own, links, stops, before = (np.zeros(count) for _ in range(4))
    seen = 0
    for element, text, linked in page.text:
        if element >= 0 and not page.silent[element]:
            size = len(text.strip())
            if not own[element]:
                before[element] = seen
            own[element] += size
            links[element] += size * linked
            stops[element] += text.count(".") + text.count(",")
            seen += size
    text, linked, ends, below = own.copy(), links.copy(), stops.copy(), np.ones(count)
    children, same, holds, titled = np.zeros(count), {}, np.zeros(count, bool), np.zeros(count, bool)
    article, aside = np.zeros(count), np.zeros(count)
    for k in range(count - 1, 0, -1):
        parent = page.parents[k]
        for total in (text, linked, ends, below):
            total[parent] += total[k]
        children[parent] += 1
        holds[parent] |= holds[k] or page.tags[k] in ARTICLE_TAGS
        titled[parent] |= titled[k] or page.tags[k] in ("h1", "main")
        same[parent, page.tags[k]] = same.get((parent, page.tags[k]), 0) + 1
    # A form is no article text, unless it goes around an article or most of the page.
    outside = [mark[1] or (tag == "form" and not holds[k] and text[k] <= text[0] / 2)
               for k, (mark, tag) in enumerate(zip(page.marks, page.tags))]
    # Everything among readers' comments is one, whatever it is called; what goes around the title is none of them.
    comments = np.array(page.comments) & ~titled
    for k in range(count):
        parent = max(page.parents[k], 0)
        comments[k] |= comments[parent]
        article[k] = page.marks[k][0] or article[parent]
        # Marks of the article's surroundings do not reach into an article below them.
        aside[k] = outside[k] or comments[k] or (aside[parent] and not page.marks[k][0])
    parents = np.maximum(page.parents, 0)
    tag = np.array([("p" == t) + 2 * (t[:1] == "h" and t[1:].isdigit()) + 3 * (t in ("li", "td", "th", "dd", "dt"))
                    for t in page.tags])
    return np.column_stack([
        [m[0] for m in page.marks], outside, article, aside, tag, tag[parents],
        page.depths, np.log1p(text), np.log1p(own), text / below, linked / np.maximum(text, 1), np.log1p(ends),
        children, children[parents], [same.get((p, t), 0) for p, t in zip(page.parents, page.tags)],
        text / np.maximum(text[parents], 1), before / max(seen, 1)]).astype(np.float64)


def marked(rows: np.ndarray) -> np.ndarray | None:
    """Which elements the page itself marks as article text; None if it marks no article."""
    return (rows[:, 2] > 0) & (rows[:, 3] == 0) if rows[:, 0].any() else None


Tree = list[tuple[int, float, int, int, float]]  # feature (-1: leaf), threshold, left, right, value


def _tree(root) -> Tree:
    nodes: Tree = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append((-1, 0.0, 0, 0, node.prediction()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    add(root)
    return nodes


def learn(pages: DataFrame, sample_pages: int = 1_000, trees: int = 10, depth: int = 4) -> list[tuple[float, Tree]]:
    """Weighted trees fitted on the elements of at most ``sample_pages`` pages that mark their article.

    Without any such page there are no trees, and ``label`` goes by marks alone.
    """
    def examples(batches):
        for batch in batches:
            rows, labels = [], []
            for html in batch.column("html").to_pylist():
                found = features(Page(html))
                label = marked(found)
                if label is not None:
                    bare, outside = found.copy(), found.copy()
                    bare[:, :MARKS] = 0
                    outside[:, 3] = 1
                    rows += [found, bare, outside]
                    labels += [label, label, np.zeros(len(label))]
            table = np.concatenate(rows) if rows else np.empty((0, FEATURES))
            yield pa.record_batch([pa.array(list(table), pa.list_(pa.float64())),
                                   pa.array(np.concatenate(labels).astype(float) if labels else [], pa.float64())],
                                  names=["values", "label"])

    # The sample is chosen by checksum alone, so no task gathers pages it will not learn from,
    # and copies of one page count once. Only pages that seem to mark an article are chosen from.
    may_mark = F.col("html").rlike(r"(?i)<(article|main)\b|(class|id|role)\s*=[^>]*(article|content|entry|main|post|story)")
    ordered = pages.where(may_mark).select("html", F.xxhash64("html").alias("order"))
    last = ordered.select("order").distinct().orderBy("order").limit(sample_pages).agg(F.max("order")).first()[0]
    if last is None:
        return []
    sample = ordered.where(F.col("order") <= last).dropDuplicates(["order"]).select("html").repartition(4)
    rows = sample.mapInArrow(examples, "values array<double>, label double").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return []
        fitted = GBTClassifier(featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(
            rows.select(array_to_vector("values").alias("features"), "label"))
    finally:
        rows.unpersist()
    return [(weight, _tree(tree._call_java("rootNode"))) for weight, tree in zip(fitted.treeWeights, fitted.trees)]


def probabilities(rows: np.ndarray, trees: list[tuple[float, Tree]]) -> np.ndarray:
    """The probability of each element's text to be article text."""
    if not trees:
        return np.where(rows[:, 3] > 0, 0.05, 0.95)
    margin = np.zeros(len(rows))
    for weight, tree in trees:
        groups = [(0, np.arange(len(rows)))]
        while groups:
            node, members = groups.pop()
            feature, threshold, left, right, value = tree[node]
            if feature < 0:
                margin[members] += weight * value
            elif len(members):
                low = rows[members, feature] <= threshold
                groups += [(left, members[low]), (right, members[~low])]
    return 1 / (1 + np.exp(-2 * margin))


def label(page: Page, chance: np.ndarray) -> list[bool]:
    """The likeliest choice of article elements, decoded over the whole tree.

    An element is around the article, in it, or taken out. Around leads to any of the three,
    in to in or out, and out only to out.
    """
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    inside, out = np.log(chance), np.log(1 - chance)
    inside[page.silent] = -math.inf
    around = out.copy()
    for k in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[k]
        inside[parent] += max(inside[k], out[k])
        around[parent] += max(around[k], inside[k], out[k])
        out[parent] += out[k]
    state = ["in" if inside[0] > around[0] else "around"]
    for k in range(1, len(page.tags)):
        above = state[page.parents[k]]
        choices = {"around": (("in", inside[k]), ("out", out[k]), ("around", around[k])),
                   "in": (("in", inside[k]), ("out", out[k])), "out": (("out", 0.0),)}[above]
        state.append(max(choices, key=lambda c: c[1])[0])
    return [s == "in" for s in state]


def with_title(page: Page, rows: np.ndarray, kept: list[bool]) -> list[bool]:
    """Add the last main heading before the article's text, if the article has none and it is no one else's."""
    first = next((k for k, (element, text, _) in enumerate(page.text) if element >= 0 and kept[element] and text.strip()), None)
    if first is None or any(kept[k] for k, tag in enumerate(page.tags) if tag == "h1"):
        return kept
    above = {element for element, _, _ in page.text[:first]}
    titles = [k for k, tag in enumerate(page.tags) if tag == "h1" and not page.silent[k] and not rows[k, 3] and k in above]
    if titles:
        kept = list(kept)
        for k in range(titles[-1], len(kept)):
            kept[k] = kept[k] or k == titles[-1] or (page.parents[k] >= titles[-1] and kept[page.parents[k]]
                                                     and not page.silent[k] and not rows[k, 3])
    return kept


def extract(html: str, trees: list[tuple[float, Tree]]) -> str:
    """The article's text, blocks in page order, white space as single spaces."""
    page = Page(html)
    rows = features(page)
    kept = with_title(page, rows, label(page, probabilities(rows, trees)))
    return " ".join("".join(text for element, text, _ in page.text if element < 0 or kept[element]).split())


def main_texts(pages: DataFrame, trees: list[tuple[float, Tree]]) -> DataFrame:
    """``(page_id, url, text)`` for every row; a NULL or empty page has an empty text.

    Repeated rows are returned each; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [extract(html or "", trees) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
