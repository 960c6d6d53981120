"""Main text of web pages by two passes over their text blocks.

Pass one decides blocks by their surroundings, length, share of stop words and share of
linked text.  Pass two gives each block left open, mostly a short one, the label of its
nearest decided neighbour in the same part of the page.

Marks of menus, side columns and the like count for all they hold, unless it is the page: an
element around nearly all running text is a wrapper, whatever its name says.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was
    were which with you au aux avec ce ces dans de des du elle en est et il la le les ne nous ou par pas pour que qui sa
    se ses son sur un une vous als am auf aus bei das dass dem den der des die durch ein eine einen einer es für ich im
    ist mit nach nicht oder sich sie sind und von war wie wird zu zum al como con del el ella es esta fue las lo los más
    no para pero por se su sus sin son una y""".split()
)
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("head title script style noscript template svg math iframe object select option button textarea canvas audio video".split())
#: Elements that can stand in a page's head; any other one ends it, as does text.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements and words in class, id or role that mark what surrounds the main text.
FRAME_TAGS = frozenset("nav footer aside form menu dialog".split())
FRAME_WORDS = frozenset(
    """ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo promotion related reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Elements and words that mark the main text itself.
MAIN_TAGS = frozenset(["article", "main"])
MAIN_WORDS = frozenset("article body content entry main post story".split())
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open one of those named, unless one of the last group lies between.
CLOSES = {tag: (frozenset(["p"]), frozenset("button td th caption".split())) for tag in BLOCK_TAGS - frozenset("body caption html legend li dt dd summary tbody td tfoot th thead tr".split())} | {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "a": (frozenset(["a"]), frozenset("td th caption".split())),
}
#: Words that an id can have besides those above and still only name a frame.
PLAIN_WORDS = frozenset("area bar block bottom box buttons container inner left link links list main outer panel right section site top wrap wrapper".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

LONG_CHARS = 140  # a block this long with enough stop words is text
STOP_SHARE = 0.2
LINK_SHARE = 0.5  # above it a block is a menu or a list of links
SENTENCE_CHARS = (8, 400)  # fewest and most characters of a sentence on average
WRAPPER_SHARE = 0.8  # of the page's running text; an element with as much is no frame

_NAME_PART = re.compile(r"[\s_-]+")
_SENTENCE_END = re.compile(r"[.!?…։۔।]+(?=[\s\"'”’»)]|$)|[。！？]")


@dataclass
class _Mark:
    """An element that says what the text in it is."""

    above: int  # number of the mark around it
    kind: str  # "main", "frame", or "" for the page itself
    tag: str = ""
    holds_main: bool = False  # whether a main element is in it


@dataclass
class _Block:
    mark: int  # number of the innermost mark around it
    goes_on: bool  # whether only a mark parts it from the block before
    text: list[str] = field(default_factory=list)
    linked: int = 0
    part: int = 0  # number of the surrounding main or frame element; 0 outside of them
    kind: str = ""


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text and notes where each one stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # (tag, hidden, mark)
        self.open_tags: Counter[str] = Counter()
        self.marks = [_Mark(0, "")]
        self.blocks: list[_Block] = []
        self.fresh = True

    def _kind(self, tag: str, attrs: list) -> str:
        """What an element says about itself: "hidden", "frame", "main" or nothing."""
        named = dict(attrs)
        style = (named.get("style") or "").replace(" ", "").lower()
        if tag in HIDDEN_TAGS or "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in style:
            return "hidden"
        if tag in FRAME_TAGS or tag == "header":
            return "frame"
        if tag in MAIN_TAGS:
            return "main"
        if attrs and tag not in ("html", "body"):
            words, name = (set(_NAME_PART.split(" ".join(named.get(k) or "" for k in keys).lower())) for keys in (("class", "role"), ("id",)))
            # An id often is the heading's text; it marks a frame only if it says nothing else.
            if tag in HEADING_TAGS or any(part and part not in FRAME_WORDS | PLAIN_WORDS and not part.isdigit() for part in name):
                name = name - FRAME_WORDS
            words |= name
            if words & FRAME_WORDS and not ({"content", "main"} & words):
                return "frame"
            if words & MAIN_WORDS:
                return "main"
        return ""

    def _mark(self, tag: str, kind: str) -> int:
        above = self.open[-1][2]
        if not kind:
            return above
        self.marks.append(_Mark(above, kind, tag))
        while tag == "main" and above and not self.marks[above].holds_main:
            self.marks[above].holds_main = True
            above = self.marks[above].above
        return len(self.marks) - 1

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.fresh = True
        if tag in VOID_TAGS:
            if tag == "br" and self.blocks and not self.fresh:
                self.blocks[-1].text.append(" ")
            return
        if tag in CLOSES:
            self._end_open(*CLOSES[tag])
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.handle_endtag("head")
        kind = "hidden" if self.open[-1][1] else self._kind(tag, attrs)
        self.open.append((tag, True, 0) if kind == "hidden" else (tag, False, self._mark(tag, kind)))
        self.open_tags[tag] += 1

    def _end_open(self, tags: frozenset[str], between: frozenset[str]) -> None:
        """Ends the innermost open element of ``tags``, whose end tag was left out."""
        if any(self.open_tags[tag] for tag in tags):
            for tag, _, _ in reversed(self.open):
                if tag in tags:
                    self.handle_endtag(tag)
                if tag in tags or tag in between:
                    return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.fresh = True
        closed = ""
        while self.open_tags[tag] and closed != tag:
            closed, _, _ = self.open.pop()
            self.open_tags[closed] -= 1

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if IE]>`` mean nothing in HTML: they end with the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        _, hidden, mark = self.open[-1]
        if hidden:
            return
        if self.fresh or self.blocks[-1].mark != mark:
            if self.fresh and not data.strip():
                return
            self.blocks.append(_Block(mark, not self.fresh))
            self.fresh = False
        block = self.blocks[-1]
        block.text.append(data)
        if self.open_tags["a"]:
            block.linked += len(data)


def _is_running_text(text: str) -> bool:
    """Whether a text is long and has as many stop words as sentences have.

    In a language without known stop words it has to consist of sentences of common lengths.
    """
    if len(text) < LONG_CHARS:
        return False
    words = text.lower().split()
    if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    sentences = len(_SENTENCE_END.findall(text))
    return sentences > 1 and SENTENCE_CHARS[0] <= len(text) / sentences <= SENTENCE_CHARS[1]


def _placed(marks: list[_Mark], blocks: list[_Block]) -> list[_Block]:
    """The blocks with their part and kind, those in one part that only a mark parts made one."""
    running, main = [0] * len(marks), [0] * len(marks)  # characters in each mark, and those of them marked as main text
    for block in blocks:
        text = " ".join("".join(block.text).split())
        if block.linked <= LINK_SHARE * len(text) and _is_running_text(text):
            running[block.mark] += len(text)
    for k in range(len(marks) - 1, 0, -1):
        running[marks[k].above] += running[k]
        main[marks[k].above] += {"main": running[k], "frame": 0}[marks[k].kind]
    places, elsewhere = [(0, "")], main[0]
    for k, mark in enumerate(marks[1:], 1):
        part, kind = places[mark.above]
        own = mark.kind
        if own == "frame" and kind != "frame":
            most = mark.tag not in FRAME_TAGS - {"form"} | {"header"} and not elsewhere and running[k] > WRAPPER_SHARE * running[0]
            if mark.holds_main or most:
                own, elsewhere = kind, elsewhere + main[k]
            elif mark.tag == "header" and kind == "main":
                own = kind
        elif kind == "frame":
            own = kind
        places.append((part, kind) if own == kind else (k, own))
    placed: list[_Block] = []
    for block in blocks:
        block.part, block.kind = places[block.mark]
        if block.goes_on and placed and placed[-1].part == block.part:
            placed[-1].text += block.text
            placed[-1].linked += block.linked
        else:
            placed.append(block)
    return placed


def _first_label(block: _Block, text: str) -> bool | None:
    """True for main text, False for the rest, None where pass two decides."""
    if block.kind == "frame":
        return False
    if block.linked > LINK_SHARE * len(text):
        return None if block.kind == "main" else False
    return True if _is_running_text(text) else None


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, " ".join("".join(b.text).split())) for b in _placed(parser.marks, parser.blocks)]
    blocks = [(b, text) for b, text in blocks if text]
    labels = [_first_label(b, text) for b, text in blocks]
    decided: dict[int, list[int]] = {}
    for at, ((block, _), label) in enumerate(zip(blocks, labels)):
        if label is not None:
            decided.setdefault(block.part, []).append(at)
    kept = []
    for at, ((block, text), label) in enumerate(zip(blocks, labels)):
        if label is None:
            # Of two neighbours equally near, main text wins; a part without any goes by its kind.
            near = min(decided.get(block.part, []), key=lambda x: (abs(x - at), not labels[x]), default=None)
            label = block.kind == "main" if near is None else labels[near] or block.kind == "main"
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` without the html and with its main text in ``output``.

    Null and empty pages have an empty text; repeated rows stay; broken markup is read as
    far as it goes.  An earlier column named ``output`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages):
        return pages.map(main_text)

    return pages.withColumn(output, extracted(F.col(html_column))).drop(*({html_column} - {output}))
