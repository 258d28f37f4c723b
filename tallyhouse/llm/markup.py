"""Parse HTML into leaf text blocks, each with the path of its ancestor elements."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags grouped by their HTML parsing rules.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes noembed iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "option": {"option"}, "a": {"a"}}
_PAGE_LEVEL_TAGS = frozenset(["html", "head", "body"])

# Tags, and keywords in a class, id or role, that identify a page's article or its boilerplate.
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar topnav widget""".split()
)
# Names such as has-sidebar or tag-cookies describe an element's contents or topic rather than its role.
_MODIFIER_WORDS = frozenset(["category", "has", "no", "tag", "with", "without"])

# A path is a bitmask: these flags in the low bits, followed by hashed tag and class names.
FURNITURE = 1
ARTICLE = 2
ARTICLE_NAME = 4
LINK = 8
MARK_BITS, PATH_BITS = 4, 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?  # a tag and its attributes
        | !-- (?: -?> | .*? (?:--!?>|\Z) )  # a comment
        | [!?/] [^>]*+ >?  # a declaration, or something like one
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Block:
    """A run of text between block-level tags. ``container`` identifies the parent of its enclosing block element."""

    text: str
    link_chars: int
    path: int
    tag: str
    container: int


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    return _BlockParser().read(html or "")


class _BlockParser:
    def __init__(self) -> None:
        # One entry per open element: (tag, path, innermost block's tag, that block's id, that block's container).
        self._stack = [("", 0, "", 0, 0)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._blocks: list[Block] = []

    def read(self, html: str) -> list[Block]:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _PAGE_LEVEL_TAGS:
                continue
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes, position)
            elif not attributes.endswith("/"):
                end_match = re.compile(
                    rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE
                ).search(html, position)
                position = end_match.end() if end_match else len(html)
        self._text(html[position:])
        self._flush()
        return self._blocks

    def _text(self, text: str) -> None:
        self._texts.append(unescape(text))
        if self._stack[-1][1] & LINK:
            self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "br":
            self._texts.append(" ")
            return
        bits = _element_bits(tag, attributes)
        is_void = (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        )
        is_block = tag not in _INLINE_TAGS
        if is_block or bits & FURNITURE and not is_void:
            self._flush()
        if (
            is_block
            and self._stack[-1][2] == "p"
            and tag not in ("button", "label", "select", "svg")
        ):
            self._end("p")
        while (
            open_tag := self._stack[-1][2 if is_block else 0]
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(open_tag)
        if is_void:
            return

        _, path, block_tag, block_id, container = self._stack[-1]
        if path & ARTICLE and tag == "header":
            # A header inside an article holds its title, so it is not boilerplate.
            bits &= ~FURNITURE
        elif tag == "main":
            # Ancestors of <main> are page wrappers rather than boilerplate, even forms or sidebar-named elements.
            path &= ~FURNITURE
        block_context = (
            (tag, element_id, block_id)
            if is_block
            else (block_tag, block_id, container)
        )
        self._stack.append((tag, path | bits, *block_context))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._texts.append(" ")
        elif tag not in _INLINE_TAGS:
            self._flush()
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, path, *_ = self._stack[-1]
            if tag in _INLINE_TAGS and closed_tag not in _INLINE_TAGS:
                return
            if (path ^ self._stack[-2][1]) & FURNITURE:
                self._flush()
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _flush(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, path, tag, _, container = self._stack[-1]
            self._blocks.append(
                Block(text, min(self._link_chars, len(text)), path, tag, container)
            )
        self._texts, self._link_chars = [], 0


def _name_bit(name: str) -> int:
    return 1 << MARK_BITS + zlib.crc32(name.encode()) % (PATH_BITS - MARK_BITS)


def _element_bits(tag: str, attributes: str) -> int:
    bits = _name_bit(tag) | FURNITURE * (tag in _BOILERPLATE_TAGS)
    bits |= ARTICLE * (tag == "article") | ARTICLE_NAME * (tag == "main")
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key == "href" and tag == "a":
            bits |= LINK
        elif key == "hidden" or key == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            bits |= FURNITURE
        elif key in ("class", "id", "role", "itemprop"):
            for name in value.split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
                for word in words if words.isdisjoint(_MODIFIER_WORDS) else ():
                    bits |= _name_bit(word) | FURNITURE * (word in _BOILERPLATE_WORDS)
                    bits |= ARTICLE_NAME * (word in _ARTICLE_WORDS)
    return bits
