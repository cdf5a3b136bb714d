"""Parse an HTML page into a sequence of text blocks. Unclosed, unmatched and misnested tags are tolerated."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple, Self

# Elements whose content is never page text.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe"

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | ({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits. Eight significant digits already exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Layout tags structure the page, and prose tags only structure the text within it. Both end a block.
_LAYOUT_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _PROSE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)

# Classes with these prefixes describe an element's contents or an article's topic, not the element's role.
_CONTENT_PREFIXES = ("has-", "no-", "with-")
_TOPIC_PREFIXES = ("category-", "tag-", "topic-")


class Block(NamedTuple):
    """A block of text and its context in the page.

    `container` is the id of the enclosing layout element; siblings with the same tag and class share an id.
    `article` is the container id of the nearest `article` or `main` element, or 0. `furniture` flags boilerplate.
    """

    text: str
    tag: str
    container: int
    article: int
    furniture: bool
    link_chars: int


class Template(NamedTuple):
    """Hashes of the layout elements enclosing the main content (`frame`), and of their siblings as well (`layout`)."""

    frame: int
    layout: int


class _Element(NamedTuple):
    """An open element. `sidelined` flags boilerplate not caused by a form, as some sites wrap the whole page in one."""

    tag: str
    container: int = 0
    article: int = 0
    furniture: bool = False
    sidelined: bool = False
    muted: bool = False


def page_blocks(html: str, use_markup: bool = True) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    If wrapper elements make the whole page look like boilerplate, it is reparsed with those wrappers exempted.
    """
    return _parse_html(html, use_markup).blocks


def blocks_and_template(
    html: str, use_markup: bool = True
) -> tuple[list[Block], Template]:
    """Return the `page_blocks` result and the page's template, which ignores digits and topics in class names."""
    parser = _parse_html(html, use_markup)
    return parser.blocks, parser.template()


def _parse_html(html: str, use_markup: bool) -> "_Reader":
    parser = _Reader(use_markup).read(html)
    if all(block.furniture for block in parser.blocks) and (
        wrappers := parser.wrappers()
    ):
        parser = _Reader(use_markup, wrappers).read(html)
    return parser


def _element_label(tag: str, names: str | None) -> str:
    stable_names = {
        name
        for name in (names or "").split()
        if not name.startswith(_CONTENT_PREFIXES + _TOPIC_PREFIXES)
    }
    return " ".join(
        [tag, *sorted({re.sub("[0-9]+", "", name) for name in stable_names})]
    )


class _Reader:
    def __init__(
        self,
        use_markup: bool,
        exempt_wrappers: frozenset[tuple[str, int]] = frozenset(),
    ):
        self.blocks: list[Block] = []
        self._use_markup = use_markup
        self._excused = exempt_wrappers
        self._around_title: dict[bool, list[_Element]] = {}
        self._form_holds_furniture = False
        self._stack = [_Element("")]
        self._open = Counter()
        self._containers = {}
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def read(self, html: str) -> Self:
        parts = iter([*_MARKUP_PATTERN.split(html), None, None, None, None])
        for text, _, closing, tag, attributes in zip(parts, parts, parts, parts, parts):
            if text:
                self.add_text(text)
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
        self.end_block()
        return self

    def wrappers(self) -> frozenset[tuple[str, int]]:
        """Return `(tag, container)` for the elements that wrap the main content.

        These are the `div` and `section` ancestors of an article with an `h1`, or a form with an `h1` and boilerplate.
        """
        if ancestors := self._around_title.get(True):
            wrappers = [
                element
                for element in ancestors
                if element.tag in ("div", "section") and not element.article
            ]
        else:
            forms = [
                element
                for element in self._around_title.get(False, ())
                if element.tag == "form"
            ]
            wrappers = forms[:1] if self._form_holds_furniture else []
        return frozenset((element.tag, element.container) for element in wrappers)

    def template(self) -> Template:
        """Fingerprint the layout around the main content, ignoring the elements inside it.

        The main content is the longest declared article, falling back to the container with the most non-link text.
        """
        prose_chars = Counter()
        for block in self.blocks:
            if not block.furniture:
                prose_chars[bool(block.article), block.article or block.container] += (
                    len(block.text) - block.link_chars
                )
        _, container = max(
            prose_chars, key=lambda key: (key[0], prose_chars[key]), default=(False, 0)
        )
        container_keys = list(self._containers)
        ancestors = {}
        while container:
            container, tag, names, _ = container_keys[container - 1]
            ancestors[container] = _element_label(tag, names)
        siblings = {
            _element_label(tag, names)
            for parent, tag, names, _ in container_keys
            if parent in ancestors
        }
        return Template(
            *(
                zlib.crc32(">".join(labels).encode())
                for labels in (ancestors.values(), sorted(siblings))
            )
        )

    def add_text(self, text: str) -> None:
        if not self._stack[-1].muted:
            self._texts.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link * len(self._texts[-1])
            self._after_break = self._after_break and text.isspace()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                parent = next(
                    element for element in reversed(self._stack) if not element.muted
                )
                self.blocks.append(
                    Block(text, *parent[:4], min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars, self._in_link = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self.end_block()
        if is_block and (
            self._stack[-1].tag == "p"
            or self._stack[-1].tag == tag in _CLOSED_BY_SIBLING
        ):
            self._pop()
        if tag == "br":
            self.add_text(" ")
            self._after_break = True
        self._in_link |= tag == "a"
        if tag in _VOID_TAGS or not is_block and attributes.endswith("/"):
            return

        _, container, article, is_boilerplate, in_flagged, skip_text = self._stack[-1]
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        is_flagged = self._use_markup and self._is_furniture(tag, attrs)
        if is_block:
            is_main = "main" in (tag, attrs.get("role"))
            is_article = self._use_markup and (is_main or tag == "article")
            if tag in _LAYOUT_TAGS or is_flagged or is_article:
                container_key = (
                    container,
                    tag,
                    attrs.get("class") or attrs.get("id"),
                    is_article and len(self._containers),
                )
                container = self._containers.setdefault(
                    container_key, len(self._containers) + 1
                )
            if (tag, container) not in self._excused:
                in_flagged = is_flagged or in_flagged and not is_main
                is_boilerplate = (
                    in_flagged
                    or self._use_markup
                    and tag == "form"
                    or is_boilerplate
                    and not is_article
                )
            if tag == "h1" and bool(article) not in self._around_title:
                self._around_title[bool(article)] = self._stack.copy()
            self._form_holds_furniture |= is_flagged and self._open["form"] > 0
            self._push(
                _Element(
                    tag,
                    container,
                    container if is_article else article,
                    is_boilerplate,
                    in_flagged,
                    skip_text,
                )
            )
        elif is_flagged or self._open[tag]:
            self._push(
                _Element(tag, container, article, is_boilerplate, in_flagged, True)
            )

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        outside_article = not self._stack[-1].article
        # A nested article is treated as a comment on the outer article.
        if (
            tag in _BOILERPLATE_TAGS
            or tag == "header"
            and outside_article
            or tag == "article"
            and self._open[tag]
        ):
            return True
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return True
        names = " ".join(
            [attrs[name] for name in ("class", "id", "role") if name in attrs]
        ).split()
        if not names or tag in ("html", "body", "main") or attrs.get("role") == "main":
            return False
        ignored_prefixes = _CONTENT_PREFIXES + (
            _TOPIC_PREFIXES if tag == "article" else ()
        )
        words = {
            word
            for name in names
            if not name.startswith(ignored_prefixes)
            for word in re.split("[-_]", name)
        }
        return (
            not words.isdisjoint(_BOILERPLATE_KEYWORDS)
            or "header" in words
            and outside_article
        )

    def _push(self, element: _Element) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag
