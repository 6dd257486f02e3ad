"""A lenient DOM tree built on the standard library's HTML parser. Traversal is iterative, so depth is unlimited."""

import re
from collections import Counter
from html.parser import HTMLParser

from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Tags grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_TAG_START = re.compile("<[A-Za-z/!]")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_STRUCTURAL_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (open tags that it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


class Page(HTMLParser):
    """The parsed elements and visible text of an HTML page.

    Elements are indices into ``tags``, ``attributes`` and ``parents``, in document order, with the body at index 0.
    ``runs`` holds an ``(element index, block index, text)`` tuple for each text run.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.tags, self.parents = ["body"], [0]
        self.attributes: list[dict[str, str | None]] = [{}]
        self.runs: list[tuple[int, int, str]] = []
        self._open = [0]
        self._open_tags = Counter()
        self._unseen = 0
        self._block = 0
        if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
            html = html[: truncated_tag.start()]
        # Unlike browsers, the parser rejects unknown marked sections and overlong numeric character references.
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<! [")))
        self.close()

    def path(self, element: int) -> list[int]:
        """Return an element followed by its ancestors, up to and including the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _STRUCTURAL_TAGS:
            return
        if not self._unseen:
            self._block += tag in BLOCK_TAGS or tag == "br"
            if tag in BLOCK_TAGS:
                self._end({"p"})
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            self.parents.append(self._open[-1])
            self._open.append(len(self.tags))
            self.tags.append(tag)
            self.attributes.append(dict(attrs))
            self._open_tags[tag] += 1
            self._unseen += tag in _INVISIBLE_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        self._block += not self._unseen and (tag in BLOCK_TAGS or tag == "br")

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self.runs.append((self._open[-1], self._block, data))

    def _end(
        self, tags: set[str] | frozenset[str], boundary_tags: set[str] | tuple = ()
    ) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self.tags[self._open[depth]]) in boundary_tags:
                return
            if tag in tags:
                for element in self._open[depth:]:
                    self._open_tags[self.tags[element]] -= 1
                    self._unseen -= self.tags[element] in _INVISIBLE_TAGS
                del self._open[depth:]
                return
