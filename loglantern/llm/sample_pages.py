"""Synthetic labelled pages in common site layouts, used as seed training data for extraction.

Each page is assembled at random from conventionally named components filled with placeholder
text. An element labelled `content` is main content, except for descendants labelled `other`.
"""

import random
from collections.abc import Callable, Iterator

LABEL_ATTRIBUTE = "data-extraction-label"

# Tags and class names commonly used for the boilerplate around an article.
_NAVIGATION_NAMES = (
    "<nav> <menu> breadcrumb breadcrumbs menu nav navbar navigation pagination related share "
    "social toolbar"
)
_NOTICE_NAMES = (
    "<dialog> ad ads advert advertisement adverts alert banner consent cookie cookies modal notice "
    "popup promo sponsor sponsored"
)
_PANEL_NAMES = "<aside> <footer> complementary contentinfo footer sidebar widget"
_FORM_NAMES = "<form> <button> <select> <svg> <template> newsletter signup subscribe"
_COMMENT_NAMES = "comment comments discussion disqus replies respond"
_HEADER_NAMES = "<header> <header> banner header masthead"
# Class names for the article and its wrappers, and generic prefixes and suffixes.
_ARTICLE_NAMES = "article body content entry main post story text"
_WRAPPER_NAMES = "container content-sidebar-wrap has-sidebar layout no-ads page row with-comments wrap"
_NAME_AFFIXES = "area bar block bottom box container inner item left list right site slot top wrapper"
# Topic names that appear in classes and ids within the main content.
_TOPIC_NAMES = "related-work share-prices social-history background results"


def generate_sample_pages(count: int = 800) -> Iterator[str]:
    """Generate `count` labelled pages deterministically."""
    return (_PageGenerator(seed).page() for seed in range(count))


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)

    def page(self) -> str:
        header = self._some(self._masthead, 0.7) + self._furniture(3)
        main_html = self._article() + self._some(self._thread, 0.6) + self._furniture(2)
        if self._chance.random() < 0.4:
            tag = self._pick("div div section x-app")
            class_name = self._pick_of(
                self._pick(_WRAPPER_NAMES), self._pick(_WRAPPER_NAMES), self._coined()
            )
            main_html = f'<{tag} class="{class_name}">{main_html}</{tag}>'
        body = header + main_html + self._furniture(2)
        return (
            f"<body>{body}</body>"
            if self._chance.random() < 0.9
            else f"<form>{body}</form>"
        )

    def _article(self) -> str:
        title = f"<h1>{self._words(8)}</h1>"
        title = self._pick_of(
            title,
            title,
            "",
            f"<header>{title}</header>",
            f'<div class="post-header">{title}</div>',
        )
        blocks = [self._block() for _ in range(self._chance.randint(0, 5))]
        for _ in range(self._chance.choice([0, 0, 1, 2])):
            blocks.insert(self._chance.randint(0, len(blocks)), self._part(bare=0))
        text = (
            self._paragraphs(2)
            + "".join(blocks)
            + self._some(self._thread, 0.1, bare=0)
        )
        tag = self._pick("article article main div div div section")
        post_classes = f"post tag-{self._pick(_NAVIGATION_NAMES).strip('<>')}"
        classes = self._pick_of(
            "", self._coined(), self._coined(), self._name(_ARTICLE_NAMES), post_classes
        )
        start_tag = f'<{tag} class="{classes}" {LABEL_ATTRIBUTE}="content">'
        if tag == "div" and self._chance.random() < 0.3:
            return (
                f'<div {LABEL_ATTRIBUTE}="content">{title}</div>{start_tag}{text}</div>'
            )
        return f"{start_tag}{title}{text}</{tag}>"

    def _block(self) -> str:
        row = f"<tr><td>{self._words(2)}</td><td>{self._words(3)}</td></tr>"
        inline_tag = self._pick("a b em code span")
        class_attr = (
            f'class="{self._pick_of(self._coined(), self._name(_ARTICLE_NAMES))}"'
        )
        tag = self._pick("div figure h2 h3 ol p pre section span table ul x-part")
        inner_html = self._pick_of(
            self._words(20), "a b" if tag == "p" else self._paragraphs(2)
        )
        section_html = f"<h2>{self._words(4)}</h2>{self._paragraphs(2)}"
        return self._pick_of(
            self._paragraphs(3),
            f"<p>{self._words(30)} <{inline_tag} {class_attr}>a b</{inline_tag}><br>{self._words(9)}</p>",
            *[f"<{tag} {class_attr}>{inner_html}</{tag}>"] * 4,
            f"<table>{row * self._chance.randint(1, 6)}</table>",
            f"<ul>{f'<li>{self._words(8)}</li>' * 3}</ul>",
            f'<blockquote class="quote">{self._words(20)} <a class="source">a</a></blockquote>',
            f'<section id="{self._pick(_TOPIC_NAMES)}">{section_html}</section>',
        )

    def _furniture(self, max_count: int) -> str:
        return "".join(self._part() for _ in range(self._chance.randint(0, max_count)))

    def _part(self, bare: float = 0.25) -> str:
        panel = f"<h3>{self._words(3)}</h3>{self._pick_of(self._links(), self._paragraphs(2))}"
        notice = self._pick_of(
            self._words(15), self._paragraphs(1), f"<a>{self._words(5)}</a>"
        )
        names, inner_html = self._pick_of(
            (_NAVIGATION_NAMES, self._links()),
            (_NAVIGATION_NAMES, self._pick_of(panel, self._words(5))),
            (_NOTICE_NAMES, notice),
            (_NOTICE_NAMES, notice),
            (_PANEL_NAMES, self._pick_of(panel, notice, f"<article>{panel}</article>")),
            (_FORM_NAMES, f"{notice}<input>"),
        )
        if self._chance.random() < 0.05:
            return f'<div hidden {LABEL_ATTRIBUTE}="other">{inner_html}</div>'
        return self._named(names, inner_html, bare)

    def _masthead(self) -> str:
        tagline = self._pick_of(
            "", self._links(), self._links(), f"<p>{self._words(6)}</p>"
        )
        heading_tag = self._pick("h1 h2 div")
        return self._named(
            _HEADER_NAMES,
            f"<{heading_tag}>{self._words(3)}</{heading_tag}>{tagline}",
            0.05,
        )

    def _thread(self, bare: float = 0.25) -> str:
        tag = self._pick("div div li" if bare else "div article")
        reply = f"<{tag}><div>{self._words(2)}</div><p>{self._words(25)}</p></{tag}>"
        replies = self._pick_of(reply * self._chance.randint(1, 5), self._paragraphs(1))
        if self._chance.random() < 0.2:
            return self._named(
                _COMMENT_NAMES, f"<article>{self._paragraphs(3)}</article>", 0
            )
        return self._named(_COMMENT_NAMES, replies, bare, "ol article")

    def _named(
        self, names: str, inner_html: str, bare: float, extra_tags: str = "span"
    ) -> str:
        name = self._name(names)
        tag = self._pick(f"div div section {extra_tags}")
        if self._chance.random() < bare:
            name, tag = "", "div"
        elif name.startswith("<"):
            name, tag = self._pick_of("", self._pick(_NAME_AFFIXES)), name.strip("<>")
        elif "<" not in inner_html:
            tag = self._pick_of(tag, "p")
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="other">{inner_html}</{tag}>'

    def _name(self, names: str) -> str:
        name = self._pick(names)
        affix = self._pick(f"{_NAME_AFFIXES} {_ARTICLE_NAMES}")
        variants = [name, name, f"{name}-{affix}", f"{affix}-{name}"]
        return name if name.startswith("<") else self._pick_of(*variants)

    def _coined(self) -> str:
        """Return an arbitrary class name, since most real ones are site-specific and uninformative."""
        return self._name(str(self._chance.randrange(1000)))

    def _links(self) -> str:
        links = [f"<a>{self._words(3)}</a>" for _ in range(self._chance.randint(2, 5))]
        return self._pick_of(
            " ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _paragraphs(self, max_count: int) -> str:
        count = self._chance.randint(1, max_count)
        return "".join(f"<p>{'word ' * 20}{self._words(40)}</p>" for _ in range(count))

    def _words(self, max_count: int) -> str:
        return " ".join(["word"] * self._chance.randint(1, max_count))

    def _some(
        self, build_component: Callable[..., str], share: float, **kwargs: float
    ) -> str:
        return build_component(**kwargs) if self._chance.random() < share else ""

    def _pick(self, words: str) -> str:
        return self._chance.choice(words.split())

    def _pick_of(self, *options):
        return self._chance.choice(options)
