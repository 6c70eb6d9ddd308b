"""Generate labelled web pages for training the main-text extractor when no annotated pages are available.

Each synthetic page surrounds an article with typical boilerplate. Its sections are identified by semantic tags, by
class names or not at all, so that a model has to learn to handle all three cases.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Marks the main text in a labelled page. The value is "yes" or "no", and descendants inherit it unless overridden.
LABEL_ATTRIBUTE = "data-main-text"

# Maps each page section's role to its semantic tag and commonly used class names.
PARTS = {
    "menu": ("nav", ["nav", "main-menu", "navbar", "breadcrumbs", "pagination"]),
    "header": ("header", ["header", "site-header", "masthead", "topbar"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "entry-footer"]),
    "sidebar": (
        "aside",
        ["sidebar", "side", "widget-area", "related-posts", "recommended"],
    ),
    "notice": ("div", ["cookie-banner", "notice", "consent", "alert", "popup"]),
    "advert": ("div", ["ad", "ads", "advert", "sponsored-content", "promo", "ad-slot"]),
    "sharing": ("div", ["share", "social-links", "post-tags"]),
    "signup": ("form", ["newsletter", "search", "login", "subscribe"]),
    "comments": ("section", ["comments", "discussion", "replies", "post-comments"]),
    "comment": ("article", ["comment", "reply", "item"]),
    "article": ("article", ["post", "article", "story", "content", "entry"]),
    "body": ("section", ["entry-content", "article-body", "text", "section"]),
    "frame": (
        "main",
        [
            "main",
            "container",
            "wrapper",
            "page",
            "row",
            "content",
            "layout has-sidebar",
        ],
    ),
}
# Article classes and section ids that look like boilerplate but belong to the main text.
MISLEADING_CLASSES = [
    "has-comments",
    "category-cookies",
    "social-media-news",
    "comments-allowed",
    "ad-free",
]
MISLEADING_IDS = [
    "related-work",
    "legal-issues",
    "side-effects",
    "search-methods",
    "market-share",
]


class _PageGenerator:
    """Generates one random labelled HTML page from a seed."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.uses_tags, self.uses_classes = self.draw.choice(
            [(1, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]
        )
        self.paragraph_words = self.draw.choice(
            [3, 15, 40, 80, 150] if self.is_named else [40, 80, 150]
        )
        self.endings = self.draw.choice(
            [[""] * 8 + [",", "."]] * 6 + [[""], ["!!"], [" |"], ["", "."]]
        )

    @property
    def is_named(self) -> bool:
        return bool(self.uses_tags or self.uses_classes)

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def text(self, typical_words: int) -> str:
        word_count = 1 + int(self.draw.expovariate(1 / typical_words))
        return " ".join(
            "x" * self.draw.randint(2, 9) + self.draw.choice(self.endings)
            for _ in range(word_count)
        )

    def link(self, typical_words: int = 1) -> str:
        return f'<a href="/">{self.text(typical_words)}</a>'

    def links(self, typical_words: int = 1) -> str:
        links = [self.link(typical_words) for _ in range(self.draw.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else self.draw.choice([" ", " | "]).join(links)
        )

    def part(self, role: str, content: str, label: str = "no") -> str:
        semantic_tag, class_names = PARTS[role]
        tag = semantic_tag if self.uses_tags and self.chance(0.85) else "div"
        if self.uses_classes or self.uses_tags and tag in ("div", "section"):
            attribute = self.draw.choice(["class", "id"])
            value = self.draw.choice(class_names)
            if label == "yes" and attribute == "class" and self.chance(0.3):
                value += f" {self.draw.choice(MISLEADING_CLASSES)}"
            elif label == "no" and self.chance(0.08):
                value += "-variant"
            attributes = f' {attribute}="{value}"'
        else:
            attributes = ""
        if label:
            attributes += f' {LABEL_ATTRIBUTE}="{label}"'
        return f"<{tag}{attributes}>{content}</{tag}>"

    def furniture(self, role: str) -> str:
        """Generate a boilerplate section for ``role``."""
        heading = f"<h3>{self.text(2)}</h3>" * self.chance(0.5)
        words = self.draw.choice([6, 15, 60] if self.is_named else [6, 15])
        prose = self.draw.choice(["{}", "<p>{}</p>", "<p>{}</p><p>{}</p>"]).format(
            self.text(words), self.text(words)
        )
        match role:
            case "menu" | "sharing":
                content = self.links()
            case "header":
                site_name = self.draw.choice(
                    ["<h1>{}</h1>", "<div>{}</div>", "{}"]
                ).format(self.link(2))
                content = self.draw.choice(
                    [site_name, f"<h1>{self.text(2)}</h1>"]
                ) + prose * self.chance(0.3)
                content += self.furniture("menu") * self.chance(0.6)
            case "sidebar":
                teaser = self.part(
                    "article", f"<h4>{self.link(5)}</h4><p>{self.text(15)}</p>"
                )
                content = heading + self.draw.choice(
                    [self.links(5), prose + self.links(3), prose, teaser * 3]
                )
            case "signup":
                content = f"{heading}{prose}<label>{self.text(2)}<input></label><button>{self.text(1)}</button>"
                content = f"<form>{content}</form>"
            case "comments":
                templates = ["<div>{0}</div><p>{1}</p>", "{0} {1}", "<p>{1}</p>"]
                template = self.draw.choice(
                    templates if self.is_named else templates[:1]
                )
                comments = (
                    template.format(self.link(), self.text(words))
                    for _ in range(self.draw.randint(1, 8))
                )
                title = self.draw.choice(["<h2>3 Comments</h2>", "<h3>Replies</h3>"])
                if self.chance(0.3):
                    outer = self.draw.choice(["section", "div"])
                    inner = self.draw.choice(["article", "article", "div"])
                    content = title + "".join(
                        f"<{inner}>{comment}</{inner}>" for comment in comments
                    )
                    if self.chance(0.7):
                        return f'<{outer} {LABEL_ATTRIBUTE}="no">{content}</{outer}>'
                    return re.sub(
                        rf"<(h\d|{inner})>", rf'<\1 {LABEL_ATTRIBUTE}="no">', content
                    )
                content = self.draw.choice([heading, title]) + "".join(
                    self.part("comment", text) for text in comments
                )
            case _:
                content = prose + self.draw.choice(
                    ["", self.link(2), self.links(), "<button>x</button>", " &copy; x"]
                )
        return self.part(role, content)

    def some_furniture(
        self, roles: list[str], probability: float, may_be_unnamed: bool = False
    ) -> str:
        sections = [self.furniture(role) for role in roles if self.chance(probability)]
        if may_be_unnamed and self.chance(0.25):
            unnamed_content = self.draw.choice(
                [self.text(12), f"<p>{self.text(20)}</p>", self.links(3)]
            )
            sections.insert(
                self.draw.randint(0, len(sections)), f"<div>{unnamed_content}</div>"
            )
        return "".join(sections)

    def passage(self, paragraph_tag: str) -> str:
        """Generate one block, or a small group of blocks, of article content."""
        prose = self.text(
            self.paragraph_words
        ) + f" {self.link(2)} {self.text(8)}" * self.chance(0.2)
        if self.is_named and self.chance(0.03):
            class_name = self.draw.choice(
                PARTS[self.draw.choice(["advert", "sharing"])][1]
            )
            prose += f' <span class="{class_name}" {LABEL_ATTRIBUTE}="no">{self.text(5)}</span> {self.text(8)}'
        if self.chance(0.75):
            return f"<{paragraph_tag}>{prose}</{paragraph_tag}>"
        items = [self.text(5) for _ in range(self.draw.randint(2, 5))]
        return self.draw.choice(
            [
                f"<h2>{self.text(4)}</h2>",
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<table><tr><td>{'<td>'.join(items)}<tr><td>{'<td>'.join(items)}</table>",
                f"<blockquote><p>{prose}</p></blockquote>",
                f"<blockquote>{prose}</blockquote>",
                f"<pre>{prose}</pre>",
                f"<figure><img><figcaption>{self.text(8)}</figcaption></figure>",
                f"<section><h2>{self.text(4)}</h2><p>{prose}</p></section>",
                f'<section id="{self.draw.choice(MISLEADING_IDS)}"><h2>{self.text(2)}</h2><p>{prose}</p></section>',
                f"<p>{self.link(5) if self.is_named else prose}</p>",
                f"<div><p>{prose}</p></div>",
                f" {prose} ",
            ]
        )

    def article(self) -> str:
        paragraph_tag = "div" if self.chance(0.12) else "p"
        block_count = self.draw.choice(
            [1, 2, 3, 5, 8, 12, 30] if self.is_named else [3, 5, 8, 12, 30]
        )
        blocks = [self.passage(paragraph_tag) for _ in range(block_count)]
        for role in (
            ["advert", "sidebar", "signup", "sharing", "notice"]
            if self.is_named
            else ["signup", "sharing"]
        ):
            if self.chance(0.18):
                blocks.insert(self.draw.randint(0, len(blocks)), self.furniture(role))
        body = "".join(blocks)
        if self.chance(0.35):
            body = self.part("body", body, label="")

        level = self.draw.choice([1, 1, 1, 2])
        headline = (
            f'<h{level} {LABEL_ATTRIBUTE}="yes">{self.text(7)}</h{level}>'
            * self.chance(0.9)
        )
        if self.chance(0.15):
            headline = self.part(
                "header",
                headline + f"<p>{self.link()} {self.text(3)}</p>" * self.chance(0.5),
            )
        footer = self.some_furniture(
            ["sharing", "footer", "comments"], 0.2 * self.is_named
        )
        if self.chance(0.1):
            return headline + self.part("article", body + footer, label="yes")
        return self.part("article", headline + body + footer, label="yes")

    def page(self) -> str:
        main_column = self.article() + self.some_furniture(
            ["advert", "sidebar", "comments"], 0.3, may_be_unnamed=True
        )
        if self.chance(0.5):
            main_column = self.part(
                "frame",
                self.some_furniture(["menu", "advert"], 0.2) + main_column,
                label="",
            )
        columns = [
            main_column,
            self.some_furniture(["sidebar", "advert", "signup"], 0.35),
        ]
        self.draw.shuffle(columns)
        middle = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self.chance(0.1)
            else "".join(columns)
        )
        top = self.some_furniture(
            ["notice", "header", "menu", "advert"], 0.5, may_be_unnamed=True
        )
        bottom = self.some_furniture(
            ["signup", "footer", "notice"], 0.5, may_be_unnamed=True
        )
        content = self.article() if self.chance(0.05) else top + middle + bottom
        if self.chance(0.04):
            content = "".join(self.passage("p") for _ in range(self.draw.randint(1, 3)))
            return f'<html><body {LABEL_ATTRIBUTE}="yes">{content}</body></html>'
        for _ in range(self.draw.choice([0, 0, 0, 1, 1, 3])):
            content = f"<div>{content}</div>"
        return f"<html><body>{f'<form>{content}</form>' if self.chance(0.03) else content}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, page_count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``page_count`` pages in an ``html`` column, one per seed, with their main text labelled."""
    pages = [
        _PageGenerator(seed).page()
        for seed in range(first_seed, first_seed + page_count)
    ]
    return spark.createDataFrame(pa.table({"html": pages}))
