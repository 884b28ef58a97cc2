"""Made-up web pages whose main text is known, to fit a block labeller on.

A page is put together from parts as sites use them: menus, headers, adverts, notices,
sidebars, forms, comments and footers around and inside an article. Tags, class names,
nesting and the languages of the set phrases vary; running text is of invented words.
"""

from __future__ import annotations

import numpy as np

from tripstar.llm.page_text import MARK, BlockLabeller, fit_labeller

# Parts that are not main text: tags, words in class names and ids, set phrases.
PARTS = {
    "menu": (
        "nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs tabs topbar toc",
        "Home|News|Products|About us|Contact|Startseite|Über uns|Kontakt|Accueil|À propos|Inicio|Contacto|Skip to content",
    ),
    "header": ("header div", "header masthead logo branding tagline banner top", "Welcome|Menu|Sign in|Anmelden|Connexion|Buscar"),
    "advert": (
        "div aside section", "ad ads advert advertisement sponsor sponsored promo promotion adsense banner",
        "Advertisement|Sponsored|Anzeige|Publicité|Publicidad|Buy now|Limited offer",
    ),
    "notice": (
        "div section dialog", "cookie cookies notice consent gdpr alert popup modal paywall disclaimer",
        "We use cookies|Accept all|Wir verwenden Cookies|Nous utilisons des cookies|Usamos cookies|This site uses cookies",
    ),
    "sidebar": (
        "aside div section", "sidebar widget related recommended trending popular share social tags archive more",
        "Related articles|Read more|Most read|Share|Mehr zum Thema|À lire aussi|Más leídas|Categories|Follow us",
    ),
    "form": (
        "form div", "form search login signup subscribe newsletter contact register",
        "Search|Email address|Password|Subscribe|Newsletter|Suche|Absenden|Rechercher|Suscribirse|Submit",
    ),
    "comments": (
        "section div ol", "comments comment discussion replies reply respond responses reviews thread",
        "Comments|Reply|Leave a comment|Kommentare|Antworten|Commentaires|Répondre|Comentarios|Responder",
    ),
    "footer": (
        "footer div", "footer copyright legal colophon imprint bottom",
        "© 2024 All rights reserved|Privacy policy|Terms of use|Impressum|Datenschutz|Mentions légales|Aviso legal|Sitemap",
    ),
}
MAIN = "content article post entry main story text body prose page"
# Names that say nothing about what they hold.
PLAIN = "wrapper container row col inner box block section site x1 js grid"


class _Writer:
    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)
        self.letters = "".join(self.rng.choice(list("eeetaaoinsrhldcumfpgwybvké"), 100_000))

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def pick(self, options: str, by: str | None = None) -> str:
        options = options.split(by)
        return options[self.rng.integers(len(options))]

    def prose(self, longest: int) -> str:
        """One word to some sentences; short texts are as common as long ones."""
        count = int(longest ** self.rng.random())
        spans = zip(self.rng.integers(0, 99_980, count).tolist(), self.rng.integers(1, 12, count).tolist())
        text = self.pick(" / / / / / / / / | /!! ", "/").join(self.letters[at : at + size] for at, size in spans)
        text = text.upper() if self.chance(0.05) else text.capitalize()
        return text + self.pick(". . . ? ,") if self.chance(0.8) else text

    def element(self, tag: str, inside: str, names: str = "") -> str:
        attribute = self.pick("class id") if names else ""
        return f'<{tag} {attribute}="{names}">{inside}</{tag}>' if names else f"<{tag}>{inside}</{tag}>"

    def part(self, kind: str) -> str:
        """A part that is not main text; its tag or its name shows what it is, or only its words do."""
        tags, names, phrases = PARTS[kind]
        telling = tags.split()[0] if tags.split()[0] not in ("div", "section") else ""
        texts = [self.pick(phrases, "|") if self.chance(0.4) else self.prose(40) for _ in range(self.rng.integers(1, 8))]
        if kind in ("menu", "footer", "sidebar") and self.chance(0.7):
            texts = [f'<a href="/">{self.pick(phrases, "|") if self.chance(0.4) else self.prose(4)}</a>' for _ in texts]
            inside = self.element("ul", "".join(self.element("li", t) for t in texts))
        elif kind == "comments":
            inside = "".join(self.element(self.pick("div li article"), self.element("b", self.prose(2)) + self.element("p", t)) for t in texts)
        elif kind == "form":
            inside = "".join(self.element(self.pick("label button p option"), t) + "<input>" for t in texts)
        else:
            inside = "".join(self.element(self.pick("p div span h3"), t) for t in texts) if self.chance(0.6) else texts[0]
        if telling and self.chance(0.5):
            return self.element(telling, inside, self.pick(names) if self.chance(0.3) else "")
        name = self.pick(names)
        return self.element(self.pick(tags), inside, name + self.pick("|-list|-item|_box| " + self.pick(PLAIN), "|"))

    def block(self) -> str:
        """One or a few blocks of main text."""
        kind = self.pick("p p p p p p h2 h3 ul ol blockquote pre table figure div open")
        text = MARK + self.prose(100)
        if self.chance(0.05):  # set phrases occur in articles too
            text = MARK + self.pick(PARTS[self.pick(" ".join(PARTS))][2], "|")
        if self.chance(0.2):
            text += f' <a href="/">{self.prose(3)}</a> {self.prose(10)}'
        if kind == "open":
            return f"<p><b>{text}<br>"
        if kind in ("ul", "ol"):
            return self.element(kind, "".join(self.element("li", MARK + self.prose(20)) for _ in range(self.rng.integers(1, 6))))
        if kind == "table":
            return self.element(kind, "".join(f"<tr><td>{MARK}{self.prose(4)}<td>{MARK}{self.prose(4)}" for _ in range(3)))
        if kind == "figure":
            return self.element(kind, "<img>" + self.element("figcaption", text))
        return self.element(kind, text) * (1 if self.chance(0.95) else int(self.rng.integers(2, 12)))

    def wrapped(self, inside: str) -> str:
        while self.chance(0.3):
            inside = self.element("div", inside, self.pick(PLAIN) if self.chance(0.8) else "")
        return inside

    def page(self) -> str:
        title = self.element("h1", MARK + self.prose(15))
        blocks = [title if self.chance(0.8) else self.element("header", title)]
        blocks += [self.block() for _ in range(int(25 ** self.rng.random()))]
        while self.chance(0.5):
            blocks.insert(self.rng.integers(1, len(blocks) + 1), self.part(self.pick("advert sidebar form comments notice footer menu")))
        inside = self.wrapped("".join(blocks))
        kind = self.pick("article article main div div bare")
        if kind != "bare":
            inside = self.element(kind, inside, self.pick(MAIN) if kind == "div" or self.chance(0.4) else "")
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if self.chance(0.45)]
        after = [self.part(k) for k in ("comments", "sidebar", "advert", "form", "notice", "menu") if self.chance(0.25)]
        after += [self.part("footer")] * self.chance(0.8)
        self.rng.shuffle(before)
        return f"<html><body>{self.wrapped(''.join(before) + self.wrapped(inside) + ''.join(after))}</body></html>"


# Pages that the labeller for any site is fitted on.
LEARNED_PAGES = 1_500


def general_labeller(count: int = LEARNED_PAGES) -> BlockLabeller:
    """A labeller for pages of any layout, fitted on ``count`` made-up ones."""
    return fit_labeller(layout_pages(count))


def layout_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` different pages with marked main text; equal for equal seeds."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
