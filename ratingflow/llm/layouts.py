"""Pages put together in many layouts, of which it is known what their main text is.

They teach the block labeller.  The words are those of the pages it will read;
the names of elements are the ones that sites commonly use.
"""

from __future__ import annotations

import random

#: Stands before each block of main text.
MAIN = "\ue000"

#: Elements around the main text.
ARTICLES = ("article|main|div class=content|div id=content|div class=post|div class=entry-content|div class=article-body|"
            "section class=story|div id=main|div class=text|div role=main|div class=main-content|section class=article|"
            "div class=post-body|article class=post|div class=page-content|td class=body|div id=article|div class=prose").split("|")
#: Elements that say nothing about their content.
WRAPPERS = ("div|div class=wrapper|div class=container|div id=page|div class=row|div class=col-md-8|section|div class=inner|"
            "div class=layout|div id=wrap|div class=column|div id=app").split("|")
#: Elements around everything else, by kind.
OTHERS = {
    "menu": ("nav|div class=menu|div id=navigation|div class=navbar|div class=nav|div class=breadcrumbs|div class=topbar|"
             "nav class=main-nav|div id=menu|div class=tabs|div class=pagination|div class=toc|div role=navigation"),
    "header": ("header|div class=header|div id=masthead|div class=site-header|div class=logo|div id=header|div class=banner|"
               "header class=page-header|div class=top|div role=banner|div class=hero"),
    "footer": ("footer|div class=footer|div id=footer|div class=site-footer|div class=copyright|div class=legal|"
               "div class=bottom|div role=contentinfo|div class=colophon|div class=imprint"),
    "sidebar": ("aside|div class=sidebar|div id=sidebar|div class=widget|div class=related|div class=recommended|"
                "aside class=side|div class=right-column|div class=tags|div class=share|div class=popular|div class=more|"
                "div class=author-bio|div class=social|div role=complementary|section class=related-posts"),
    "notice": ("div class=cookie-notice|div class=consent|div id=cookies|div class=alert|div class=notice|div class=popup|"
               "div class=gdpr|div class=modal|div class=message|div class=paywall|div role=alert|div class=cookie-banner|"
               "div class=disclaimer|div class=warning|div role=dialog|dialog|noscript|section class=notice"),
    "advert": ("div class=ad|div class=ads|div class=advert|div class=advertisement|div class=sponsored|div class=promo|"
               "div id=ad-top|aside class=ad|div class=sponsor|div class=banner-ad|div class=adsbygoogle|section class=promotion"),
    "form": ("form|form class=search|form class=login|form id=newsletter|div class=subscribe|form class=signup|"
             "div class=newsletter|form class=contact|div class=search-box|fieldset"),
    "comments": ("section class=comments|div id=comments|div class=comments|div class=comment-list|div class=discussion|"
                 "div class=replies|div class=responses|div id=disqus_thread|div class=reader-comments|section id=comments|"
                 "div class=feedback|aside class=comments"),
}
#: Words that such elements often hold.
PHRASES = {
    "menu": "Home|About|Contact|News|Blog|Products|Menu|Next|Previous", "header": "Welcome|Sign in|Search",
    "footer": "© All rights reserved|Privacy policy|Terms of use|Imprint|Copyright",
    "sidebar": "Related articles|Most read|Tags|Share|Read more|Follow us|You may also like",
    "notice": "We use cookies|Accept|This site uses cookies|Please enable JavaScript|Subscribe to read on",
    "advert": "Advertisement|Sponsored|Buy now|Ad", "form": "Subscribe|Email|Search|Log in|Send|Name|Password",
    "comments": "Comments|Reply|says|Leave a comment|Likes",
}


class Layouts:
    """Random pages from the words of a stock of texts."""

    def __init__(self, texts: list[str], seed: int):
        self.random = random.Random(seed)
        self.texts = [t.split() for t in texts if t.strip()] or [["text"]]

    def words(self, least: int, most: int) -> str:
        """Some words in a row from one text of the stock."""
        text = self.random.choice(self.texts)
        size = self.random.randint(least, most)
        at = self.random.randrange(max(1, len(text) - size + 1))
        return " ".join(text[at:at + size]).replace("&", "&amp;").replace("<", "&lt;")

    def inside(self, element: str, content: str) -> str:
        tag, _, attribute = element.partition(" ")
        name, _, value = attribute.partition("=")
        if name and self.random.random() < 0.2:
            value += self.random.choice([" clearfix", " x12", "-wrap", " block", " col-4"])
        return f'<{tag} {name}="{value}">{content}</{tag}>' if name else f"<{tag}>{content}</{tag}>"

    def line(self, kind: str, most: int) -> str:
        return self.random.choice(PHRASES[kind].split("|")) if self.random.random() < 0.3 else self.words(1, most)

    def other(self, kind: str) -> str:
        """Something that is not main text."""
        r = self.random
        links = lambda n: "<ul>" + "".join(f'<li><a href="/">{self.line(kind, 4)}</a></li>' for _ in range(n)) + "</ul>"
        if kind == "menu":
            content = links(r.randint(2, 9)) if r.random() < 0.7 else " ".join(
                f'<a href="/">{self.line(kind, 3)}</a>' for _ in range(r.randint(2, 8)))
        elif kind == "form":
            content = "".join(r.choice(["<label>{}</label><input>", "<button>{}</button>", "<p>{}</p>", "{} <input>"])
                              .format(self.line(kind, 8)) for _ in range(r.randint(1, 4)))
        elif kind == "comments":
            one = r.choice(["<div class=\"comment\"><b>{}</b><p>{}</p></div>", "<li><cite>{}</cite><p>{}</p></li>", "<p>{}: {}</p>",
                            "<article class=\"comment\"><h4>{}</h4><div class=\"comment-content\"><p>{}</p></div></article>",
                            "<div><span>{}</span> {}</div>"])
            content = f"<h3>{self.line(kind, 3)}</h3>" * r.randint(0, 1) + "".join(
                one.format(self.words(1, 2), self.words(2, 60)) for _ in range(r.randint(1, 6)))
        else:
            content = "".join(r.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>", "<a href=\"/\">{}</a>", "<span>{}</span> "])
                              .format(self.line(kind, r.choice([4, 12, 40]))) for _ in range(r.randint(1, 3)))
            content += links(r.randint(2, 6)) if r.random() < 0.3 and kind != "advert" else ""
        element = r.choice(OTHERS[kind].split("|"))
        return self.inside(element, content)

    def some(self, kinds: str, share: float) -> list[str]:
        return [self.other(kind) for kind in kinds.split() if self.random.random() < share]

    def page(self) -> str:
        """One page; each block of its main text begins with the mark."""
        r = self.random
        texts = []
        for _ in range(r.choice([0, 1, 2, 4, 8, 16])):
            form = r.choices(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>",
                              "<p>{}<br>", "<div>{}</div>", "<p><b>{}<br>"], [12, 2, 1, 1, 1, 1, 1, 2])[0]
            texts.append(form.format(MAIN + self.words(1, r.choice([5, 30, 90, 200]))))
        title = r.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>"]).format(MAIN + self.words(1, 9))
        if r.random() < 0.85 or not texts:
            texts.insert(0, title)
        for stray in self.some("advert sidebar notice form menu", 0.08):
            texts.insert(r.randint(1, len(texts)), stray)
        texts += self.some("comments sidebar", 0.1)
        main = "".join(texts)
        if r.random() < 0.93:
            if r.random() < 0.2:
                main = self.inside(r.choice(ARTICLES), main)
            main = self.inside(r.choice(ARTICLES), main)
        before, after = self.some("header menu notice advert form sidebar", 0.45), self.some("comments sidebar advert form notice menu", 0.35)
        r.shuffle(before)
        r.shuffle(after)
        body = "".join([*before, main, *after, *self.some("footer", 0.8)])
        for _ in range(r.choice([0, 0, 1, 2])):
            body = self.inside(r.choice(WRAPPERS), body)
        end = r.choice(["</body></html>", ""])
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}{end}"
