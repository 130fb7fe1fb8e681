"""Hand-written synthetic pages modeled on real sites and held out from training.

In the templates, `{pN}` is an article paragraph, `{hN}` is a short article line, and `{x}` and `{y}` are boilerplate.
"""

import re

from tests.llm.samples import prose

_NAV = '<ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul>'

MISLEADING_MARKUP = {
    "topic as section id": '<section id="social-impact"><h2>{h2}</h2><p>{p3}</p><p>{p4}</p></section>',
    "topics as heading ids": '<h2 id="side-effects">{h2}</h2><p>{p3}</p><h2 id="legal-background">{h3}</h2><p>{p4}</p>',
    "a paragraph that is a link": '<p><a href="/report">{h2}</a></p><p>{p3}</p>',
    "linked sources": '<h2>{h2}</h2><ul><li><a href="/1">{h3}</a></li><li><a href="/2">{h4}</a></li></ul>',
    "run-together comments": '<ol class="commentlist"><li><p>{x}</p></li><li><p>{x}</p></li></ol>',
    "hosted comments": '<div id="disqus_thread"><p>{x}</p><p>{x}</p></div>',
    "foreign comments": '<div class="kommentare"><h3>{y}</h3><p>{x}</p><p>{x}</p></div>',
    "advert between paragraphs": '<ins class="adsbygoogle">{y}</ins><p>{p3}</p>',
    "advert in a paragraph": '<p>{p3} <span class="advert">{y}</span> {+p4}</p>',
    "custom element in a sentence": "<p>{p3} <relative-time>{+h2}</relative-time> {+h3}</p>",
    "highlighted code": '<pre><code>{h2} <span class="comment">{+h3}</span></code></pre><p>{p3}</p>',
}

SITE_TEMPLATES = {
    "blog": f'<div id="page" class="hfeed site"><header id="masthead">{_NAV}</header><div id="primary"><article class='
    '"post type-post category-social tag-cookies"><header class="entry-header">'
    '<h1 class="entry-title">{h1}</h1></header>'
    '<div class="entry-content"><p>{p1}</p><p>{p2}</p><div class="sharedaddy sd-sharing"><h3>Share this</h3>'
    f"{_NAV}</div></div></article>"
    '<div id="comments"><ol><li><p>{x}</p></li></ol></div></div>'
    '<div id="secondary" class="widget-area">{x}</div></div>',
    "encyclopedia": f'<div id="mw-navigation">{_NAV}</div><main id="content"><h1 id="firstHeading">{{h1}}</h1><div id='
    f'"bodyContent"><p>{{p1}}</p><div id="toc" class="toc">{_NAV}</div>'
    '<h2><span id="Popular_culture">{h2}</span></h2>'
    '<p>{p2}</p><h2><span id="Rail_links">{h3}</span></h2><p>{p3}</p></div></main><div id="footer">{y}</div>',
    "paper": f"<nav>{_NAV}</nav><article><h1>{{h1}}</h1>"
    '<section id="related-work"><h2>{h2}</h2><p>{p1}</p></section>'
    '<section id="informed-consent"><h2>{h3}</h2><p>{p2}</p></section><section id="discussion"><h2>{h4}</h2><p>{p3}</p>'
    "<p>{p4}</p></section></article><footer>{y}</footer>",
    "manual": f'<div class="wy-nav-side">{_NAV}</div><div role="main" class="document"><h1>{{h1}}</h1><p>{{p1}}</p>'
    '<div class="highlight"><pre>{h2}</pre></div><p>{p2}</p><dl><dt>{h3}</dt><dd>{p3}</dd></dl></div>'
    '<div role="contentinfo">{y}</div>',
    "components": f"<site-header>{_NAV}</site-header><story-page><h1>{{h1}}</h1><p>{{p1}}</p><amp-ad>{{y}}</amp-ad>"
    "<p>{p2}</p><p>{p3}</p></story-page><comment-thread><p>{x}</p></comment-thread><site-footer>{y}</site-footer>",
    "utility classes": f'<div class="flex px-4">{_NAV}</div><main class="mx-auto"><h1 class="text-xl">{{h1}}</h1>'
    '<p class="mb-4">{p1}</p><p class="mb-4">{p2}</p><blockquote class="pl-2">{p3}</blockquote></main>'
    '<div class="py-8 bg-gray"><a href="/t">Terms</a> {y}</div>',
    "german news": f'<div id="kopf">{_NAV}</div><article><h1>{{h1}}</h1><p class="vorspann">{{p1}}</p><div class='
    '"anzeige">{y}</div><p>{p2}</p></article><div id="leserkommentare"><p>{x}</p></div><div id="fuss">{y}</div>',
    "unnamed replies": f"<nav>{_NAV}</nav><main><h1>{{h1}}</h1><p>{{p1}}</p><p>{{p2}}</p><div class='vx'><h3>{{y}}</h3>"
    + "<div class='vx-i'><div><a href='/u'>Someone</a></div><p>{x}</p></div>" * 3
    + "</div></main>",
    "recipe": f'<header>{_NAV}</header><article id="almond-cookies"><h1>{{h1}}</h1><p>{{p1}}</p>'
    '<ul class="ingredients"><li>{h2}</li><li>{h3}</li></ul><ol class="steps"><li>{p2}</li><li>{p3}</li></ol></article>'
    '<div class="newsletter-cta"><p>{x}</p></div>',
    "teasers": f"<header>{_NAV}</header><main><article><h1>{{h1}}</h1><p>{{p1}}</p><p>{{p2}}</p></article><section>"
    + "<article><h3><a href='/next'>{y}</a></h3></article>" * 3
    + "</section></main>",
    "old tables": f"<center><table><tr><td width=120>{_NAV}</td><td><h1>{{h1}}</h1><font><p>{{p1}}<p>{{p2}}<p>{{p3}}"
    "</font></td></tr></table><small><a href='/m'>Webmaster</a></small></center>",
    "consent wall": '<div id="onetrust-consent-sdk"><p>{x}</p><button>Accept</button></div><div class="c-shell">'
    '<article class="c-story"><h1>{h1}</h1><figure><img><figcaption>{h2}</figcaption></figure><p>{p1}</p>'
    '<div id="div-gpt-ad-17">{y}</div><p>{p2}</p></article></div>',
}


def filled(markup):
    """Render a template and return its HTML and main text. A placeholder like `{+p1}` continues the previous line."""
    main_text_parts = []

    def render_placeholder(match):
        continues_line, name = match.groups()
        text = prose(name, 45) + "." if name[0] in "px" else prose(name, 4)
        if name[0] in "ph":
            main_text_parts.append((" " if continues_line else "\n") + text)
        return text

    return (
        re.sub(r"\{(\+?)(\w+)\}", render_placeholder, markup),
        "".join(main_text_parts).lstrip(),
    )


def wrap_in_article(container_tag, markup):
    """Build a minimal page with `markup` placed after the article's heading and opening paragraphs."""
    intro = "<h1>{h1}</h1><p>{p1}</p><p>{p2}</p>"
    return f"<nav>{_NAV}</nav><{container_tag}>{intro}{markup}</{container_tag}><footer>{{y}}</footer>"
