"""Synthetic HTML pages in a variety of layouts, with ground-truth main text."""

from __future__ import annotations

import random
import re

from tests.llm.corpora import prose

# Uppercase placeholders produce article text; lowercase placeholders produce boilerplate:
# $P paragraph, $S short sentence, $W a few words, $N name, $D date, $m menu.
# [a|b] picks one alternative at random. Text between « and » is literal article text.
PAGE_TEMPLATES = [
    "<header><h1>$w</h1>$m</header><main><article><header><h1>$W</h1></header>@<footer>$s</footer>"
    "</article><aside><p>$p</aside></main><footer><p>$s</footer>",
    "<nav>$m</nav><div class=ad>$s</div><article><h1>$W</h1>@</article><footer>© $w</footer>",
    "<div id=header><h1>$w</h1></div><article class='[post|hentry] [comments-open|share-enabled]'>"
    "<h2>$W</h2>@</article><div class=[sidebar|col]><h3>$w</h3><p>$s</div>",
    "<div class=cookie-bar><p>$p</div><div class='page has-sidebar'><div id=content><h1>$W</h1>"
    "<div class=entry-content>@</div></div><div class=side_widget><p>$p</p>$m</div></div>",
    "<div>$m</div><div><p>$s</div><div class=c><div class=d><h1>$W</h1>@</div><div class=e><p>$s"
    "</p>$m</div></div><div>" + "<div class=k><b>$n</b><p>[$p|$s]</div>" * 2 + "</div>",
    "<div><p>$w</div><div><article><h1>$W</h1>@</article></div><div>$w</div><div class="
    "side-widget><h3>$w</h3><p>$w<p>$s</div><section id=ad-top><p>$w</section><b id=ad>$w",
    "<div><h1>$W</h1></div><div class=story>@</div><div>We use cookies. $s</div>",
    "<div class=search-layout><div class=text>@</div></div><div>$w</div>",
    "<main><article><h1>$W</h1>@</article><div><article><h2>$w</h2><p>$p</article></div></main>",
    "<table><tr><td>$m<td><h1>$W</h1>$P<br>$W<br>$P<br>$S<td><p>$s<tr><td>© $n</table>",
    "<form><nav>$m</nav><div><h1>$W</h1><div>$P</div><div>$W</div><div>$P</div></div></form>",
    "[<div>|<p>|]$W",
    "<nav>$m</nav><div class=[cookie-box|paywall]><p>$p</div>",
]
CONTENT_TEMPLATES = [
    "<p>$P</p>",
    "<p>$S</p>",
    "<p>$W</p>",
    "<h2>$W</h2><p>$P</p>",
    "<section id=[social-costs|search-trees|legal-history|intro]><h2>$W</h2><p>$P</section>",
    "<section id=discussion><h2>«Discussion»</h2><p>$P<p>$P</section>",
    "<div class=step><h4>$W</h4><p>$P</div>" * 3,
    "<ul>" + "<li><b>$W</b>[<br>|<p>]$S</li>" * 3 + "</ul>",
    "<ol>" + "<li><b>$D</b><p>$S</li>" * 2 + "</ol><p>$P</p>",
    "<ul><li>$W<li>$W<li>$S</ul>",
    "<div class=tip><strong>$W</strong><p>$S</div><p>$P</p>",
    "<pre><code><span class='[hljs-comment|token comment]'>$W</span></code></pre>",
    "<pre>$W</pre>",
    "<blockquote><p>$S</blockquote>",
    "<table><tr><th>$W<th>$W<tr><td>$W<td>$W</table>",
    "<figure><img><figcaption>$W</figcaption></figure>",
    "<p>$P</p><p><a href=x>$W</a></p><p>$P</p>",
    "<p>$P</p><p class=[legal-note|alert-text]>$S</p><p>$P</p>",
    "<h2>«[Responses|Replies|Comments]»</h2><p>$P</p><h2>$W</h2><p>$P</p>",
    "<h2>$W</h2><p>$P</p><h2>«Responses»</h2><p>$P</p>",
]
INLINE_BOILERPLATE_TEMPLATES = [
    "<div class=[ad-slot|promo|advert-inline|sponsor-box]>[<p>$p|$s|<p>$s]</div>",
    "<div>[Advertisement|Sponsored content|Anzeige]</div>",
    "<aside><p>$p</aside>",
    "<form><p>$s</p><input></form>",
    "<div class=newsletter-box><h3>$w</h3><p>$s</p><form><input></form></div>",
    "<div class=[share-links|more]>$m</div>",
    "<div>[<p>|<h4>]<a href=x>$w</a></div>",
    "<div><p><a href=x>$w</a><p><a href=x>$w</a></div>",
    "<div><div>All rights reserved. $s</div></div>",
]
ENDING_TEMPLATES = [
    "",
    "",
    "<div><p><a href=x>$w</a></p></div>",
    "<p><a href=x>$w</a></p>" * 8,
    "<div[ class=k|]><[b|span|cite]>$n</b></span></cite><p>[$p|$s]</div>",
    "<div><p>$n [wrote|says], $d</p><p>$s</div>",
    "<div>" + "<div class=k><b>$n</b><p>[$p|$s]</div>" * 3 + "</div>",
    "<ol>" + "<li><a href=x>$n</a> $d<p>$s</li>" * 2 + "</ol>",
    "<div id=comments><p>$p<p>$s</div>",
    "<section id=comments><h3>Kommentare</h3>"
    + "<div><b>$n</b><p>$s</div>" * 2
    + "</section>",
    "<div><h3>[2 comments|Leave a reply|Related posts]</h3><p>$p</div>",
    "<h2>[4 responses|Comments (2)]</h2><p>$s<p>$p</p>",
    "<h3>Reader comments</h3><p>$s<p>$p</p>",
]


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a random HTML page and its expected main text."""
    rng, content = random.Random(seed), []
    parts = rng.choices(CONTENT_TEMPLATES, k=rng.randint(1, 5))
    parts += rng.choices(INLINE_BOILERPLATE_TEMPLATES, k=rng.randint(0, 2))
    body = "".join(
        ["<p>$P</p>", *rng.sample(parts, len(parts)), rng.choice(ENDING_TEMPLATES)]
    )
    template = rng.choice(PAGE_TEMPLATES).replace("@", body)
    template = template.replace("$m", "<ul>" + "<li><a href=x>$w</a>" * 3 + "</ul>")
    template = re.sub(
        r"\[(.*?)]", lambda match: rng.choice(match[1].split("|")), template
    )

    def make_sentence(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(40), 1, rng.randint(min_words, max_words))

    generators = {
        "p": lambda: make_sentence(20, 70),
        "s": lambda: make_sentence(2, 16),
        "w": lambda: make_sentence(1, 5)[:-1],
        "n": lambda: make_sentence(2, 2)[:-1].title(),
        "d": lambda: f"{rng.randint(1, 28)} May 20{rng.randint(10, 24)}",
    }

    def fill_placeholder(match: re.Match) -> str:
        text = match[2] or generators[match[1].lower()]()
        if match[2] or match[1].isupper():
            content.append(text)
        return text

    return "<html><body>" + re.sub(
        r"\$(\w)|«(.*?)»", fill_placeholder, template
    ), "\n".join(content)
