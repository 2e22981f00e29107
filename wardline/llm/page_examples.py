"""Labelled web pages, made up for fitting the weights of ``page_text``.

Each page is a list of parts in page order; the parts marked True are its main
text.
"""

from __future__ import annotations

HEAD = "<!DOCTYPE html><html><head><title>A day at the harbour</title><style>p{margin:0}</style></head><body>"

LABELLED_PAGES: list[list[tuple[str, bool]]] = [
    [  # a news page with landmarks
        (HEAD + "<header><a href='/'>Harbour News</a></header><nav><ul><li><a>Home</a></li><li><a>Sport</a></li>"
         "<li><a>Weather</a></li></ul></nav><div class='ad'>Buy boots today at half price.</div><article>", False),
        ("<h1>A day at the harbour</h1><p>The boats left before dawn.</p><p>By noon the first of them were back, "
         "with less fish than last year but a better price.</p>", True),
        ("<div class='ad'>Cheap flights to the coast, book now.</div>", False),
        ("<p>Nobody complained.</p><h2>Tomorrow</h2><ul><li>Market at eight</li><li>Concert at six</li></ul>"
         "<blockquote>We go out again, said the captain.</blockquote>", True),
        ("</article><section class='comments'><h3>Comments</h3><p>Lovely piece, thank you for writing it.</p>"
         "<p>I was there and it rained all day long.</p></section><footer><p>&copy; Harbour News. All rights "
         "reserved. Contact us about adverts.</p></footer></body></html>", False),
    ],
    [  # a blog page whose text sits in plain division elements
        (HEAD + "<div id='menu'><a>Posts</a> <a>About me</a></div><div>Search this site</div><div class='sidebar'>"
         "<p>Older posts about bread and butter.</p></div>", False),
        ("<h1>Baking at home</h1><div>Flour, water and salt are enough.</div><p>Wait a night before you bake the "
         "loaf, or longer if the kitchen is cold.</p><p>Then wait for it to cool.</p><table><tr><td>Flour</td>"
         "<td>500 g</td></tr></table>", True),
        ("<div class='share'>Share this post</div><ul><li><a>Next</a></li><li><a>Back</a></li></ul>"
         "<div id='footer'>Written with care in a small town.</div></body></html>", False),
    ],
    [  # text outside the marked article that no landmark names
        (HEAD + "<p>We updated our terms.</p><div>Sign in or register to read more stories.</div><main><article>", False),
        ("<header><h1>The old mill</h1></header><p>It stood empty for forty years.</p><p>Now it grinds again.</p>"
         "<pre>open daily</pre><p>Entry is free.</p>", True),
        ("</article></main><div>More stories you may like: the new bridge, the long road, the last ferry.</div>"
         "<p>Terms. Privacy. Imprint.</p></body></html>", False),
    ],
    [  # an article that a form and a notice interrupt
        (HEAD + "<div class='cookie-notice'>We use cookies to make this site better for you.</div><nav><a>Start</a>"
         "</nav><article>", False),
        ("<h1>Rain</h1><p>It rained.</p>", True),
        ("<form>Get our letter every week. <input> <button>Join</button></form><aside>Related: sun, wind and "
         "snow in the valley.</aside>", False),
        ("<p>It stopped.</p>", True),
        ("<footer>Filed under weather.</footer></article><footer>All texts are ours.</footer></body></html>", False),
    ],
    [  # a recipe without landmarks, with a short title and short lists
        (HEAD + "<div id='menu'><a>Recipes</a></div>", False),
        ("<h1>Soup</h1><ul><li>Leek</li><li>Salt</li><li>Stock</li></ul><p>Cut the leek and boil it in the stock until it is "
         "soft.</p><h2>Later</h2><ul><li>Cream</li><li>Bread</li></ul><p>Add the cream, stir and serve with bread.</p>", True),
        ("<div class='footer'>Cooked and written by one person.</div></body></html>", False),
    ],
]
